"""Jobs that preprocess series records. Each row holds one time series at a regular two-hour frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.timestamps import DAY, TWO_HOURS, WEEK
from tidecast.operators import records, splits
from tidecast.operators.features import with_calendar
from tidecast.operators.prepare import concat_tables, to_wide
from tidecast.operators.profile import dataset_stats
from tidecast.operators.scaling import minmax_fit, scaled, unscale_value
from tidecast.operators.skew import repartition_small_scan
from tidecast.operators.supervised import TRAIN_FRACTION
from tidecast.sources.record_files import FORMATS, read_records, write_records
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import open_workspace

SERIES_KEYS = ["series_id"]
FREQ = TWO_HOURS
STEPS_PER_DAY = DAY // FREQ
STEPS_PER_WEEK = WEEK // FREQ
HOLDOUT_WEEKS = 6
VALIDATION_FRACTION = 0.2
COUNT_CATEGORY = 3
SHARE_CATEGORY = 4


def read_series(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the series records. Set ``spread`` to repartition across all cores when per-record work is expensive."""
    series_df = read_table(spark, data_dir, "series_records")
    return repartition_small_scan(series_df, *SERIES_KEYS) if spread else series_df


def category_wide_format(
    spark: SparkSession, data_dir: str, categories: int = 5
) -> DataFrame:
    """Pivot the series to one row per timestamp, with each category's sum in a ``cat_<c>`` column."""
    category_cols = {category: f"cat_{category}" for category in range(categories)}
    return to_wide(
        records.unpack_series(read_series(spark, data_dir), FREQ),
        ["ts"],
        "cat",
        category_cols,
    )


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training set (six weeks held out) and the test set (full series)."""
    splits_df = records.split_by_horizon(
        read_series(spark, data_dir), STEPS_PER_WEEK, HOLDOUT_WEEKS
    )
    return dataset_stats(splits_df, ["split"])


def series_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first differences. If either value is missing, ``change`` is NULL and ``change_or_zero`` is 0."""
    points_df = records.unpack_series(
        read_series(spark, data_dir), FREQ, {"previous": 1}
    )
    change = F.col("value") - F.col("previous")
    change_or_zero = F.coalesce(change, F.lit(0.0))
    return points_df.select(
        *SERIES_KEYS,
        "ts",
        "value",
        change.alias("change"),
        change_or_zero.alias("change_or_zero"),
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-day, 7-day and 30-day lags and calendar features to each point."""
    lags = {
        "day_ago": STEPS_PER_DAY,
        "week_ago": STEPS_PER_WEEK,
        "month_ago": 30 * STEPS_PER_DAY,
    }
    points_df = records.unpack_series(read_series(spark, data_dir), FREQ, lags)
    return with_calendar(points_df.select(*SERIES_KEYS, "ts", "value", *lags))


def sliding_examples(
    spark: SparkSession,
    data_dir: str,
    window: int = STEPS_PER_WEEK,
    horizon: int = STEPS_PER_DAY,
) -> DataFrame:
    """Build sliding-window examples, by default with one week of inputs and a target one day ahead."""
    return records.sliding_examples(
        read_series(spark, data_dir, spread=True), SERIES_KEYS, FREQ, window, horizon
    )


def attach_covariates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attach each series' category and features to its points, extending through a one-week forecast horizon.

    Writes ``short_features``: the series whose features do not cover the full horizon.
    """
    workspace = open_workspace(spark, output, "attach_covariates")
    (workspace / "short_features").store(
        records.short_features(
            read_series(spark, data_dir), SERIES_KEYS, STEPS_PER_WEEK
        )
    )
    points_df = records.unpack_with_features(
        read_series(spark, data_dir, spread=True), SERIES_KEYS, FREQ, STEPS_PER_WEEK
    )
    covariates_df = points_df.withColumn("features", F.coalesce("features", F.array()))
    return covariates_df.withColumn(
        "complete", F.forall("features", lambda feature: feature.isNotNull())
    )


def future_index(
    spark: SparkSession, data_dir: str, horizon: int = STEPS_PER_WEEK
) -> DataFrame:
    """Generate the timestamps in each series' next forecast horizon."""
    return records.future_index(
        read_series(spark, data_dir), SERIES_KEYS, FREQ, horizon
    )


def split_by_fraction(
    spark: SparkSession,
    data_dir: str,
    train: float = TRAIN_FRACTION,
    validation: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Split each series chronologically into 'train', 'validation' (the end of the training period) and 'test'."""
    points_df = records.unpack_series(read_series(spark, data_dir), FREQ)
    return splits.split_by_fraction(points_df, train, validation).select(
        *SERIES_KEYS, "ts", "value", "split"
    )


def minmax_scale_and_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale each series to [-1, 1] based on its training split, then invert using the stored statistics.

    Writes ``ranges``. The ranges are joined before the records are exploded, as there are far more points than records.
    """

    def explode_and_split(df: DataFrame) -> DataFrame:
        return splits.split_by_fraction(records.unpack_series(df, FREQ), TRAIN_FRACTION)

    workspace = open_workspace(spark, output, "minmax_scale_and_restore")
    series_df = read_series(spark, data_dir)
    ranges_df = minmax_fit(
        explode_and_split(series_df), SERIES_KEYS, ["value"], F.col("split") == "train"
    )
    points_df = explode_and_split(
        series_df.join((workspace / "ranges").store(ranges_df), SERIES_KEYS, "left")
    )
    return points_df.withColumn("scaled", scaled("value")).select(
        *SERIES_KEYS,
        "ts",
        "split",
        "scaled",
        unscale_value("scaled", "value").alias("restored"),
    )


def record_format_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records to the folders ``json``, ``json_gzip`` and ``parquet``, and read each back."""
    workspace = open_workspace(spark, output, "record_format_export")
    round_trip_dfs = []
    series_df = read_series(spark, data_dir, spread=True)
    for file_format in FORMATS:
        with (workspace / file_format).new_version() as folder:
            write_records(series_df, folder.path, file_format)
        round_trip_dfs.append(
            read_records(
                spark, folder.path, "series_id bigint", file_format
            ).withColumn("format", F.lit(file_format))
        )
    return concat_tables(round_trip_dfs).select(
        *SERIES_KEYS, "format", "start", "target", "cat", "dynamic_feat"
    )
