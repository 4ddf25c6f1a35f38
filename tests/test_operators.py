"""Unit tests for the operators, using small worked examples."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tidecast.functions.timestamps import MINUTE
from tidecast.operators import features, grid, prepare, records, scaling, splits
from tidecast.operators.metrics import point_errors
from tidecast.operators.ordered import SeriesOrder, forward_fill, first_n_per_series
from tidecast.operators.tasks import map_rows, merge_all

START = datetime(2020, 3, 2, 9)
TIME_ORDER = SeriesOrder(["key"], ["ts"])


def make_panel_df(spark, values, minutes=None):
    timestamps = [START + minute * MINUTE for minute in minutes or range(len(values))]
    return make_df(
        spark,
        [("a", *point) for point in zip(timestamps, values)],
        "key string, ts timestamp_ntz, value double",
    )


def collect_columns(df, *columns):
    rows = df.orderBy("ts").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_resample_fills_gaps_with_zero_for_sum_and_null_for_mean(spark):
    bars_df = make_panel_df(spark, [100, 40, 60, 30, None], minutes=[0, 0, 1, 3, 4])
    sums_df, means_df = (
        resample(bars_df, ["key"], ["value"], MINUTE)
        for resample in (grid.resample_sum, grid.resample_mean)
    )
    assert collect_columns(sums_df, "value", "n_obs") == [
        (140, 2),
        (60, 1),
        (0, 0),
        (30, 1),
        (0, 1),
    ]
    assert collect_columns(means_df, "value") == [70, 60, None, 30, None]
    assert collect_columns(forward_fill(means_df, TIME_ORDER, ["value"]), "value") == [
        70,
        60,
        60,
        30,
        30,
    ]


def test_resample_fills_gap_spanning_multiple_chunks(spark):
    filled_df = grid.resample_sum(
        make_panel_df(spark, [1, 2], minutes=[0, 10_000]), ["key"], ["value"], MINUTE
    )
    assert filled_df.select(
        F.count("*"), F.count_distinct("ts"), F.sum("value")
    ).first() == (10_001, 10_001, 3)


def test_resample_distributes_long_gap_across_partitions(spark):
    filled_df = grid.resample_sum(
        make_panel_df(spark, [1, 2], minutes=[0, 2_000_000]), ["key"], ["value"], MINUTE
    )
    partition_sizes = [
        count
        for _, count in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_001 and max(partition_sizes) < 400_000


def test_builds_lag_sequences_from_differences(spark):
    diffs_df = features.difference(
        make_panel_df(spark, [140, 60, 0, 30, 0]), TIME_ORDER, ["value"], missing="drop"
    )
    lagged_df = features.lag_features(
        diffs_df, TIME_ORDER, ["value_change", "value"], look_back=2
    )
    assert collect_columns(lagged_df, "value_change_lag1", "value_change_lag0") == [
        (0, -80),
        (-80, -60),
        (-60, 30),
        (30, -30),
    ]
    stacked_df = features.stack_lags(lagged_df, ["value_change", "value"], look_back=2)
    assert collect_columns(stacked_df, "x", "y")[1] == ([[0, 0], [-80, 60]], [-60, 0])


@pytest.mark.parametrize(
    ("anchor", "expected"),
    [
        ("previous", [None, 13, 11]),
        ("current", [None, 16, 9]),
        ("stale", [None, None, 16]),
    ],
)
def test_undifference_restores_values_only_with_previous_anchor(
    spark, anchor, expected
):
    diffs_df = features.difference(
        make_panel_df(spark, [10, 13, 11]), TIME_ORDER, ["value"]
    )
    restored_df = features.undifference(
        diffs_df, TIME_ORDER, "value", "value_change", anchor=anchor
    )
    assert collect_columns(restored_df, "predicted") == expected


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0, 5, 10, 15], [-1, 0, 1, 2]), ([3, 3, 3, 4], [-1, -1, -1, 1])],
)
def test_minmax_scaling_fits_on_training_rows_and_is_invertible(
    spark, values, expected
):
    df = make_panel_df(spark, values)
    is_training = F.minute("ts") < 3
    ranges_df = scaling.minmax_fit(df, ["key"], ["value"], is_training)
    scaled_df = scaling.minmax_scale(df, ranges_df, ["key"], ["value"])
    assert collect_columns(scaled_df, "value_scaled") == expected
    assert_same_rows(
        scaling.minmax_fit_scale(df, ["key"], ["value"], is_training), scaled_df
    )
    assert (
        collect_columns(
            scaling.minmax_inverse(
                scaled_df, ranges_df, ["key"], {"value_scaled": "value"}
            ),
            "value_scaled",
        )
        == values
    )


def test_point_errors(spark):
    rows = [
        (1, 10, 12),
        (1, 20, 18),
        (1, 30, 33),
        (1, 50, 50),
        (1, 99, None),
        (2, 5, 6),
    ]
    errors_df = point_errors(
        make_df(spark, rows, "key int, actual bigint, predicted double"), ["key"]
    )
    assert_same_rows(
        errors_df,
        [(1, 4, 2.061553, 2, 5.153882, 5), (2, 1, 1, 1, None, None)],
        tolerance=1e-6,
    )


def test_split_by_fraction_rounds_down_in_double_precision(spark):
    split_df = splits.split_by_fraction(
        splits.with_position_and_length(make_panel_df(spark, [0] * 90), TIME_ORDER),
        0.7,
        validation=0.2,
    )
    assert (
        collect_columns(split_df, "split")
        == ["train"] * 49 + ["validation"] * 13 + ["test"] * 28
    )


def test_shard_by_time_assigns_remainder_to_last_shard(spark):
    sharded_df = splits.shard_by_time(
        splits.with_position_and_length(make_panel_df(spark, [0] * 5), TIME_ORDER), 2
    )
    assert collect_columns(sharded_df, "shard") == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("rows", [0, 40, 41, 45, 50, 60, 150])
def test_sample_blocks_drops_last_sampled_position(spark, rows):
    expected = [position for position in range(rows) if position % 50 >= 40][:-1]
    assert (
        sorted(
            row.position
            for row in splits.sample_blocks(spark.range(rows), "id").collect()
        )
        == expected
    )


def test_split_by_horizon_includes_cutoff_in_training_set(spark):
    record_df = spark.range(1).select(
        F.array_repeat(F.lit(1.0), 17_295).alias("target")
    )
    split_df = records.split_by_horizon(record_df, horizon=84, periods=6)
    assert_same_rows(
        split_df.select("split", records.series_length()),
        [("train", 16_792), ("test", 17_295)],
    )


def test_pack_and_unpack_series_round_trip(spark):
    points_df = make_panel_df(spark, [1, None, 3])
    unpacked_df = records.unpack_series(
        records.pack_series(points_df.repartition(3), ["key"], ["value"], MINUTE),
        MINUTE,
    )
    assert_same_rows(unpacked_df.select(*points_df.columns), points_df)


def test_join_covariates_covers_series_start_through_horizon(spark):
    packed_df = records.pack_series(
        make_panel_df(spark, [1, 2]), ["key"], ["value"], MINUTE
    )
    weather_df = make_panel_df(
        spark, [9, 10, 12, 13], minutes=[-1, 0, 2, 3]
    ).withColumn("closed", F.lit(1))
    categories_df = make_df(spark, [("a", 0)], "key string, cat int")
    record = records.join_covariates(
        packed_df, ["key"], MINUTE, 1, categories_df, weather_df
    ).first()
    assert (record.target, record.cat, record.dynamic_feat) == (
        [1, 2],
        0,
        [[10, None, 12], [1, None, 1]],
    )


def test_slice_time_supports_open_ended_ranges(spark):
    df = make_panel_df(spark, [0, 1, 2])
    midpoint = START + MINUTE
    assert collect_columns(prepare.slice_time(df, start=midpoint), "value") == [1, 2]
    assert collect_columns(prepare.slice_time(df, end=midpoint), "value") == [0, 1]


def test_first_n_per_series_without_keys(spark):
    assert collect_columns(
        first_n_per_series(make_panel_df(spark, [5, 6, 7]), [], ["ts"], 2),
        "value",
        "rank",
    ) == [(5, 1), (6, 2)]


def test_casts_string_measures_and_unions_tables_by_name(spark):
    first_df = make_df(spark, [("1.5", 1), ("?", 2)], "x string, id int")
    second_df = make_df(spark, [(3,)], "id int")
    union_df = prepare.concat_tables(
        [prepare.cast_measures(first_df, ["x"]), second_df], ordinal="source"
    )
    assert_same_rows(union_df, [(1.5, 1, 0), (None, 2, 0), (None, 3, 1)])


def test_map_rows_expands_row_to_zero_or_many_batches(spark):
    def expand(row):
        return {"block": np.full((row["id"] % 3, 400_000), float(row["id"]))}

    expanded_df = map_rows(
        spark.range(0, 9, 1, 1), expand, ["id"], "block array<double>"
    )
    summary_df = expanded_df.select("id", F.array_min("block"), F.array_size("block"))
    assert_same_rows(
        summary_df, [(n, n, 400_000) for n in range(9) for _ in range(n % 3)]
    )


def test_merge_all_preserves_slot_order_across_levels(spark):
    def concat_parts(rows):
        return {"parts": [int(part) for row in rows for part in row["parts"]]}

    partials_df = (
        spark.range(0, 5000, 25)
        .select(F.col("id").alias("slot"), F.array("id").alias("parts"))
        .repartition(5)
    )
    assert merge_all(partials_df, 5000, concat_parts, "parts array<bigint>") == {
        "parts": list(range(0, 5000, 25))
    }
