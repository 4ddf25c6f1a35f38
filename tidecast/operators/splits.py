"""Chronological splits, time shards, systematic samples and mini-batches.

The splits require each row's ``position`` in its series and the series ``length``; see ``with_position_and_length``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.values import ColumnOrName, as_column, integer_divide
from tidecast.operators.ordered import SeriesOrder, with_length, with_position


def with_position_and_length(df: DataFrame, series_order: SeriesOrder) -> DataFrame:
    """Add each row's zero-based ``position`` and the ``length`` of its series."""
    return with_position(with_length(df, series_order), series_order)


def fraction_to_row_count(length: ColumnOrName, fraction: float) -> Column:
    """Return ``floor(length * fraction)``, computed in double precision, so 0.7 of 90 rows is 62."""
    return F.floor(as_column(length) * float(fraction))


def split_by_fraction(
    df: DataFrame,
    train: float,
    validation: float = 0.0,
    position_col: str = "position",
    length_col: str = "length",
) -> DataFrame:
    """Add a ``split`` column: 'train' for the first ``train`` fraction of each series and 'test' for the rest.

    The last ``validation`` fraction of the training rows is labelled 'validation' instead of 'train'.
    """
    if not (0 <= train <= 1 and 0 <= validation <= 1):
        raise ValueError("train and validation must be fractions from 0 to 1")
    test_start = fraction_to_row_count(length_col, train)
    validation_start = fraction_to_row_count(test_start, 1 - validation)
    position = F.col(position_col)
    split = (
        F.when(position < validation_start, "train")
        .when(position < test_start, "validation")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def horizon_training_length(length: ColumnOrName, horizon: int, periods: int) -> Column:
    """Return the training length when ``periods`` horizons are held out. The cutoff point is included in training."""
    return as_column(length) - horizon * periods + 1


def shard_by_time(
    df: DataFrame,
    num_shards: int,
    overlap: int = 0,
    position_col: str = "position",
    length_col: str = "length",
) -> DataFrame:
    """Split each series into consecutive shards; ``shard`` i starts at ``floor(i * length / num_shards)``.

    Each non-empty shard also gets copies of the next ``overlap`` rows, flagged as ``borrowed``.
    With an overlap of ``window + horizon - 1``, no training example is lost at a shard boundary.
    """
    if num_shards < 1 or overlap < 0:
        raise ValueError(
            "there must be at least one shard, and the overlap must not be negative"
        )
    position = F.col(position_col).cast("bigint")
    length = F.col(length_col).cast("bigint")

    def get_shard_index(row_position: Column) -> Column:
        return integer_divide((row_position + 1) * num_shards - 1, length).cast("int")

    first_shard = get_shard_index(F.greatest(position - overlap, F.lit(0)))
    sharded_df = df.withColumn(
        "shard", F.explode(F.sequence(first_shard, get_shard_index(position)))
    )
    start, end = (
        integer_divide((F.col("shard") + offset) * length, num_shards)
        for offset in (0, 1)
    )
    return sharded_df.filter(start < end).withColumn("borrowed", position >= end)


def sample_blocks(
    df: DataFrame,
    order_col: str,
    block_size: int = 50,
    offset: int = 40,
    sample_size: int = 10,
    drop_last: bool = True,
) -> DataFrame:
    """Systematically sample ``sample_size`` rows at ``offset`` in every ``block_size`` rows, adding ``position``."""
    if not (offset >= 0 and sample_size > 0 and offset + sample_size <= block_size):
        raise ValueError("the sampled rows must lie inside a block")
    position = F.col("position")
    numbered_df = with_position(df, SeriesOrder([], [order_col]))
    sample_df = numbered_df.filter(
        (position % block_size).between(offset, offset + sample_size - 1)
    )
    if not drop_last:
        return sample_df
    last_block, remainder = divmod(df.count() - 1 - offset, block_size)
    return sample_df.filter(
        position != last_block * block_size + offset + min(remainder, sample_size - 1)
    )


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    batch_size: int,
    epochs: int,
    shuffle: Column,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row and ``epoch``, with its ``batch_no`` and ``slot`` within its group.

    Groups where ``shuffle`` is true are reordered every epoch by a hash, so the order does not depend
    on partitioning. Other groups are numbered once, by ``row_id``.
    """
    all_epochs = F.sequence(F.lit(0), F.lit(epochs - 1))
    orderings_df = df.withColumn(
        "_order_no", F.explode(F.when(shuffle, all_epochs).otherwise(F.lit([0])))
    )
    orderings_df = orderings_df.withColumn(
        "_lot", F.when(shuffle, F.xxhash64(F.lit(seed), "_order_no", row_id))
    )
    numbered_df = with_position(
        orderings_df,
        SeriesOrder.measured(orderings_df, [*keys, "_order_no"], ["_lot", row_id]),
    )
    return numbered_df.select(
        *df.columns,
        F.explode(F.when(shuffle, F.array("_order_no")).otherwise(all_epochs)).alias(
            "epoch"
        ),
        integer_divide("position", batch_size).cast("int").alias("batch_no"),
        (F.col("position") % batch_size).cast("int").alias("slot"),
    )
