"""Skew handling: balance tasks when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.limits import MAX_BROADCAST_BYTES, HOT_KEY_ROWS, Limit
from tidecast.session import checkpoint_to_shared_folder, shuffle_partitions

_SALT = "_salt"
_KEY_HASH = "_key_hash"


def _find_large_keys(
    df: DataFrame, keys: Sequence[str], limit: Limit, weight: Column
) -> DataFrame:
    """Return the hash and size of each key above ``limit``. Hash collisions can only cause false positives."""
    key_sizes = df.groupBy(F.xxhash64(*keys).alias(_KEY_HASH)).agg(
        F.sum(weight).alias("size")
    )
    return key_sizes.filter(F.col("size") > limit.of(df.sparkSession))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    A key is hot if its size exceeds both ``HOT_KEY_ROWS`` and the average shuffle partition size, with each
    row counting as ``weight`` rows. Detection costs one pre-aggregated pass over the key columns. There are
    fewer hot keys than partitions, which bounds the data collected to the driver.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    large_keys = _find_large_keys(df, keys, HOT_KEY_ROWS, F.lit(weight))
    top_keys = large_keys.orderBy(F.desc("size")).limit(num_partitions).collect()
    avg_partition_size = (
        df.select(F.sum(F.lit(weight))).first()[0] / num_partitions if top_keys else 0
    )
    hot_key_hashes = [
        key_hash for key_hash, size in top_keys if size > avg_partition_size
    ]
    return F.xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else None


def split_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: Limit
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in memory and oversized groups (None if there are none)."""
    oversized_keys = _find_large_keys(df, keys, max_rows, F.lit(1))
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = broadcast_if_small(
        checkpoint_to_shared_folder(oversized_keys.select(_KEY_HASH))
    )
    join_condition = F.xxhash64(*keys) == F.col(_KEY_HASH)
    return df.join(oversized_keys, join_condition, "left_anti"), df.join(
        oversized_keys, join_condition, "left_semi"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys with a hash of ``salt_cols``."""
    if is_hot_key is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = (
        F.when(is_hot_key, shuffle_partitions(df.sparkSession))
        .otherwise(1)
        .cast("bigint")
    )
    salted_df = df.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key: broadcast it if its measured size allows, else salt hot keys."""
    lookup_df = checkpoint_to_shared_folder(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, detect_hot_keys(df, keys), salt_cols, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Measuring its size costs one pass over the data."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = (
        df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0]
        or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelise expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def estimate_task_count(df: DataFrame, num_rows: int, rows_per_task: int) -> int:
    """Estimate the task count for CPU-bound work, whose cost adaptive query execution does not account for."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(num_rows, num_cores), -(-num_rows // rows_per_task))
