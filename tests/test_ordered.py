"""Tests that splitting long series into blocks preserves results and distributes the work across tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tidecast import limits
from tidecast.operators.features import sliding_windows, with_lags
from tidecast.operators.ordered import (
    MIN,
    SUM,
    SeriesOrder,
    forward_fill,
    with_running_aggregates,
    with_position,
)
from tidecast.operators.quantiles import exact_quantiles
from tidecast.operators.skew import broadcast_if_small, detect_hot_keys, salted_join
from tidecast.operators.splits import with_position_and_length

SCHEMA = "key int, step bigint, value double"
panels = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.none() | st.integers(-5, 5)),
    min_size=1,
    max_size=40,
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def make_spark_and_pandas_dfs(spark, panel):
    rows = [(key, step, value) for step, (key, value) in enumerate(panel)]
    return make_df(spark, rows, SCHEMA), pd.DataFrame(
        rows, columns=["key", "step", "value"]
    ).astype({"value": float})


def make_hot_key_order():
    return SeriesOrder(["key"], ["step"], hot=F.col("key") < 2)


@fast_settings
@given(panels)
def test_running_aggregates_continue_across_blocks(spark, panel):
    df, expected = make_spark_and_pandas_dfs(spark, panel)
    preceding = expected.groupby("key").value.shift().groupby(expected.key).expanding()
    expected = expected.assign(
        total=preceding.sum().droplevel(0), lowest=preceding.min().droplevel(0)
    )
    aggregates = {"total": (SUM, F.col("value")), "lowest": (MIN, F.col("value"))}
    assert_same_rows(
        with_running_aggregates(df, make_hot_key_order(), aggregates, inclusive=False),
        pa.Table.from_pandas(expected),
    )


@fast_settings
@given(panels)
def test_forward_fill_propagates_across_all_null_blocks(spark, panel):
    df, expected = make_spark_and_pandas_dfs(spark, panel)
    expected["value"] = expected.groupby("key").value.ffill()
    assert_same_rows(
        forward_fill(df, make_hot_key_order(), ["value"]),
        pa.Table.from_pandas(expected),
    )


@fast_settings
@given(panels, st.integers(2, 9))
def test_lags_span_multiple_short_blocks(spark, panel, lag):
    df, expected = make_spark_and_pandas_dfs(spark, panel)
    by_key = expected.groupby("key").value
    lagged_df = with_lags(
        df, make_hot_key_order(), {"near": ("value", 1), "far": ("value", lag)}
    )
    assert_same_rows(
        lagged_df,
        pa.Table.from_pandas(
            expected.assign(near=by_key.shift(1), far=by_key.shift(lag))
        ),
    )


def test_sliding_windows_preserve_nulls_in_long_series(spark):
    values = [None if step % 7 == 3 else float(step) for step in range(40)]
    df = make_df(spark, enumerate(values), "step int, value double")
    expected = [
        (step, values[step], values[step - 7 : step - 1]) for step in range(7, 40)
    ]
    assert_same_rows(
        sliding_windows(df, SeriesOrder([], ["step"]), "value", window=6, horizon=2),
        expected,
    )


def test_table_without_keys_is_treated_as_single_series(spark):
    numbered_df = with_position_and_length(
        make_df(spark, [(30,), (-4,), (7,)], "step int"), SeriesOrder([], ["step"])
    )
    assert_same_rows(
        numbered_df.select("step", "position", "length"),
        [(-4, 0, 3), (7, 1, 3), (30, 2, 3)],
    )


@pytest.fixture
def skewed(spark, set_limit):
    """Return a 30,000-row DataFrame in which a third of the rows have key 0."""
    set_limit(limits.HOT_KEY_ROWS, 100)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997 + 1)
    return spark.range(30_000).withColumn("key", key)


def max_hot_key_share_per_task(df):
    rows_per_task = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .query("key == 0")
        .task.value_counts()
    )
    return rows_per_task.max() / rows_per_task.sum()


def test_detect_hot_keys_flags_only_keys_above_average_partition_size(skewed):
    assert_same_rows(
        skewed.filter(detect_hot_keys(skewed, ["key"])).select("key").distinct(), [(0,)]
    )
    assert detect_hot_keys(skewed.withColumn("key", F.col("id") % 20), ["key"]) is None


def test_with_position_distributes_hot_key_across_tasks(skewed):
    numbered_df = with_position(skewed, SeriesOrder.measured(skewed, ["key"], ["id"]))
    assert max_hot_key_share_per_task(numbered_df) < 0.25
    assert numbered_df.filter(
        (F.col("key") == 0) & (F.col("position") * 3 != F.col("id"))
    ).isEmpty()


def test_salted_join_distributes_hot_key_and_preserves_rows(skewed):
    counts_df = skewed.groupBy("key").count().hint("merge")
    joined_df = salted_join(
        skewed, counts_df, ["key"], detect_hot_keys(skewed, ["key"]), ["id"]
    )
    assert_same_rows(joined_df, skewed.join(counts_df, "key"))
    assert max_hot_key_share_per_task(joined_df) < 0.9


def test_only_small_tables_are_broadcast(skewed, set_limit):
    assert broadcast_if_small(skewed) is not skewed
    set_limit(limits.MAX_BROADCAST_BYTES, 1000)
    assert broadcast_if_small(skewed) is skewed


def test_quantiles_of_oversized_groups_are_exact(spark, as_if_large):
    rng = np.random.default_rng(0)
    levels = [0.0, 0.1, 0.5, 0.975, 1.0]
    groups = {
        0: rng.normal(size=500),
        1: rng.integers(0, 3, 200).astype(float),
        2: np.array([1.0, 2.0, 4.0, 8.0]),
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(3, None)] * 50
    expected = [
        (key, np.quantile(values, levels)) for key, values in groups.items()
    ] + [(3, None)]
    assert_same_rows(
        exact_quantiles(
            make_df(spark, rows, "key int, value double"), ["key"], "value", levels
        ),
        expected,
    )
