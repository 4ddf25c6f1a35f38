"""Tests for packing sparse series and covariates using only their non-empty time buckets."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, make_df, collect_shuffle_stats
from tidecast.functions.timestamps import HOUR, MINUTE
from tidecast.operators.records import join_covariates, pack_series

START = datetime(1969, 12, 31)


def make_series_df(spark, points, columns):
    key_field = "key string, " * columns.startswith("key")
    rows = [(*point[:-2], START + point[-2] * HOUR, point[-1]) for point in points]
    return make_df(
        spark, rows, f"{key_field}ts timestamp_ntz, {columns.split()[-1]} double"
    )


def build_records(spark, demand, per_series, shared, fill):
    packed_df = pack_series(
        make_series_df(spark, demand, "key demand"), ["key"], ["demand"], HOUR, fill
    )
    feature_dfs = make_series_df(spark, per_series, "key price"), make_series_df(
        spark, shared, "heat"
    )
    return join_covariates(
        packed_df, ["key"], HOUR, 2, None, *feature_dfs, fill=fill
    ).drop("measure")


@pytest.mark.parametrize("fill", [None, 0.0])
def test_fills_gaps_and_missing_values_and_trims_features_to_record_range(spark, fill):
    demand = [("a", 3, 4.0), ("a", 0, 1.0), ("a", 1, NAN), ("b", 9000, 7.0)]
    per_series = [
        ("a", -1, 9.0),
        ("a", 1, 5.0),
        ("a", 2 + MINUTE / HOUR, 9.0),
        ("a", 5, 6.0),
        ("a", 6, 9.0),
        ("c", 0, 9.0),
    ]
    expected = [
        (
            "a",
            START,
            [1, fill, fill, 4],
            [[fill, 5, fill, fill, fill, 6], [2, fill, fill, fill, fill, fill]],
        ),
        ("b", START + 9000 * HOUR, [7], [[fill] * 3] * 2),
    ]
    assert_same_rows(
        build_records(spark, demand, per_series, [(0, 2.0), (7, 9.0)], fill), expected
    )


def test_shared_feature_is_reassembled_across_chunks(spark, as_if_large):
    shared = [(hour, float(hour)) for hour in range(-3000, 3000)]
    (record,) = build_records(
        spark, [("a", -2500, 1.0), ("a", 2500, 1.0)], [], shared, 0.0
    ).collect()
    assert record.dynamic_feat == [[0.0] * 5003, list(range(-2500, 2503))]


def test_outlier_timestamp_does_not_increase_shuffled_rows(spark):
    def build_records_from(first_hour):
        demand = [("a", hour, 1.0) for hour in (first_hour, 1, 2)]
        return build_records(spark, demand, [("a", 1, 5.0)], [(2, 3.0)], 0.0)

    baseline_df = build_records_from(0)
    outlier_df = build_records_from(-500_000)
    assert sum(count for _, count in collect_shuffle_stats(outlier_df)) == sum(
        count for _, count in collect_shuffle_stats(baseline_df)
    )
    record = outlier_df.first()
    assert [
        list(np.flatnonzero(values)) for values in (record.target, *record.dynamic_feat)
    ] == [
        [0, 500_001, 500_002],
        [500_001],
        [500_002],
    ]
