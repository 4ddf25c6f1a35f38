"""Tests for column expression helpers."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tidecast.functions.classes import class_name
from tidecast.functions.likelihoods import log_gamma
from tidecast.functions.timestamps import (
    HOUR,
    bucket_start,
    format_datetime,
    parse_timestamp,
    periods_between,
    shift,
)
from tidecast.functions.values import parse_integer, parse_number


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_parse_number_accepts_only_well_formed_finite_numbers(spark):
    valid = {"-1.5": -1.5, "+2.0e+03": 2000.0, "007": 7.0}
    invalid = [
        " 1",
        "1 ",
        "1\n",
        "1.",
        ".5",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "١",
        "",
        None,
    ]
    assert evaluate(spark, parse_number(F.col("x")), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_integer_accepts_only_64_bit_integers(spark):
    texts = ["+5", "-9223372036854775808", "9223372036854775808", "1.0", "1e3"]
    assert evaluate(spark, parse_integer(F.col("x")), texts) == [
        5,
        -(2**63),
        None,
        None,
        None,
    ]


def test_day_first_parsing_accepts_unpadded_dates_and_rejects_invalid_dates(spark):
    dates = ["1/2/2020", "29/02/2020", "29/2/2021"]
    parsed = evaluate(
        spark, parse_timestamp("x", F.lit("23:59:59"), day_first=True), dates
    )
    assert parsed == [
        datetime(2020, 2, 1, 23, 59, 59),
        datetime(2020, 2, 29, 23, 59, 59),
        None,
    ]


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    dst_gap_ts = datetime(2021, 3, 28, 2, 30, 0, 5)
    results = F.struct(
        shift("x", 1, HOUR),
        periods_between(shift("x", -2, HOUR), "x", HOUR),
        format_datetime("x"),
    )
    assert evaluate(spark, results, [dst_gap_ts], "timestamp_ntz") == [
        (dst_gap_ts + HOUR, 2, "2021-03-28 02:30:00")
    ]


def test_bucket_start_aligns_to_origin(spark):
    midnight = datetime(2020, 3, 2)
    start = bucket_start("x", 7 * HOUR, origin=midnight)
    timestamps = [midnight + 8 * HOUR, midnight - timedelta(microseconds=1)]
    assert evaluate(spark, start, timestamps, "timestamp_ntz") == [
        midnight + 7 * HOUR,
        midnight - 7 * HOUR,
    ]


def test_log_gamma_matches_standard_library(spark):
    values = [1e-9, 0.5, 1.0, 2.0, 7.3, 1000.0, 1e12, 1e200]
    expected = pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-10
    )
    assert evaluate(spark, log_gamma(F.col("x")), values, "double") == expected
    assert log_gamma(np.array(values), np.log) == expected


def test_class_name_strips_code_and_normalizes_only_ascii_whitespace(spark):
    lines = [" c1\train  cape\r", "c2", "c3 é b"]
    assert evaluate(spark, class_name("x"), lines) == ["rain cape", "", "é b"]
