"""Tests that streaming a history in chunks produces the same model as packing it into a single row."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, collect_shuffle_stats
from tidecast import limits
from tidecast.models.one_step import OneStepSettings, fit_change_models
from tidecast.operators.features import difference
from tidecast.operators.ordered import SeriesOrder

DAILY_ORDER = SeriesOrder(["key", "day"], ["t"])
MEASURES = ["v", "flat"]


@pytest.mark.parametrize("validation", [0.0, 0.4])
def test_streamed_and_packed_histories_produce_identical_models(
    spark, set_limit, validation
):
    rng = np.random.default_rng(0)
    key_days = [
        (key, day)
        for key, n in (("short", 1), ("long", 3), ("longest", 9))
        for day in range(n)
    ]
    rows = [
        (key, day, 8 * day + t, rng.normal(), 1.0)
        for key, day in key_days
        for t in range(11)
    ]
    minutes_df = make_df(
        spark, rows[::-1], "key string, day int, t int, v double, flat double"
    )
    diffs_df = difference(minutes_df, DAILY_ORDER, MEASURES, missing="zero")
    settings = OneStepSettings(epochs=3, look_back=3, validation=validation)
    packed_models = fit_change_models(
        diffs_df, DAILY_ORDER, ["key"], MEASURES, settings
    ).toArrow()

    set_limit(limits.MAX_HISTORY_ROWS, 14)
    streamed_models = fit_change_models(
        diffs_df, DAILY_ORDER, ["key"], MEASURES, settings
    )
    assert [
        n
        for columns, n in collect_shuffle_stats(streamed_models)
        if {"x", "piece_no"} <= set(columns)
    ] == [3 + 8]
    assert_same_rows(streamed_models, packed_models, tolerance=0)
