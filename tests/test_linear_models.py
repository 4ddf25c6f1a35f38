"""Tests that distributed linear fits match least squares and gradient descent on the full dataset."""

import numpy as np
import pytest

from tests import plain
from tests.support import assert_same_rows, read_input
from tidecast.functions.timestamps import TWO_HOURS
from tidecast.plans.series_models import rolling_backtest


def pooled_training_examples(matrices, window):
    parts = [
        plain.build_linear_examples(m, range(window + 23, int(len(m) * 0.8)), window)
        for m in matrices.values()
    ]
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def test_rolling_backtest(spark, data_dir):
    series, examples, expected = [], [], []
    for record in read_input(data_dir, "series_records").to_pylist():
        values = plain.fill_missing_with_nan(record["target"])
        if len(values) >= 588 and np.isfinite(values[:-503]).any():
            scale = 1 + np.nanmean(np.abs(values[:-503]))
            series.append((record, values, scale))
            windows = (
                values[end - 13 : end] / scale for end in range(13, len(values) - 502)
            )
            examples += [window for window in windows if np.isfinite(window).all()]
    examples = np.array(examples)
    coefficients = np.linalg.lstsq(
        np.column_stack([examples[:, :12], np.ones(len(examples))]), examples[:, 12]
    )[0]
    for record, values, scale in series:
        for origin in range(len(values) - 504, len(values), 84):
            path = list(np.nan_to_num(values[origin - 11 : origin + 1]) / scale)
            for _ in range(84):
                path.append(np.dot([*path[-12:], 1], coefficients))
            errors = np.array(
                [
                    p * scale - a
                    for p, a in zip(path[12:], values[origin + 1 :])
                    if np.isfinite(a)
                ]
            )
            metrics = (
                (np.sqrt(np.mean(errors**2)), np.abs(errors).mean())
                if len(errors)
                else (None, None)
            )
            expected.append(
                (
                    record["series_id"],
                    record["start_ts"] + origin * TWO_HOURS,
                    len(errors),
                    *metrics,
                )
            )
    assert_same_rows(rolling_backtest(spark, data_dir), expected)
