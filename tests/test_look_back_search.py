"""Tests for the per-series look-back search, which uses lagged minutes as recurrent time steps."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import assert_same_rows, make_df, run_sql, get_sample_data_dir
from tidecast.models import one_step
from tidecast.models.layers import unflatten
from tidecast.operators.features import difference
from tidecast.operators.ordered import SeriesOrder
from tidecast.plans.trading import recurrent_look_back_search
from tidecast.plans.trading_sql import AFTERNOON_MINUTES

SHAPES = {"w": (16, 2), "u": (16, 4), "b": (16,), "out_w": (2, 4), "out_b": (2,)}
SERIES_ORDER = SeriesOrder(["key"], ["t"])
FAST_SETTINGS = one_step.OneStepSettings(epochs=2)


def compute_diffs_by_series(data_dir):
    minutes_pdf = run_sql(
        f"WITH {AFTERNOON_MINUTES} FROM afternoons ORDER BY ts", data_dir
    ).to_pandas()
    groups = minutes_pdf.groupby(["mnemonic", "day"])
    return {
        key: group[["price", "volume"]].diff().fillna(0).to_numpy()
        for key, group in groups
    }


def scores(diffs, look_back, weights):
    """Return the test row count, validation loss and test RMSEs from a step-by-step reference LSTM."""
    n_train = int(len(diffs) * 0.7)
    lagged = np.array(
        [
            np.vstack([np.zeros((lag, 2)), diffs])[: len(diffs)]
            for lag in range(look_back, -1, -1)
        ]
    )
    low = lagged[:, :n_train].min(1, keepdims=True)
    span = np.ptp(lagged[:, :n_train], 1, keepdims=True)
    span[span < 1e-9] = 1
    model = unflatten(np.array(weights), SHAPES)
    lstm, errors = plain.Lstm(model), []
    for *inputs, target in (2 * (lagged - low) / span - 1).swapaxes(0, 1):
        errors.append(
            plain.dense_layer(model, "out", [lstm.feed(step) for step in inputs][-1])
            - target
        )
    _, val_errors, test_errors = np.split(
        np.array(errors), [int(n_train * 0.8), n_train]
    )
    return (
        len(test_errors),
        np.square(val_errors).mean(),
        *np.sqrt(np.square(test_errors * span[-1] / 2).mean(0)),
    )


def test_trial_metrics_match_reference_and_best_model_is_saved(
    spark, data_dir, workspace
):
    trials = (
        recurrent_look_back_search(spark, data_dir, workspace.path)
        .toArrow()
        .to_pandas()
    )
    diffs = compute_diffs_by_series(data_dir)
    trial_keys = sorted(zip(trials.mnemonic, trials.trade_date, trials.look_back))
    assert trial_keys == [(*key, look_back) for key in diffs for look_back in (1, 3, 6)]
    for row in trials.itertuples():
        expected = scores(
            diffs[row.mnemonic, row.trade_date], row.look_back, row.weights
        )
        assert (
            row.n_test,
            row.validation_loss,
            row.price_rmse,
            row.volume_rmse,
        ) == pytest.approx(expected, rel=1e-8)
    best = trials.sort_values(["validation_loss", "look_back"]).drop_duplicates(
        ["mnemonic", "trade_date"]
    )
    assert sorted(best.index) == list(trials.index[trials.best])
    saved_df = (
        (workspace / "models")
        .load()
        .select("mnemonic", F.to_date("trade_date").alias("trade_date"), "look_back")
    )
    assert_same_rows(
        saved_df, pa.Table.from_pandas(best[saved_df.columns], preserve_index=False)
    )
    assert (workspace / "losses").load().count() == 30 * len(trials)
    if data_dir == get_sample_data_dir("sf0.001"):
        test_diffs = (
            diffs[row.mnemonic, row.trade_date][-row.n_test :, 1]
            for row in best.itertuples()
        )
        baseline_rmse = [
            np.sqrt(np.square(volume_diffs).mean()) for volume_diffs in test_diffs
        ]
        assert (best.volume_rmse < baseline_rmse).mean() > 0.5


def make_random_walk_diffs(spark, lengths, last=0.0):
    """Return differenced random walks with a 75/25 train/test split, adding ``last`` to each walk's final value."""
    rows = []
    for key, n in enumerate(lengths):
        values = np.random.default_rng(key).normal(size=n).cumsum() + last * (
            np.arange(n) == n - 1
        )
        rows += [
            (key, t, "train" if t < 0.75 * n else "test", value)
            for t, value in enumerate(values)
        ]
    return difference(
        make_df(spark, rows, "key int, t int, split string, v double"),
        SERIES_ORDER,
        ["v"],
        missing="zero",
    )


def test_weights_are_independent_of_test_data_and_other_series(spark):
    def fit_weights(diffs_df):
        return one_step.compare_look_backs(
            diffs_df, SERIES_ORDER, ["v"], [1, 3], FAST_SETTINGS
        ).select("key", "look_back", "weights")

    batched_df = fit_weights(
        make_random_walk_diffs(spark, [20, 300, *range(10, 40)], last=1e6)
    ).filter("key = 0")
    assert sorted(batched_df.collect()) == sorted(
        fit_weights(make_random_walk_diffs(spark, [20])).collect()
    )


def test_apply_change_models_supports_mixed_look_backs(spark):
    diffs_df = make_random_walk_diffs(spark, [24, 40])
    trials_df = one_step.compare_look_backs(
        diffs_df, SERIES_ORDER, ["v"], [1, 4], FAST_SETTINGS
    )
    models_df = trials_df.filter(F.col("look_back") == 1 + 3 * F.col("key"))
    test_df = one_step.apply_change_models(
        diffs_df, SERIES_ORDER, ["key"], ["v"], models_df
    ).filter("split = 'test'")
    rmse_df = test_df.groupBy("key").agg(
        F.sqrt(F.avg((F.col("v_predicted") - F.col("v")) ** 2)).alias("v_rmse")
    )
    assert_same_rows(rmse_df, models_df.select("key", "v_rmse"))


def test_short_series_are_not_padded_to_longest_history():
    series = [{"x": np.zeros(6 * n), "look_back": 3} for n in [1000] + [5] * 500]
    examples = one_step._Examples(series, 2, np.float32)
    assert (
        sum(x.size for _, x in examples.walk(0, examples.lengths))
        == examples._x.size
        == 6 * 3500
    )
