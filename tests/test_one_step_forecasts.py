"""Tests for per-series one-step LSTM forecasts on trade bars."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import (
    append_input_file,
    assert_matches_sql,
    assert_same_rows,
    read_input,
    get_sample_data_dir,
)
from tidecast.plans.trading import market_volume_forecast, price_volume_forecast
from tidecast.plans.trading_sql import MARKET_TEST_MINUTES, SECURITY_TEST_MINUTES

FAST_HYPERPARAMETERS = {"epochs": "2"}


def rmse(errors):
    return np.sqrt(np.square(errors).mean())


def test_market_forecasts_beat_naive_baseline(spark, workspace):
    result_df = market_volume_forecast(spark, get_sample_data_dir(), workspace.path)
    assert_matches_sql(
        result_df.drop("predicted"), MARKET_TEST_MINUTES, get_sample_data_dir()
    )
    pdf = result_df.toArrow().to_pandas()
    model_rmse = (pdf.predicted - pdf.actual).groupby(pdf.ts.dt.date).agg(rmse)
    baseline_rmse = (pdf.previous - pdf.actual).groupby(pdf.ts.dt.date).agg(rmse)
    assert (model_rmse < baseline_rmse).mean() > 0.5
    reported_errors = (workspace / "errors").load().orderBy("trade_date").collect()
    assert [row.rmse for row in reported_errors] == pytest.approx(model_rmse)
    losses = (workspace / "losses").load().toArrow().to_pandas().groupby("epoch")
    assert list(losses.validation_loss.count()) == [len(model_rmse)] * 30
    assert losses.train_loss.mean()[29] < losses.train_loss.mean()[0]
    assert not (workspace / "invalid_bars").load().isEmpty()


def test_security_volume_forecasts_beat_naive_baseline(spark):
    pdf = (
        price_volume_forecast(spark, get_sample_data_dir())
        .toArrow()
        .to_pandas()
        .sort_values("ts")
    )
    series_keys = [pdf.mnemonic, pdf.ts.dt.date]
    baseline_errors = pdf.volume.groupby(series_keys).diff()
    model_errors = (pdf.predicted_volume - pdf.volume).where(baseline_errors.notna())
    assert (
        model_errors.groupby(series_keys).agg(rmse)
        < baseline_errors.groupby(series_keys).agg(rmse)
    ).mean() > 0.5


def test_forecasts_are_finite_for_edge_case_series(spark, awkward):
    market_df = market_volume_forecast(
        spark, awkward, hyperparameters=FAST_HYPERPARAMETERS
    )
    securities_df = price_volume_forecast(
        spark, awkward, hyperparameters=FAST_HYPERPARAMETERS
    )
    assert_matches_sql(market_df.drop("predicted"), MARKET_TEST_MINUTES, awkward)
    assert np.isfinite(market_df.toArrow()["predicted"]).all()
    assert_matches_sql(
        securities_df.drop("predicted_price", "predicted_volume"),
        SECURITY_TEST_MINUTES,
        awkward,
    )
    pdf = securities_df.toArrow().to_pandas().sort_values("ts")
    assert np.isfinite(pdf.predicted_volume).all()
    assert list(pdf.query("mnemonic == 'FLAT'").predicted_price.notna()) == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("job", [market_volume_forecast, price_volume_forecast])
def test_predictions_do_not_leak_current_or_future_values(spark, tmp_path, job):
    bars = read_input(get_sample_data_dir("sf0.001"), "trade_bars")
    perturbed_volume = pc.if_else(
        pc.greater_equal(bars["trade_time"], "14:50"),
        pa.scalar(10**9),
        bars["traded_volume"],
    )
    append_input_file(
        tmp_path,
        "trade_bars",
        bars.drop_columns("traded_volume").append_column(
            "traded_volume", perturbed_volume
        ),
    )

    def predict_through_cutoff(data_dir):
        pdf = (
            job(spark, data_dir, hyperparameters=FAST_HYPERPARAMETERS)
            .toArrow()
            .to_pandas()
        )
        early_pdf = pdf[pdf.ts.dt.strftime("%H:%M") <= "14:50"].filter(
            regex="mnemonic|ts|predicted"
        )
        return pa.Table.from_pandas(early_pdf, preserve_index=False)

    assert_same_rows(
        predict_through_cutoff(str(tmp_path)),
        predict_through_cutoff(get_sample_data_dir("sf0.001")),
    )
