"""Tests that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tidecast.cli import find_jobs
from tidecast.plans import (
    demand_sql,
    events_sql,
    forecasts_sql,
    images_sql,
    ingest_sql,
    loads_sql,
    meters_sql,
    plants_sql,
    runs_sql,
    scores_sql,
    series_sql,
    serving_sql,
    trading_sql,
)
from tidecast.streaming import results_sql

JOBS = find_jobs()
SQL_MODULES = [
    *(
        demand_sql,
        events_sql,
        forecasts_sql,
        images_sql,
        ingest_sql,
        loads_sql,
        meters_sql,
        plants_sql,
    ),
    *(runs_sql, scores_sql, series_sql, serving_sql, trading_sql, results_sql),
]
SQL_BY_JOB = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}

SIZE_DEPENDENT_JOBS = [
    "bar_lag_features",
    "best_epoch",
    "context_windows",
    "forecast_anchor_comparison",
    "forecast_beside_actuals",
    "hourly_event_forecast_errors",
    "keep_first_date",
    "named_confusion_counts",
    "point_forecast_errors",
    "range_quantiles",
    "sample_quantiles",
    "stream_training_monitor",
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(JOBS[job](spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_and_skewed_input_code_paths_match_reference_sql(spark, awkward, job):
    assert_matches_sql(JOBS[job](spark, awkward), SQL_BY_JOB[job], awkward)
