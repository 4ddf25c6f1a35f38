"""Tests for the invariants of job results and for jobs' side outputs."""

import gzip
import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.awkward import START
from tests.support import (
    append_input_file,
    assert_same_rows,
    read_input,
    run_sql,
    get_sample_data_dir,
)
from tidecast.plans import (
    forecasts,
    images,
    plants,
    series,
    series_models,
    serving,
    trading,
)
from tidecast.plans.forecasts_sql import DRAWS
from tidecast.sources.model_store import model_table


def list_output_files(output, pattern):
    return sorted(Path(output.current().path).glob(pattern))


def assert_ranks_are_close(estimates, values, group_keys):
    groups = values.to_pandas().groupby(group_keys).value
    estimates = estimates.toArrow().to_pylist()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group(tuple(row[key] for key in group_keys))
        assert row["n"] == len(group)
        for quantile_col in row.keys() - {"n", *group_keys}:
            level = int(quantile_col[1:]) / 100
            assert (group <= row[quantile_col]).mean() >= level - 0.01 and (
                group < row[quantile_col]
            ).mean() <= level + 0.01


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors_sql = f"""WITH {DRAWS}
        SELECT step, abs(draw - actual) AS value FROM draws JOIN cases USING (series_id, origin, step)"""
    assert_ranks_are_close(
        forecasts.approx_error_quantiles(spark, data_dir),
        run_sql(errors_sql, data_dir),
        ["step"],
    )


def test_batches_are_full_and_only_train_split_is_reshuffled(spark, tmp_path):
    batches_df = images.assign_batches(spark, get_sample_data_dir())
    batches_pdf = batches_df.toArrow().to_pandas().sort_values(["batch_no", "slot"])
    for (_, split), group in batches_pdf.groupby(["dataset", "split"]):
        sorted_ids = tuple(sorted(set(group.image_id)))
        orderings = set()
        for _, epoch in group.groupby("epoch"):
            assert list(zip(epoch.batch_no, epoch.slot)) == [
                divmod(i, 256) for i in range(len(sorted_ids))
            ]
            orderings.add(tuple(epoch.image_id))
        assert len(orderings - {sorted_ids}) == (10 if split == "train" else 0)
    table = read_input(get_sample_data_dir(), "images")
    assert len(batches_pdf) == 10 * table.num_rows
    for indices in np.array_split(np.arange(table.num_rows)[::-1], 3):
        append_input_file(tmp_path, "images", table.take(indices))
    assert_same_rows(images.assign_batches(spark, str(tmp_path)), batches_df)


def test_resized_photos_match_reference(spark, data_dir, workspace):
    expected = []
    for photo in plain.read_valid_images(data_dir, "photo", channels=3):
        planes = enumerate(plain.resized(photo).transpose(2, 0, 1))
        expected += [
            (photo["image_id"], c, *plane.shape, plane.mean(1), plane.mean(0))
            for c, plane in planes
        ]
    assert_same_rows(
        images.resize_photos(spark, data_dir, workspace.path), expected, tolerance=1e-7
    )
    stored = (
        (workspace / "resized")
        .load()
        .filter(F.col("image_id") == photo["image_id"])
        .toArrow()
    )
    np.testing.assert_allclose(
        stored["pixels"][0].values, plain.resized(photo).ravel(), atol=1e-4
    )


def test_forecast_requests_round_trip(spark, data_dir):
    def encode_missing(values):
        return [
            value if np.isfinite(value) else "NaN"
            for value in plain.fill_missing_with_nan(values or [])
        ]

    records = {
        row["series_id"]: row
        for row in read_input(data_dir, "series_records").to_pylist()
        if row["target"]
    }
    configuration = {
        "num_samples": 100,
        "output_types": ["quantiles"],
        "quantiles": ["0.1", "0.5", "0.9"],
    }
    rows = serving.forecast_request_encoding(spark, data_dir).collect()
    assert len(rows) == len(records)
    for series_id, request, *summary in rows:
        record = records[series_id]
        start = f"{record['start_ts']:%Y-%m-%d %H:%M:%S}"
        target = encode_missing(record["target"])
        cat = record["cat"]
        features = [encode_missing(feature) for feature in record["dynamic_feat"] or []]
        fields = {
            "start": start,
            "target": target,
            "cat": cat,
            "dynamic_feat": features or None,
        }
        instance = {name: value for name, value in fields.items() if value is not None}
        assert json.loads(request) == {
            "instances": [instance],
            "configuration": configuration,
        }
        assert summary == [start, len(target), target.count("NaN"), cat, len(features)]


def test_json_export_encodes_missing_values_as_nan_and_omits_null_fields(
    spark, awkward, workspace
):
    series.record_format_export(spark, awkward, workspace.path)
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in list_output_files(workspace / "json_gzip", "*.json.gz")
    )
    records = {
        record["series_id"]: record for record in map(json.loads, content.splitlines())
    }
    assert records[2] == {"series_id": 2, "start": "2021-02-01 00:00:00", "target": []}
    assert (
        records[4]["dynamic_feat"] == [None, [1.0, "NaN"], []]
        and records[1]["cat"] == 0
    )


def test_writes_one_response_file_per_accepted_payload(spark, awkward, workspace):
    (accepted,) = (
        plants.payload_scoring(spark, awkward, workspace.path)
        .filter("status = 200")
        .collect()
    )
    (file,) = list_output_files(workspace / "responses", "*/*.txt")
    assert (
        file.parent.name == f"file_id={accepted.file_id}"
        and file.read_text("utf-8") == accepted.response
    )
    assert_same_rows(
        (workspace / "refused").load().groupBy("status").count(), [(400, 6), (415, 3)]
    )


def test_series_with_short_features_are_reported(spark, awkward, workspace):
    series.attach_covariates(spark, awkward, workspace.path)
    assert_same_rows((workspace / "short_features").load(), [(4, 0, 174)])


def test_stored_ranges_invert_min_max_scaling(spark, awkward, workspace):
    examples_df = trading.volume_supervised_table(spark, awkward, workspace.path)
    joined_df = examples_df.join((workspace / "ranges").load(), "mnemonic")
    unscaled_df = joined_df.select(
        "ts",
        F.round((F.col("y_scaled") + 1) * F.col("y_range") / 2 + F.col("y_min")).alias(
            "y"
        ),
    )
    assert_same_rows(unscaled_df, examples_df.select("ts", F.col("y").cast("double")))


def test_model_store_upserts_by_series_id(spark, tmp_path, workspace):
    batches = {"first": [(1, [1, 2, 4]), (2, [1, 2, 4])], "second": [(2, [1, 3, 9])]}
    for name, records in batches.items():
        rows = [(series_id, START, target, None, None) for series_id, target in records]
        series_models.series_model_store(
            spark,
            append_input_file(tmp_path / name, "series_records", rows),
            workspace.path,
        )
    stored_df = model_table(workspace / "models", "series_id bigint").read()
    assert_same_rows(
        stored_df.select("series_id", "weights"), [(1, [2, 0]), (2, [3, 0])]
    )
