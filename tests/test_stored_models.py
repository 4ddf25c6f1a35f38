"""Check stored-model inference jobs against step-by-step reference implementations."""

import json
from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from tests import plain
from tests.support import (
    append_input_file,
    assert_same_rows,
    copy_tables,
    read_input,
    run_sql,
    get_sample_data_dir,
    read_model_tensors,
)
from tidecast.functions.timestamps import TWO_HOURS
from tidecast.models.tree import Tree
from tidecast.plans.image_models import stored_cnn_scoring
from tidecast.plans.images import photo_top_five_tagging, tag_photos_with_model_file
from tidecast.plans.meters_sql import READINGS
from tidecast.plans.series_models import (
    stored_lstm_backtest,
    stored_lstm_one_step,
    stored_lstm_sample_paths,
)
from tidecast.plans.serving import forecast_request_serving
from tidecast.sources.model_store import ModelError
from tidecast.streaming.meters import stream_meter_forecast


def test_one_step_forecasts_match_reference(spark, data_dir):
    model = read_model_tensors(data_dir, "step_lstm")
    expected = []
    for series in read_input(data_dir, "series_records").to_pylist():
        if len(series["target"]) < 3:
            continue
        filled = []
        for value in plain.fill_missing_with_nan(series["target"]):
            filled.append(
                value if np.isfinite(value) else filled[-1] if filled else 0.0
            )
        train_size = int(len(filled) * 0.7)
        lstm = plain.Lstm(model)
        y = np.diff(filled)
        x = np.array([0, *y[:-1]])
        (x_min, x_range), (y_min, y_range) = (
            (v[: train_size - 1].min(), np.ptp(v[: train_size - 1]) or 1)
            for v in (x, y)
        )
        for position in range(1, len(filled)):
            scaled = plain.dense_layer(
                model, "out", lstm.feed(2 * (x[position - 1] - x_min) / x_range - 1)
            )[0]
            predicted = filled[position - 1] + (scaled + 1) * y_range / 2 + y_min
            if position >= train_size:
                ts = series["start_ts"] + position * TWO_HOURS
                expected.append((series["series_id"], ts, filled[position], predicted))
    assert_same_rows(stored_lstm_one_step(spark, data_dir), expected)


def test_sample_paths_follow_model_distribution(spark, awkward):
    model = read_model_tensors(awkward, "path_lstm")
    paths_by_series = defaultdict(list)
    for path in stored_lstm_sample_paths(spark, awkward).toArrow().to_pylist():
        paths_by_series[path["series_id"]].append(path)
    records = [
        series
        for series in read_input(awkward, "series_records").to_pylist()
        if series["target"]
    ]
    assert set(paths_by_series) == {series["series_id"] for series in records}
    assert len(
        {tuple(path["draws"]) for paths in paths_by_series.values() for path in paths}
    ) == 100 * len(records)
    for series in records:
        lstm, scale = plain.warm_up_lstm(model, series["target"])
        warm_state = (lstm.hidden, lstm.cell)
        first_step_params = np.array(lstm.distribution()) * scale
        z_scores = []
        for path in paths_by_series[series["series_id"]]:
            assert (
                path["origin"]
                == series["start_ts"] + (len(series["target"]) - 1) * TWO_HOURS
            )
            assert [path["first_mean"], path["first_deviation"]] == pytest.approx(
                first_step_params
            )
            lstm.hidden, lstm.cell = warm_state
            for sample in np.array(path["draws"]) / scale:
                mean, std = lstm.distribution()
                z_scores.append((sample - mean) / std)
                lstm.feed(sample)
        assert len(z_scores) == 8400
        assert [np.mean(z_scores), np.std(z_scores)] == pytest.approx([0, 1], abs=0.07)


def test_sample_paths_are_independent_of_input_partitioning(spark, tmp_path):
    records = read_input(get_sample_data_dir(), "series_records")
    for row_indices in np.array_split(np.arange(records.num_rows)[::-1], 11):
        append_input_file(tmp_path, "series_records", records.take(row_indices))
    repartitioned_paths_df = stored_lstm_sample_paths(
        spark, copy_tables(tmp_path, "model_weights")
    )
    assert_same_rows(
        repartitioned_paths_df,
        stored_lstm_sample_paths(spark, get_sample_data_dir()),
        tolerance=0,
    )


def test_backtest_scores_paths_sampled_from_history_only(spark, awkward, tmp_path):
    (record,) = (
        read_input(awkward, "series_records")
        .filter(pc.field("series_id") == 1)
        .to_pylist()
    )
    cutoff = len(record["target"]) - 503
    append_input_file(
        tmp_path,
        "series_records",
        [(record | {"target": record["target"][:cutoff]}).values()],
    )
    paths = stored_lstm_sample_paths(
        spark, copy_tables(tmp_path, "model_weights")
    ).collect()
    actuals = plain.fill_missing_with_nan(record["target"][cutoff : cutoff + 84])
    levels = np.array([[0.1], [0.5], [0.9]])
    errors = (
        actuals - np.quantile([path.draws for path in paths], levels[:, 0], axis=0)
    )[:, np.isfinite(actuals)]
    loss = (
        2
        * np.maximum(levels * errors, (levels - 1) * errors).mean(0).sum()
        / np.nansum(np.abs(actuals))
    )
    metrics = (
        errors.shape[1],
        np.sqrt(np.mean(errors[1] ** 2)),
        np.mean((errors[0] >= 0) & (errors[2] <= 0)),
        loss,
    )
    backtest_df = stored_lstm_backtest(spark, awkward)
    assert_same_rows(
        backtest_df.orderBy("series_id", "origin").limit(1),
        [(1, paths[0].origin, *metrics)],
    )
    assert_same_rows(backtest_df.groupBy("series_id").count(), [(1, 6), (5, 6), (9, 6)])


def test_served_quantiles_approximate_analytic_quantiles(spark):
    data_dir = get_sample_data_dir()
    model = read_model_tensors(data_dir, "path_lstm")
    served_pdf = forecast_request_serving(spark, data_dir).toArrow().to_pandas()
    contents = {
        file["file_id"]: file["content"]
        for file in read_input(data_dir, "landed_files").to_pylist()
    }
    normal_quantiles = {0.1: -1.2816, 0.2: -0.8416, 0.5: 0, 0.8: 0.8416, 0.9: 1.2816}
    standardized_errors = []
    for (file_id, instance_no), rows in served_pdf.groupby(["file_id", "instance_no"]):
        request = json.loads(contents[file_id])["request"]
        values = rows.pivot(index="ts", columns="quantile", values="value").sort_index(
            axis=1
        )
        assert (
            values.shape[0] == 84
            and list(values) == request["configuration"]["quantiles"]
        )
        assert (np.diff(values, axis=1) >= 0).all()
        if request["configuration"]["num_samples"] >= 100:
            lstm, scale = plain.warm_up_lstm(
                model, request["instances"][instance_no]["target"]
            )
            mean, std = np.array(lstm.distribution()) * scale
            expected = [
                mean + std * normal_quantiles[round(float(level), 6)]
                for level in values
            ]
            standardized_errors += list(np.abs(values.iloc[0] - expected) / std)
    assert len(standardized_errors) > 50 and max(standardized_errors) < 1


def test_responses_preserve_instance_order_and_include_requested_samples(
    spark, awkward, workspace
):
    result_df = forecast_request_serving(spark, awkward, workspace.path)
    responses = (workspace / "responses").load().orderBy("file_id").collect()
    mixed, defaults, no_levels, no_instances = (
        json.loads(row.response)["predictions"] for row in responses
    )
    assert [prediction is not None for prediction in mixed] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert list(mixed[0]["quantiles"]) == ["0.9", "0.50", "0.5"] and np.shape(
        mixed[0]["samples"]
    ) == (3, 84)
    assert mixed[0]["quantiles"]["0.9"] == pytest.approx(
        np.quantile(mixed[0]["samples"], 0.9, axis=0)
    )
    assert list(defaults[0]) == ["quantiles"] and list(defaults[0]["quantiles"]) == [
        "0.1",
        "0.5",
        "0.9",
    ]
    assert no_levels == [{"quantiles": {}}] and no_instances == []
    assert result_df.count() == (3 * 3 + 3) * 84
    assert (workspace / "rejected").load().count() == 5


def test_streaming_meter_forecasts_match_reference(spark, data_dir):
    on_time_power_sql = f"""
        WITH {READINGS} SELECT meter_id, bucket, coalesce(sum(global_active_power), 0) AS power
        FROM readings WHERE received_at <= bucket + INTERVAL 4 HOUR GROUP BY ALL"""
    model = read_model_tensors(data_dir, "path_lstm")
    expected = []
    for meter_id, buckets in (
        run_sql(on_time_power_sql, data_dir).to_pandas().groupby("meter_id")
    ):
        power = buckets.set_index("bucket").power.resample(TWO_HOURS).sum()
        if len(power) > 1:
            lstm, scale = plain.warm_up_lstm(model, list(power)[:-1])
            for step in range(84):
                mean, _ = lstm.distribution()
                expected.append(
                    (
                        meter_id,
                        step + 1,
                        power.index[-1] + step * TWO_HOURS,
                        mean * scale,
                    )
                )
                lstm.feed(mean)
    assert_same_rows(stream_meter_forecast(spark, data_dir), expected)


def test_garment_scoring_matches_reference_and_writes_one_prediction_per_line(
    spark, data_dir, workspace
):
    model = read_model_tensors(data_dir, "garment_cnn")
    expected = []
    for image in plain.read_valid_images(
        data_dir, "garment", height=28, width=28, channels=1
    ):
        logits = plain.image_logits(model, image["pixels"])
        expected.append(
            (
                image["image_id"],
                image["label"],
                logits.argmax(),
                plain.softmax(logits).max(),
            )
        )
    assert_same_rows(stored_cnn_scoring(spark, data_dir, workspace.path), expected)
    predictions_dir = (workspace / "predictions").current()
    text = b"".join(
        (predictions_dir / name).read_bytes()
        for name in predictions_dir.children()
        if name.endswith(".txt")
    )
    assert text.decode() == "".join(
        f"{predicted}\n" for _, _, predicted, _ in sorted(expected)
    )
    garment_count = (
        read_input(data_dir, "images")["dataset"].to_pylist().count("garment")
    )
    assert (workspace / "unusable").load().count() == garment_count - len(expected)


def test_photo_tags_match_reference(spark, data_dir):
    model = read_model_tensors(data_dir, "photo_net")
    expected = []
    label_rows = [
        row
        for row in read_input(data_dir, "class_labels").to_pylist()
        if row["dataset"] == "photo"
    ]
    class_names = {
        row["class_no"]: b" ".join(row["line"].encode().split()[1:]).decode()
        for row in label_rows
    }
    for photo in plain.read_valid_images(data_dir, "photo", channels=3):
        pixels = plain.resized(photo)
        top, left = ((side - 224) // 2 for side in pixels.shape[:2])
        crop = (
            pixels[top : top + 224, left : left + 224] / 255 - [0.485, 0.456, 0.406]
        ) / [0.229, 0.224, 0.225]
        features = [
            crop[32 * i : 32 * i + 32, 32 * j : 32 * j + 32, c].mean()
            for c, i, j in np.ndindex(3, 7, 7)
        ]
        logits = plain.dense_layer(model, "out", np.array(features))
        for rank, class_no in enumerate(np.argsort(-logits, kind="stable")[:5], 1):
            expected.append(
                (
                    photo["image_id"],
                    rank,
                    class_no,
                    plain.softmax(logits)[class_no],
                    class_names[class_no],
                )
            )
    assert_same_rows(photo_top_five_tagging(spark, data_dir), expected)


@pytest.mark.parametrize(
    "root", [[1, 0.5, 0, 1, -1], [1, 0.5, 1, 2, -1], [5, 0.5, 1, 1, -1]]
)
def test_rejects_tree_with_cycle_dangling_child_or_unknown_feature(root):
    with pytest.raises(ModelError):
        Tree(np.array([root, [-1, 0, -1, -1, 0]]), n_features=4)


def test_photo_tagging_fails_fast_on_invalid_or_missing_model_file(
    spark, awkward, tmp_path
):
    # Dummy file with an .onnx extension but invalid contents.
    (tmp_path / "broken.onnx").write_bytes(b"not a model")
    with pytest.raises(ModelError, match="cannot score"):
        tag_photos_with_model_file(spark, awkward, str(tmp_path / "broken.onnx"))
    with pytest.raises(FileNotFoundError):
        tag_photos_with_model_file(spark, awkward, str(tmp_path / "absent.onnx"))
