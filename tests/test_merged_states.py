"""Tests that large training runs collect one merged state per round for any shard count, with identical results."""

import json

import numpy as np
import pytest

from tests.support import append_input_file, assert_same_rows
from tidecast import limits
from tidecast.models import training
from tidecast.operators import tasks
from tidecast.plans import image_models


@pytest.fixture
def assert_merges_in_tasks(spark, set_limit, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow
    state_counts = []

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if (
            "state" in table.column_names
            and table.num_rows
            and len(table["state"][0]) > 1
        ):
            state_counts.append(table.num_rows)
        return table

    def check(job, data_dir, **hyperparameters):
        hyperparameters["epochs"] = "1"
        expected = job(spark, data_dir, hyperparameters=hyperparameters).toArrow()
        assert max(state_counts) > 1
        state_counts.clear()
        set_limit(limits.MAX_COLLECTED_BYTES, 100_000)
        assert_same_rows(
            job(spark, data_dir, hyperparameters=hyperparameters), expected, tolerance=0
        )
        assert set(state_counts) == {1}

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return check


def test_states_are_serialized_as_binary_and_survive_multilevel_merge(
    spark, workspace, set_limit, monkeypatch
):
    state_dtypes = []

    def spy_merge_all(partials_df, *args):
        state_dtypes.append(dict(partials_df.dtypes)["state"])
        return tasks.merge_all(partials_df, *args)

    def compute_mean_id(rows, *_):
        state = [0, np.mean([row["example_id"] for row in rows]), 0]
        return {"n_examples": len(rows), "state": state, "metrics": [0]}

    monkeypatch.setattr(training, "merge_all", spy_merge_all)
    monkeypatch.setattr(tasks, "MERGE_FAN_IN", 2)
    set_limit(limits.MAX_COLLECTED_BYTES, 0)
    examples_df = spark.range(8).toDF("example_id")
    schedule = training.Schedule(1, 8, shards=4, local_steps=1)
    result = training.train_data_parallel(
        examples_df, compute_mean_id, np.ones(3, np.float32), schedule, workspace, None
    )
    assert result.state.tolist() == [0, 3.5, 0]
    assert state_dtypes == ["binary"]


def add_images(data_dir, dataset):
    images = np.random.default_rng(0).integers(0, 256, (40, 784)).tolist()
    rows = [
        (i, dataset, "train" if i % 4 else "test", 28, 28, 1, pixels, i % 10)
        for i, pixels in enumerate(images)
    ]
    return append_input_file(data_dir, "images", rows)


def test_digit_training_merges_states_in_tasks(assert_merges_in_tasks, tmp_path):
    assert_merges_in_tasks(
        image_models.digit_classifier_training, add_images(tmp_path, "digit")
    )


def test_fine_tuning_merges_states_in_tasks(assert_merges_in_tasks, tmp_path):
    tensors = image_models.ImageClassifier.untrained(
        image_models.GARMENT_CLASSIFIER_SETTINGS
    ).tensors
    rows = [
        (f"garment_cnn.{name}", list(tensor.shape), tensor.ravel().tolist())
        for name, tensor in tensors.items()
    ]
    append_input_file(tmp_path, "model_weights", rows)
    assert_merges_in_tasks(
        image_models.classifier_fine_tuning, add_images(tmp_path, "garment")
    )


def test_garment_training_merges_states_in_tasks(assert_merges_in_tasks, tmp_path):
    append_input_file(
        tmp_path,
        "class_labels",
        [("garment", label, f"g{label} kind {label}") for label in range(10)],
    )
    assert_merges_in_tasks(
        image_models.garment_classifier_training, add_images(tmp_path, "garment")
    )
