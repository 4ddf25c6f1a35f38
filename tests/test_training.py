"""Tests for the shared training loop and hyperparameter parsing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import counting_jobs
from tidecast.models.image_classifier import ClassifierSettings
from tidecast.models.settings import parse_settings
from tidecast.models.training import (
    Schedule,
    split_fixed_size_batches,
    train_data_parallel,
)

INITIAL_WEIGHTS = np.zeros(1, np.float32)


def make_examples_df(spark, count):
    return spark.range(count).select(
        F.col("id").alias("example_id"), F.col("id").cast("double").alias("x")
    )


def make_mean_descent_step():
    """Return a gradient descent step that halves the distance between the state and the shard mean."""

    def train_step(rows, state, steps, rng):
        errors = state - [row["x"] for row in rows]
        return {
            "n_examples": len(rows),
            "state": state - errors.mean() / 2,
            "metrics": [np.square(errors).mean()],
        }

    return train_step


def test_single_local_step_matches_full_batch_step(spark, workspace):
    schedule = Schedule(epochs=2, batch_size=1001, shards=67, local_steps=1)
    state, history = train_data_parallel(
        make_examples_df(spark, 1001),
        make_mean_descent_step(),
        INITIAL_WEIGHTS,
        schedule,
        workspace,
        None,
    )
    assert state == pytest.approx([375])
    assert [entry["n_examples"] for entry in history] == [1001, 1001]


def test_training_resumes_from_checkpoint_unless_data_changes(spark, workspace):
    schedule = Schedule(epochs=4, batch_size=100, shards=6, local_steps=1)
    evaluated_weights = []

    def interrupt_third_epoch(state):
        evaluated_weights.append(state[0])
        if len(evaluated_weights) == 3:
            raise KeyboardInterrupt
        return {}

    def train(count):
        examples_df = make_examples_df(spark, count)
        train_step = make_mean_descent_step()
        return train_data_parallel(
            examples_df,
            train_step,
            INITIAL_WEIGHTS,
            schedule,
            workspace,
            None,
            evaluate=interrupt_third_epoch,
        )

    with pytest.raises(KeyboardInterrupt):
        train(33)
    assert [entry["epoch"] for entry in train(33).history] == [0, 1, 2, 3]
    assert evaluated_weights == pytest.approx([8, 12, 14, 14, 15])
    assert train(65).state == pytest.approx([30])


def test_cache_eviction_does_not_change_result(spark, workspace):
    def noisy_step(rows, state, steps, rng):
        return {
            "n_examples": len(rows),
            "state": state + rng.choice([row["x"] for row in rows]),
            "metrics": [0.0],
        }

    def clear_cache(state):
        spark.catalog.clearCache()
        return {}

    schedule = Schedule(epochs=3, batch_size=50, shards=6, local_steps=1)
    examples_df = make_examples_df(spark, 100)
    baseline = train_data_parallel(
        examples_df, noisy_step, INITIAL_WEIGHTS, schedule, workspace, "first run"
    )
    with_eviction = train_data_parallel(
        examples_df.repartition(7),
        noisy_step,
        INITIAL_WEIGHTS,
        schedule,
        workspace,
        None,
        evaluate=clear_cache,
    )
    assert with_eviction.state == baseline.state


def test_early_stopping_keeps_best_epoch(spark, workspace):
    def preset_loss_step(rows, state, steps, rng):
        return {
            "n_examples": len(rows),
            "state": state + 1,
            "metrics": [[3.0, 1.0, 1.0, 2.0, 0.0][int(state[0])]],
        }

    schedule = Schedule(epochs=5, batch_size=100, shards=1, local_steps=1, patience=2)
    for _ in range(2):
        state, history = train_data_parallel(
            make_examples_df(spark, 3),
            preset_loss_step,
            INITIAL_WEIGHTS,
            schedule,
            workspace,
            None,
        )
        assert state == [2] and [entry["loss"] for entry in history] == [3, 1, 1, 2]


@pytest.mark.parametrize("shards", [1, 12])
def test_epoch_covers_all_examples_with_same_step_count_for_any_shard_count(
    spark, workspace, shards
):
    def count_steps(rows, state, steps, rng):
        return {
            "n_examples": len(rows),
            "state": state + steps,
            "metrics": [np.mean([row["x"] for row in rows])],
        }

    schedule = Schedule(epochs=1, batch_size=100, shards=shards, local_steps=4)
    state, (epoch,) = train_data_parallel(
        make_examples_df(spark, 1001),
        count_steps,
        INITIAL_WEIGHTS,
        schedule,
        workspace,
        None,
    )
    assert state == pytest.approx([11]) and (epoch["n_examples"], epoch["loss"]) == (
        1001,
        pytest.approx(500),
    )


def test_best_epoch_is_selected_by_loss_of_merged_weights(spark, workspace):
    def decreasing_loss_step(rows, state, steps, rng):
        return {"n_examples": len(rows), "state": state + 1, "metrics": -state}

    def evaluate(state):
        return {"loss": abs(float(state[0]) - 2)}

    schedule = Schedule(epochs=9, batch_size=3, shards=1, local_steps=1, patience=1)
    result = train_data_parallel(
        make_examples_df(spark, 3),
        decreasing_loss_step,
        INITIAL_WEIGHTS,
        schedule,
        workspace,
        None,
        evaluate=evaluate,
    )
    assert result.state == [2]


@pytest.mark.parametrize("settings", [ClassifierSettings()])
def test_layout_scales_shards_but_not_rounds_or_steps(settings):
    schedule = settings.schedule()
    large = schedule.layout(2**24)
    larger = schedule.layout(2**34)
    assert larger.shards == 1024 * large.shards and larger.steps == large.steps
    assert larger.rounds == large.rounds == settings.merges


def test_spark_jobs_per_epoch_do_not_grow_with_row_count(spark, workspace):
    def report_mean_step(rows, state, steps, rng):
        return {
            "n_examples": len(rows),
            "state": state,
            "metrics": [np.mean([row["x"] for row in rows])],
        }

    def count_second_epoch_jobs(count):
        with counting_jobs(spark) as get_job_count:
            options = {"evaluate": lambda _: {"jobs": get_job_count()}}
            _, (first, second) = train_data_parallel(
                make_examples_df(spark, count),
                report_mean_step,
                INITIAL_WEIGHTS,
                schedule,
                workspace,
                None,
                **options
            )
        assert (second["n_examples"], second["loss"]) == (
            count,
            pytest.approx((count - 1) / 2),
        )
        return second["jobs"] - first["jobs"]

    schedule = Schedule(
        epochs=2, batch_size=10, shards=2, local_steps=2, merges=2, longest_round=20
    )
    assert schedule.layout(4000).shards == 20
    assert count_second_epoch_jobs(40) == count_second_epoch_jobs(4000) > 0


def test_long_rounds_are_processed_in_chunks_and_reshuffled_each_epoch(
    spark, workspace
):
    def record_chunk_stats(rows, state, steps, rng):
        first_example = state[2] or rows[0]["x"] + 1
        return {
            "n_examples": len(rows),
            "state": [state[0] + steps, max(state[1], len(rows)), first_example],
            "metrics": [0.0],
        }

    def pop_first_example(state):
        first_example, state[2] = float(state[2]), 0
        return {"first": first_example}

    schedule = Schedule(
        epochs=3, batch_size=2, shards=1, local_steps=1, merges=2, longest_round=None
    )
    initial_state = np.zeros(3, np.float32)
    state, history = train_data_parallel(
        make_examples_df(spark, 2001),
        record_chunk_stats,
        initial_state,
        schedule,
        workspace,
        None,
        (),
        pop_first_example,
    )
    assert list(state[:2]) == [3 * 1001, 256]
    assert [entry["n_examples"] for entry in history] == [2001] * 3 and len(
        {entry["first"] for entry in history}
    ) == 3


def test_outer_momentum_applies_only_to_weights_and_survives_restart(spark, workspace):
    def count_steps(rows, state, steps, rng):
        return {"n_examples": len(rows), "state": state + steps, "metrics": [0.0]}

    evaluated_states = []

    def interrupt_once(state):
        evaluated_states.append(state.copy())
        if len(evaluated_states) == 3:
            raise KeyboardInterrupt
        return {}

    def train():
        schedule = Schedule(
            epochs=8,
            batch_size=5,
            shards=2,
            local_steps=10,
            whole_batches=True,
            outer_momentum=0.5,
        )
        initial_state = np.zeros(2, np.float32)
        train_data_parallel(
            make_examples_df(spark, 100),
            count_steps,
            initial_state,
            schedule,
            workspace,
            None,
            (),
            interrupt_once,
            n_weights=1,
        )

    with pytest.raises(KeyboardInterrupt):
        train()
    train()
    weight_deltas, counter_deltas = np.diff(
        evaluated_states[:2] + evaluated_states[3:], axis=0, prepend=0
    ).T
    assert (
        list(weight_deltas) == [20 - 10 / 2**epoch for epoch in range(8)]
        and list(counter_deltas) == [10] * 8
    )


def test_pipelined_evaluation_matches_sequential_without_extra_epochs(spark, workspace):
    def increment_step(rows, state, steps, rng):
        return {"n_examples": len(rows), "state": state + 1, "metrics": [0.0]}

    def distance_from_two(rows, state):
        return abs(state[0] - 2) * len(rows), len(rows)

    def train(epochs_ahead):
        schedule = Schedule(epochs=9, batch_size=3, shards=1, local_steps=1, patience=2)
        options = {"score_shard": distance_from_two, "epochs_ahead": epochs_ahead}
        with counting_jobs(spark) as get_job_count:
            state, history = train_data_parallel(
                make_examples_df(spark, 3),
                increment_step,
                INITIAL_WEIGHTS,
                schedule,
                workspace,
                epochs_ahead,
                **options
            )
            return list(state), [entry["loss"] for entry in history], get_job_count()

    sequential_result = train(0)
    assert train(2) == sequential_result and sequential_result[:2] == (
        [2],
        [1, 0, 1, 2],
    )


@pytest.mark.parametrize(
    ("examples", "sizes"),
    [(1, [1]), (32, [32]), (33, [17, 16]), (96, [32] * 3), (100, [32, 32, 18, 18])],
)
def test_batches_are_full_except_last_two(examples, sizes):
    batches = split_fixed_size_batches(examples, 32, np.random.default_rng(0))
    assert list(map(len, batches)) == sizes and sorted(np.concatenate(batches)) == list(
        range(examples)
    )


def test_parses_hyperparameters_from_strings():
    settings = parse_settings(
        ClassifierSettings(),
        {"epochs": "3", "learning_rate": "1e-2", "hidden": "32,16"},
    )
    assert (settings.epochs, settings.learning_rate, settings.hidden) == (
        3,
        0.01,
        (32, 16),
    )


@pytest.mark.parametrize(
    ("defaults", "given", "message"),
    [
        (ClassifierSettings(), {"side": "8"}, "do not fit"),
    ],
)
def test_rejects_invalid_hyperparameters(defaults, given, message):
    with pytest.raises(ValueError, match=message):
        parse_settings(defaults, given)
