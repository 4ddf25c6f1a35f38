"""Data-parallel training of a single model at any scale, using local SGD with model averaging (Stich, 2019).

Examples are partitioned evenly into shards once and cached. In each round, which is one Spark job, every shard runs
local steps from the same weights, and the results are averaged. The number of rounds per epoch is bounded: more data
first lengthens the rounds and then adds shards, so run time depends on the cluster rather than on a growing sequence of
jobs. The layout depends only on the data size, so the model is reproducible on any cluster. Shards run as ordinary
Spark tasks: they queue for cores, and a lost shard is recomputed from its lineage.

Shards that process different batches in parallel each take fewer steps than a single shard would. The learning rate is
scaled up to match (Goyal et al., 2017), so that after averaging every batch has updated the weights at the configured
rate. Momentum between rounds (Chen and Huo, 2016) compensates for the remaining gap.
"""

import hashlib
import json
import logging
import math
import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import batched, count, groupby, islice, pairwise
from typing import Any, NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.values import integer_divide
from tidecast.limits import MAX_COLLECTED_BYTES
from tidecast.operators.ordered import SeriesOrder, with_position
from tidecast.operators.tasks import Row, merge_all, reduce_consecutive_rows
from tidecast.session import create_local_dataframe
from tidecast.sources.model_store import load_description, load_model, save_model
from tidecast.sources.workspace import Location

logger = logging.getLogger(__name__)

STATE_FIELDS = "n_examples bigint, state array<float>, metrics array<double>"
# Spark transfers binary values to a Python worker in a single copy, but arrays element by element.
_SERIALIZED_STATE_FIELDS = "n_examples bigint, state binary, metrics array<double>"
# A task buffers the examples for this many steps at a time, regardless of round length.
_STEPS_IN_MEMORY = 128
_SCORING_BATCH_SIZE = 256
# With fewer whole batches per shard, task startup overhead would exceed training time.
_MIN_STEPS = 4
# A larger learning rate would overshoot. Much more momentum, on top of the optimizer's own, makes the loss oscillate.
_MAX_RATE_FACTOR = 8
_OUTER_MOMENTUM = 0.4
# Standard Adam defaults.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_ADAM_EPSILON = 1e-8


def adam_update(
    weights: np.ndarray,
    moments: Sequence[np.ndarray],
    gradient: np.ndarray,
    step: float | np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one Adam update (Kingma and Ba, 2015) to ``weights`` and ``moments`` in place. ``step`` is 1-based."""
    first_moment, second_moment = moments
    delta = gradient - first_moment
    delta *= 1 - _ADAM_BETA1
    first_moment += delta
    np.multiply(gradient, gradient, delta)
    delta -= second_moment
    delta *= 1 - _ADAM_BETA2
    second_moment += delta
    del delta
    denominator = second_moment / (1 - _ADAM_BETA2**step)
    np.sqrt(denominator, denominator)
    denominator += _ADAM_EPSILON
    weights -= np.divide(
        learning_rate / (1 - _ADAM_BETA1**step) * first_moment, denominator, denominator
    )


class AdamState:
    """Weights, both moments and the step count as views of one flat ``vector``, for averaging and storage."""

    def __init__(self, vector: np.ndarray) -> None:
        self.vector = vector.copy()
        self.weights, *self._moments = np.split(self.vector[:-1], 3)

    @classmethod
    def start(cls, weights: np.ndarray) -> "AdamState":
        """Create the initial state, with the moments and step count set to zero."""
        return cls(
            np.concatenate([weights, np.zeros(2 * len(weights) + 1, weights.dtype)])
        )

    def step(
        self, gradient: np.ndarray, learning_rate: float, clip: float = math.inf
    ) -> None:
        """Apply one Adam update, with the gradient clipped element-wise to ``[-clip, clip]``."""
        self.vector[-1] += 1
        adam_update(
            self.weights,
            self._moments,
            np.clip(gradient, -clip, clip),
            float(self.vector[-1]),
            learning_rate,
        )


def clip_gradient_norm(gradient: np.ndarray, max_norm: float) -> np.ndarray:
    """Return the gradient, scaled down if its L2 norm exceeds ``max_norm`` (Pascanu et al., 2013)."""
    norm = math.sqrt(np.square(gradient, dtype=np.float64).sum())
    return gradient * (max_norm / norm) if norm > max_norm else gradient


def split_even_batches(
    examples: int, steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Shuffle ``range(examples)`` into ``steps`` evenly sized batches, or fewer if there are not enough examples."""
    return np.array_split(rng.permutation(examples), min(steps, examples))


def split_fixed_size_batches(
    examples: int, size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Shuffle ``range(examples)`` into batches of ``size``, splitting the remainder evenly over the last two.

    Matrix multiplication is fastest at typical round batch sizes, and a tiny last batch would give a noisy gradient.
    """
    *full_batches, remainder = np.split(
        rng.permutation(examples), range(size, examples - size, size)
    )
    return full_batches + np.array_split(remainder, 1 + (len(remainder) > size))


def average_states(results: list[Row]) -> Row:
    """Average rows with the ``STATE_FIELDS`` schema, weighted by example count."""
    counts = [result["n_examples"] for result in results]
    weighted_sum = sum(
        np.multiply(result["state"], result["n_examples"], dtype=np.float64)
        for result in results
    )
    metrics = np.average(
        [result["metrics"] for result in results], axis=0, weights=counts
    )
    return {
        "n_examples": sum(counts),
        "state": (weighted_sum / sum(counts)).astype(np.float32),
        "metrics": metrics,
    }


def _serialize_state(result: Row) -> Row:
    return result | {
        "state": np.array(np.asarray(result["state"], np.float32).tobytes(), object)
    }


def _average_serialized_states(results: list[Row]) -> Row:
    """Apply ``average_states`` to states that are either bytes from the shards or arrays from an earlier merge."""
    return average_states(
        [
            result | {"state": np.frombuffer(result["state"], np.float32)}
            for result in results
        ]
    )


def compute_run_fingerprint(*parts: Any) -> str:
    """Hash a run's data and settings into a checkpoint key, so that only an identical run can resume from it."""
    return hashlib.sha256(json.dumps(parts, default=repr).encode()).hexdigest()[:16]


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent content hash."""
    n_rows, digest = df.select(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
    ).first()
    return n_rows, int(digest or 0)


class EpochLayout(NamedTuple):
    """Epoch plan: ``shards`` tasks process ``at_once`` batches in parallel, for ``steps`` steps across ``rounds``."""

    shards: int
    at_once: int
    steps: int
    rounds: int

    @property
    def rate_factor(self) -> int:
        """Per-shard learning rate multiplier for an adaptive optimizer such as Adam."""
        return min(self.at_once, _MAX_RATE_FACTOR)


@dataclass(frozen=True)
class Schedule:
    """Settings for training duration and parallelism.

    Each batch of ``batch_size`` examples is split across ``shards`` tasks. With ``whole_batches``, each task processes
    its own batches instead, and tasks that would get very few are not launched. States are merged every ``local_steps``
    steps, but at most ``merges`` times per epoch. If a round would then exceed ``longest_round`` steps, more tasks are
    added; None fixes the task count at ``shards``. A single shard is never scaled out, so it trains sequentially at any
    data size. Split batches with one local step of plain gradient descent are also equivalent to sequential training.

    When batches run in parallel, each round's weight update is applied again afterwards, scaled by ``outer_momentum``.

    ``patience`` enables early stopping: only epochs that lower the loss are kept, and training stops after that many
    consecutive epochs fail to lower it by more than ``min_improvement``.
    """

    epochs: int
    batch_size: int
    shards: int
    local_steps: int
    patience: int | None = None
    min_improvement: float = 0.0
    seed: int = 0
    merges: int = 8
    longest_round: int | None = 128
    whole_batches: bool = False
    outer_momentum: float = _OUTER_MOMENTUM

    def layout(self, examples: int) -> EpochLayout:
        """Compute the epoch layout for the given number of examples."""
        n_batches = max(-(-examples // self.batch_size), 1)
        parallel_batches = self.shards if self.whole_batches else 1
        if self.longest_round is not None and self.shards > 1:
            min_parallel_batches = -(
                -n_batches // (self.merges * max(self.longest_round, self.local_steps))
            )
            parallel_batches = max(
                min(parallel_batches, n_batches // _MIN_STEPS), min_parallel_batches
            )
        steps = -(-n_batches // parallel_batches)
        shards = (
            parallel_batches if self.whole_batches else parallel_batches * self.shards
        )
        return EpochLayout(
            shards,
            parallel_batches,
            steps,
            min(self.merges, -(-steps // self.local_steps)),
        )


TrainShard = Callable[[list[Row], np.ndarray, int, np.random.Generator], Row]
ScoreShard = Callable[[Sequence[Row], np.ndarray], Sequence[float]]


@dataclass(frozen=True)
class _Shards:
    """Cached ``rows`` with one partition per ``slot``, indexed within it by ``place`` in ``[0, size)``.

    States larger than ``largest_collected`` bytes are merged on the executors, so a round collects only one state.
    """

    rows: DataFrame
    layout: EpochLayout
    size: int
    rows_per_step: float
    largest_collected: int

    def _merged(
        self,
        rows: DataFrame,
        shard_fn: Callable[[int, Iterator[Row]], Row],
        in_tasks: bool,
    ) -> Row | None:
        sorted_rows = rows.sortWithinPartitions("slot", "place")
        n_shards = self.layout.shards
        if in_tasks and n_shards > 1:
            serialized = reduce_consecutive_rows(
                sorted_rows,
                "slot",
                lambda shard_id, shard_rows: _serialize_state(
                    shard_fn(shard_id, shard_rows)
                ),
                _SERIALIZED_STATE_FIELDS,
            )
            return merge_all(
                serialized, n_shards, _average_serialized_states, STATE_FIELDS, in_tasks
            )
        return merge_all(
            reduce_consecutive_rows(sorted_rows, "slot", shard_fn, STATE_FIELDS),
            n_shards,
            average_states,
            STATE_FIELDS,
        )

    def rounds(self, rng: np.random.Generator) -> Iterator[tuple[DataFrame, int]]:
        """Yield the rows and step count for each round of an epoch.

        Row positions were assigned randomly, so a random stride is enough to reshuffle them.
        """
        offset, min_stride = rng.integers(self.size, size=2).tolist()
        stride = next(
            stride for stride in count(min_stride) if math.gcd(stride, self.size) == 1
        )
        # Integer literals would be inlined in the generated code, forcing Spark to recompile it every epoch.
        stride_lit, offset_lit = (
            F.lit(value).cast("decimal(18)") for value in (stride, offset)
        )
        position = ((F.col("place") * stride_lit + offset_lit) % self.size).cast(
            "bigint"
        )
        _, _, steps, rounds = self.layout
        for start_step, stop_step in pairwise(
            steps * round_number // rounds for round_number in range(rounds + 1)
        ):
            low = round(start_step * self.rows_per_step)
            high = (
                round(stop_step * self.rows_per_step)
                if stop_step < steps
                else self.size
            )
            yield self.rows.filter(position.between(low, high - 1)).withColumn(
                "place", position - low
            ), stop_step - start_step

    def train(
        self,
        rows: DataFrame,
        steps: int,
        train: TrainShard,
        start: np.ndarray,
        seed: list[int],
    ) -> Row | None:
        """Train each shard for one round from ``start`` and return the average, or None if the round has no rows."""
        rows_per_chunk = math.ceil(_STEPS_IN_MEMORY * self.rows_per_step)
        last_chunk_id = (steps - 1) // _STEPS_IN_MEMORY

        def train_partition(shard_id: int, shard_rows: Iterator[Row]) -> Row:
            rng = np.random.default_rng([*seed, shard_id])
            state, n_examples, metric_sums = start, 0, 0.0
            for chunk_id, chunk in groupby(
                shard_rows,
                lambda row: min(row["place"] // rows_per_chunk, last_chunk_id),
            ):
                result = train(
                    list(chunk),
                    state,
                    min(_STEPS_IN_MEMORY, steps - chunk_id * _STEPS_IN_MEMORY),
                    rng,
                )
                state = result["state"]
                n_examples += result["n_examples"]
                metric_sums += result["n_examples"] * np.asarray(
                    result["metrics"], np.float64
                )
            return {
                "n_examples": n_examples,
                "state": state,
                "metrics": metric_sums / n_examples,
            }

        return self._merged(
            rows, train_partition, in_tasks=start.nbytes > self.largest_collected
        )

    def mean_loss(self, score: ScoreShard, state: np.ndarray) -> float:
        """Return the mean loss per target over all rows. A fixed summation order makes it exactly reproducible."""

        def score_partition(_: int, shard_rows: Iterator[Row]) -> Row:
            batches = batched(shard_rows, _SCORING_BATCH_SIZE)
            n_rows, *metric_sums = sum(
                np.array([len(batch), *score(batch, state)]) for batch in batches
            )
            return {
                "n_examples": int(n_rows),
                "state": [0.0],
                "metrics": np.divide(metric_sums, n_rows),
            }

        loss, targets = self._merged(self.rows, score_partition, in_tasks=False)[
            "metrics"
        ]
        return float(loss / targets) if targets else 0.0


@contextmanager
def _shard_round_robin(
    examples: DataFrame, n_rows: int, n_examples: int, schedule: Schedule
) -> Iterator[_Shards]:
    """Shuffle the rows and assign them to shards round-robin, so shard sizes differ by at most one row."""
    layout = schedule.layout(n_examples)
    hashed = examples.withColumn("draw", F.xxhash64(F.lit(schedule.seed), "example_id"))
    position = F.col("position")
    shard_columns = {
        "slot": (position % layout.shards).cast("int"),
        "place": integer_divide(position, layout.shards),
    }
    numbered = with_position(
        hashed, SeriesOrder([], ["draw", "example_id"])
    ).withColumns(shard_columns)
    sharded = (
        numbered.drop("draw", "position")
        .repartitionById(layout.shards, "slot")
        .persist()
    )
    rows_per_step = (
        schedule.batch_size * layout.at_once * n_rows / (layout.shards * n_examples)
    )
    max_state_bytes = MAX_COLLECTED_BYTES.of(examples.sparkSession) // (
        layout.shards * layout.rounds * schedule.epochs
    )
    try:
        yield _Shards(
            sharded, layout, -(-n_rows // layout.shards), rows_per_step, max_state_bytes
        )
    finally:
        sharded.unpersist()


class TrainingResult(NamedTuple):
    """The final or best state, and one history entry per epoch with ``epoch``, ``n_examples`` and ``seconds``."""

    state: np.ndarray
    history: list[dict[str, Any]]


def train_data_parallel(
    examples: DataFrame,
    train_shard: TrainShard,
    start: np.ndarray,
    schedule: Schedule,
    checkpoints: Location,
    settings: object,
    metric_names: Sequence[str] = ("loss",),
    evaluate: Callable[[np.ndarray], Mapping[str, Any]] = lambda state: {},
    n_examples: int | None = None,
    score_shard: ScoreShard | None = None,
    n_weights: int | None = None,
    epochs_ahead: int = 0,
) -> TrainingResult:
    """Train from ``start``, or resume from the latest checkpoint of a run with the same examples and ``settings``.

    ``examples`` must have an ``example_id`` column. If a row holds multiple examples, pass the total as ``n_examples``.
    ``train_shard(rows, state, steps, rng)`` trains on ``rows`` for ``steps`` steps and returns a ``STATE_FIELDS`` row.
    The first ``n_weights`` elements of a state are the weights, and the rest is optimizer state. If there are no
    examples, the resulting state is ``start``.

    The optional ``score_shard(rows, state)`` returns the total loss and target count of ``rows``. If it is given, each
    epoch's ``loss`` is computed over all examples using the merged weights. Metrics that ``evaluate`` returns for those
    weights are also added to the history, overriding any with the same name. Up to ``epochs_ahead`` later epochs are
    trained while an epoch is being scored, which keeps the cores busy without affecting the results.
    """
    n_rows, digest = fingerprint(examples)
    if not n_rows:
        return TrainingResult(start, [])
    checkpoint_dir = checkpoints / compute_run_fingerprint(
        n_rows, digest, schedule, settings, hashlib.sha256(start).hexdigest()
    )
    state, movement, history = _resume_from_checkpoint(
        checkpoint_dir, start, np.zeros_like(start[:n_weights])
    )
    if not _min_remaining_epochs(history, schedule):
        return TrainingResult(state, history)
    selected_state = state
    with _shard_round_robin(examples, n_rows, n_examples or n_rows, schedule) as shards:
        epochs = _train_epochs(
            shards, train_shard, state, movement, schedule, len(history)
        )
        with closing(
            _prefetch_epochs(
                epochs, examples.sparkSession, history, schedule, epochs_ahead
            )
        ) as epoch_results:
            for state, movement, entry, metric_means in epoch_results:
                entry |= zip(metric_names, map(float, metric_means))
                if score_shard:
                    entry["loss"] = shards.mean_loss(score_shard, state)
                history.append(entry | dict(evaluate(state)))
                logger.info(
                    "Finished %s",
                    {
                        name: value
                        for name, value in history[-1].items()
                        if np.isscalar(value)
                    },
                )
                if (
                    schedule.patience is None
                    or _epochs_since_improvement(history, 0.0) == 0
                ):
                    selected_state = state
                if selected_state is state or not _min_remaining_epochs(
                    history, schedule
                ):
                    save_model(
                        checkpoint_dir,
                        "checkpoint",
                        {"state": selected_state, "movement": movement},
                        {"history": history},
                    )
    return TrainingResult(selected_state, history)


def _resume_from_checkpoint(
    checkpoint_dir: Location, start: np.ndarray, initial_movement: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    if not checkpoint_dir.published():
        return start, initial_movement, []
    checkpoint = load_model(
        checkpoint_dir,
        "checkpoint",
        {"state": start.shape, "movement": initial_movement.shape},
    )
    return (
        *(vector.astype(start.dtype) for vector in checkpoint.values()),
        load_description(checkpoint_dir)["history"],
    )


class _EpochResult(NamedTuple):
    """An epoch's final state, last-round weight delta (``movement``), history entry and mean metrics."""

    state: np.ndarray
    movement: np.ndarray
    entry: dict[str, Any]
    means: np.ndarray


def _train_epochs(
    shards: _Shards,
    train: TrainShard,
    state: np.ndarray,
    movement: np.ndarray,
    schedule: Schedule,
    first: int,
) -> Iterator[_EpochResult]:
    weight_slice = slice(len(movement))
    momentum = schedule.outer_momentum * (shards.layout.at_once > 1)
    for epoch in count(first):
        start_time = time.monotonic()
        n_examples = 0
        metric_sums = 0.0
        for round_number, (rows, steps) in enumerate(
            shards.rounds(np.random.default_rng([schedule.seed, epoch])), 1
        ):
            lookahead_state = state.copy()
            lookahead_state[weight_slice] += momentum * movement
            if merged := shards.train(
                rows,
                steps,
                train,
                lookahead_state,
                [schedule.seed, epoch, round_number],
            ):
                state, movement = (
                    merged["state"],
                    merged["state"][weight_slice] - state[weight_slice],
                )
                n_examples += merged["n_examples"]
                metric_sums += merged["n_examples"] * merged["metrics"]
        if not np.isfinite(state).all():
            raise FloatingPointError(
                f"Training diverged in epoch {epoch}; lower the learning rate"
            )
        entry = {
            "epoch": epoch,
            "n_examples": n_examples,
            "seconds": time.monotonic() - start_time,
        }
        yield _EpochResult(state, movement, entry, metric_sums / n_examples)


def _prefetch_epochs(
    epochs: Iterator[_EpochResult],
    spark: SparkSession,
    history: list,
    schedule: Schedule,
    lead: int,
) -> Iterator[_EpochResult]:
    """Yield epochs while the growing ``history`` requires more, prefetching up to ``lead`` that are certain to run.

    A consumer that catches up is blocked until training is ahead again. Its tasks then queue behind those of a training
    round and use cores that would otherwise idle while that round's last shards finish and their weights are merged.
    """
    pending = deque()
    pool = ThreadPoolExecutor(1)
    try:
        while remaining := _min_remaining_epochs(history, schedule):
            while len(pending) < min(remaining, lead + 1):
                pending.append(
                    pool.submit(inheritable_thread_target(spark)(next), epochs)
                )
            if not pending[0].done():
                wait(list(islice(pending, lead)))
            yield pending.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)


def _epochs_since_improvement(
    history: list[dict[str, float]], min_improvement: float
) -> int:
    best = history[0]
    for entry in history:
        if entry["loss"] < best["loss"] - min_improvement:
            best = entry
    return history[-1]["epoch"] - best["epoch"]


def _min_remaining_epochs(history: list[dict[str, float]], schedule: Schedule) -> int:
    """Return the number of epochs that will still run even if the loss never improves."""
    remaining = schedule.epochs - len(history)
    if schedule.patience is None:
        return remaining
    epochs_without_improvement = (
        _epochs_since_improvement(history, schedule.min_improvement) if history else -1
    )
    return min(remaining, schedule.patience - epochs_without_improvement)


def write_history(
    history: list[dict[str, float]], metric_names: Sequence[str], output: Location
) -> DataFrame:
    """Write the training history as a table with one row per epoch."""
    metric_fields = "".join(f", {name} double" for name in metric_names)
    table = create_local_dataframe(
        output.spark,
        history,
        f"epoch int, n_examples bigint, seconds double{metric_fields}",
    )
    return output.store(table.coalesce(1))
