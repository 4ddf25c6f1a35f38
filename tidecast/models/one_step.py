"""Train one small stateful LSTM per series to forecast its next first difference.

Each example holds the differences of the previous ``look_back`` time steps, oldest first. The LSTM state carries over
between examples, and backpropagation through time is truncated at the example boundary.

With a batch size of 1, each model must process its examples sequentially. A task therefore vectorizes training across
hundreds of series of similar length: each array has one column per model, and the columns are independent. Series are
concatenated without padding, and a model becomes inactive when its series ends, so long series add no work for others.
A history too long for one row is streamed to its model in chunks, once per epoch, and produces the same weights.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.arrays import index_range, slice_from
from tidecast.functions.values import integer_divide
from tidecast.limits import MAX_HISTORY_ROWS
from tidecast.models.layers import (
    flatten,
    halve_logistic_gates,
    initial_tensors,
    lstm_cell,
    lstm_cell_gradient,
    unflatten,
)
from tidecast.models.settings import require_fraction, require_positive
from tidecast.models.training import adam_update
from tidecast.operators.features import lag_features, lag_name
from tidecast.operators.ordered import SeriesOrder, with_position
from tidecast.operators.scaling import (
    minmax_fit,
    minmax_fit_scale,
    range_column_names,
    scaled,
    unscale_value,
)
from tidecast.operators.skew import (
    lookup_join,
    split_oversized_groups,
    estimate_task_count,
)
from tidecast.operators.splits import fraction_to_row_count
from tidecast.operators.tasks import Columns, Row, map_chunks, reduce_consecutive_rows
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.model_store import Shapes

_MODELS_PER_CHUNK = 512
_MODELS_PER_TASK = 20_000
_CHUNK_BYTES = 16 << 20
_MIN_SCALE_RANGE = 1e-9
_MODEL_FIELDS = (
    "weights array<float>, train_loss array<double>, validation_loss array<double>"
)


@dataclass(frozen=True)
class OneStepSettings:
    """Hyperparameters. ``validation`` is the trailing fraction of the training rows held out for validation."""

    units: int = 4
    epochs: int = 30
    learning_rate: float = 0.001
    validation: float = 0.2
    look_back: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(self, "units", "epochs", "learning_rate", "look_back")
        require_fraction(self, "validation")


class _ModelBatch:
    """Weights and recurrent states for a batch of models. A step may run on only the first ``n`` models."""

    def __init__(self, weights: np.ndarray, channels: int, units: int) -> None:
        self.weights = weights
        shapes = self.layout(channels, units)
        self.tensors = unflatten(weights, shapes)
        bounds = pairwise(accumulate(map(math.prod, shapes.values()), initial=0))
        self._parts = [
            (slice(*rows), shape) for rows, shape in zip(bounds, shapes.values())
        ]
        self.state = np.zeros((2, units, weights.shape[1]), weights.dtype)

    @staticmethod
    def layout(channels: int, units: int) -> Shapes:
        """Return the tensor shapes of one model. They do not depend on the look-back."""
        gates = 4 * units
        lstm = {"w": (gates, channels), "u": (gates, units), "b": (gates,)}
        return lstm | {"out_w": (channels, units), "out_b": (channels,)}

    def step(
        self, x: np.ndarray, target: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Predict from an example of shape (time, channel, model). Given a target, also return the MSE gradient."""
        steps, channels, n = x.shape
        w, u, b, out_w, out_b = (tensor[..., :n] for tensor in self.tensors.values())
        matrices = np.concatenate([b[:, None], w, u], axis=1)
        # Each time step reads [1; input; state] and writes its hidden state into the next step's input.
        step_inputs = np.empty((steps + 1, *matrices.shape[1:]), w.dtype)
        states = step_inputs[:, 1 + channels :]
        step_inputs[:, 0] = 1
        step_inputs[:-1, 1 : 1 + channels] = x
        states[0], cell = self.state[..., :n].copy()
        tape = []
        for t in range(steps):
            gates = halve_logistic_gates(_batched_matvec(matrices, step_inputs[t]))
            prev_cell = cell
            states[t + 1], cell = lstm_cell(gates, cell)
            tape.append((gates, prev_cell, cell))
        hidden = states[-1]
        self.state[0, :, :n], self.state[1, :, :n] = hidden, cell
        predicted = _batched_matvec(
            np.concatenate([out_b[:, None], out_w], axis=1),
            np.concatenate([step_inputs[0, :1], hidden]),
        )
        if target is None:
            return predicted, None

        d_out = (predicted - target) * (2 / len(target))
        d_gates = np.empty((steps, *b.shape), b.dtype)
        upstream_weights = out_w
        d_upstream = d_out
        d_cell = 0.0
        for reverse_t, (gates, prev_cell, cell) in enumerate(reversed(tape)):
            d_hidden = _batched_matvec(upstream_weights.swapaxes(0, 1), d_upstream)
            d_gates[reverse_t], d_cell = lstm_cell_gradient(
                gates, prev_cell, cell, d_hidden, d_cell
            )
            upstream_weights = u
            d_upstream = d_gates[reverse_t]
        gradient = np.empty((len(self.weights), n), b.dtype)
        d_w, d_u, d_b, d_out_w, d_out_b = (
            gradient[rows].reshape(*shape, n) for rows, shape in self._parts
        )
        reversed_inputs = np.ascontiguousarray(step_inputs[-2::-1].swapaxes(0, 1))
        for d_column, values in zip(
            [d_b, *d_w.swapaxes(0, 1), *d_u.swapaxes(0, 1)], reversed_inputs
        ):
            _batched_matvec(d_gates.swapaxes(0, 1), values, d_column)
        np.multiply(d_out[:, None], hidden, d_out_w)
        d_out_b[:] = d_out
        return predicted, gradient


def _batched_matvec(
    matrices: np.ndarray, vectors: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply each model's matrix by its vector, with a summation order independent of the number of models."""
    if vectors.shape[-1] > 1:
        return np.einsum("ijn,jn->in", matrices, vectors, out=out)
    # With a single model, einsum adds several terms at a time. Duplicate the model to keep the same summation order.
    return np.positive(
        np.einsum("ijn,jn->in", matrices.repeat(2, -1), vectors.repeat(2, -1))[:, :1],
        out,
    )


class _Examples:
    """Concatenated examples of series with the same look-back. The series must be sorted by descending length."""

    def __init__(self, series: list[Row], channels: int, precision: type) -> None:
        self._x = np.concatenate([row["x"] for row in series], dtype=precision)
        self._x = self._x.reshape(-1, series[0]["look_back"], channels)
        self.lengths = np.array([len(row["x"]) for row in series]) // (
            series[0]["look_back"] * channels
        )
        self.starts = np.cumsum(self.lengths) - self.lengths

    def walk(
        self, start: np.ndarray | int, stop: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each step from ``start``, yield the example indices and inputs of the series not yet at ``stop``."""
        start_indices = self.starts + start
        remaining = stop - start
        for offset in range(remaining[0]):
            active_indices = (
                start_indices[: np.count_nonzero(remaining > offset)] + offset
            )
            yield active_indices, np.ascontiguousarray(
                self._x[active_indices].transpose(1, 2, 0)
            )


def _init_weights(channels: int, settings: OneStepSettings) -> np.ndarray:
    """Return Xavier-initialized weights, with a forget gate bias of 1 so that state is retained from the start."""
    units = settings.units
    shapes = _ModelBatch.layout(channels, units)
    # A gate sums the input and the state, so both count toward its fan-in.
    fused_shapes = {"w": (4 * units, channels + units)} | {
        name: shapes[name] for name in ("b", "out_w", "out_b")
    }
    tensors = initial_tensors(fused_shapes, np.random.default_rng(settings.seed))
    tensors["w"], tensors["u"] = np.split(tensors["w"], [channels], axis=1)
    tensors["b"][units : 2 * units] = 1
    return flatten(tensors, shapes)


class _BatchedTrainer:
    """Vectorized trainer for a batch of models. Accepts an epoch's examples all at once or in consecutive chunks."""

    def __init__(self, n_models: int, channels: int, settings: OneStepSettings) -> None:
        self._channels = channels
        self._rate = settings.learning_rate
        self._models = _ModelBatch(
            np.tile(_init_weights(channels, settings)[:, None], n_models),
            channels,
            settings.units,
        )
        self._moments = np.zeros((2, *self._models.weights.shape), np.float32)
        self._steps = np.zeros(n_models, np.float32)
        self._losses, self._counts = np.zeros((2, settings.epochs, 2, n_models))

    def take(self, series: list[Row], epochs: Iterable[int]) -> None:
        """For each epoch, train on every row's first ``n_fit`` examples and validate on the rest up to ``n_train``."""
        models, steps = self._models, self._steps
        examples = _Examples(series, self._channels, np.float32)
        y = (
            np.concatenate([row["y"] for row in series], dtype=np.float32)
            .reshape(-1, self._channels)
            .T.copy()
        )
        n_fit, n_train = (
            np.array([row[column] for row in series]) for column in ("n_fit", "n_train")
        )
        for epoch in epochs:
            if not self._counts[epoch].any():
                models.state[:] = 0
            self._counts[epoch] += n_fit, n_train - n_fit
            train_loss, validation_loss = self._losses[epoch]
            for indices, x in examples.walk(0, n_fit):
                n, target = len(indices), y.take(indices, axis=1)
                predicted, gradient = models.step(x, target)
                train_loss[:n] += np.square(predicted - target).mean(0)
                steps[:n] += 1
                adam_update(
                    models.weights[:, :n],
                    self._moments[..., :n],
                    gradient,
                    steps[:n],
                    self._rate,
                )
            for indices, x in examples.walk(n_fit, n_train):
                validation_loss[: len(indices)] += np.square(
                    models.step(x)[0] - y.take(indices, axis=1)
                ).mean(0)

    def results(self) -> list[Row]:
        """Return each model's ``weights`` and its per-epoch ``train_loss`` and ``validation_loss``."""
        mean_losses = self._losses / np.where(self._counts > 0, self._counts, np.nan)
        per_model = zip(self._models.weights.T, mean_losses.T)
        return [
            {"weights": weights, "train_loss": train, "validation_loss": val}
            for weights, (train, val) in per_model
        ]


def _fit(series: list[Row], channels: int, settings: OneStepSettings) -> list[Columns]:
    trainer = _BatchedTrainer(len(series), channels, settings)
    trainer.take(series, range(settings.epochs))
    return [
        {name: values[None] for name, values in result.items()}
        for result in trainer.results()
    ]


def _predict(series: list[Row], channels: int, units: int) -> list[np.ndarray]:
    """Return each series' predictions with shape (example, channel), computed in double precision from zero state."""
    examples = _Examples(series, channels, np.float64)
    models = _ModelBatch(
        np.stack([row["weights"] for row in series], axis=1, dtype=np.float64),
        channels,
        units,
    )
    predicted = np.empty((examples.lengths.sum(), channels))
    for indices, x in examples.walk(0, examples.lengths):
        predicted[indices] = models.step(x)[0].T
    return np.split(predicted, examples.starts[1:])


def _map_series_batches(
    series: DataFrame,
    batch_fn: Callable[[list[Row]], Iterable[Columns]],
    length: Column,
    keep_columns: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to byte-limited batches of series with the same ``look_back`` and similar ``length``."""

    def process_chunk(rows: list[Row]) -> Iterator[Columns]:
        batch_ids = np.cumsum([row["x"].nbytes for row in rows]) // _CHUNK_BYTES
        for _, group in groupby(
            (
                ((row["look_back"], batch_id), row)
                for row, batch_id in zip(rows, batch_ids)
            ),
            itemgetter(0),
        ):
            yield from batch_fn([row for _, row in group])

    sorted_series = series.sortWithinPartitions("look_back", length.desc())
    return map_chunks(
        sorted_series, process_chunk, keep_columns, added_schema, _MODELS_PER_CHUNK
    )


def fit_series_models(
    sequences: DataFrame,
    keep_columns: Sequence[str],
    channels: int,
    settings: OneStepSettings,
) -> DataFrame:
    """Fit one model per row on its first ``n_train`` examples.

    ``x`` is flattened from (example, ``look_back``, channel) and ``y`` from (example, channel). Returns
    ``keep_columns``, ``weights``, and the per-epoch ``train_loss`` and ``validation_loss``. Training runs in time
    order, and the state is reset between epochs.
    """
    with_fit_count = sequences.withColumn(
        "n_fit", fraction_to_row_count("n_train", 1 - settings.validation)
    )
    repartitioned = with_fit_count.repartition(
        estimate_task_count(with_fit_count, with_fit_count.count(), _MODELS_PER_TASK)
    )
    return _map_series_batches(
        repartitioned,
        lambda rows: _fit(rows, channels, settings),
        F.col("n_train"),
        keep_columns,
        _MODEL_FIELDS,
    )


def predict_one_step(
    models: DataFrame, keep_columns: Sequence[str], channels: int, units: int
) -> DataFrame:
    """Compute ``predicted`` by applying each row's ``weights`` to all of its inputs ``x``, starting from zero state.

    The training examples come first, so they warm up the state for the later examples.
    """

    def predict(rows: list[Row]) -> list[Columns]:
        return [
            {"predicted": predicted.reshape(1, -1)}
            for predicted in _predict(rows, channels, units)
        ]

    return _map_series_batches(
        models, predict, F.array_size("x"), keep_columns, "predicted array<double>"
    )


class OneStepForecast(NamedTuple):
    """The test rows with ``<measure>_previous`` and ``<measure>_predicted``, and each series' fitted model."""

    predictions: DataFrame
    models: DataFrame


def _input_and_target_columns(
    measures: Sequence[str], look_back: int
) -> tuple[list[str], list[str]]:
    """Return the input column names, oldest lag first, and the target column names."""
    targets = [f"{measure}_change" for measure in measures]
    return [
        lag_name(target, lag) for lag in range(look_back, 0, -1) for target in targets
    ], targets


def _scaled_examples(
    row_columns: Sequence[str], inputs: Sequence[str], targets: Sequence[str]
) -> Column:
    """Collect examples sorted by ``row_columns``, each with those columns as ``row`` and its scaled ``x`` and ``y``."""
    x, y = (
        F.array(*map(scaled, columns)).alias(name)
        for name, columns in (("x", inputs), ("y", targets))
    )
    return F.sort_array(
        F.collect_list(F.struct(F.struct(*row_columns).alias("row"), x, y))
    ).alias("examples")


def _collect_examples(
    changes: DataFrame,
    series: SeriesOrder,
    keys: Sequence[str],
    measures: Sequence[str],
    look_back: int,
    is_training: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` with ``examples``, ``n_train`` and the scaling parameters of each lag and target."""
    inputs, targets = _input_and_target_columns(measures, look_back)
    lagged = lag_features(changes, series, targets, look_back)
    rows = minmax_fit_scale(
        lagged, keys, inputs + targets, is_training, least_range=_MIN_SCALE_RANGE
    )
    packed = rows.groupBy(*keys, *range_column_names(inputs + targets)).agg(
        F.count_if(is_training).alias("n_train"),
        _scaled_examples([*series.order, *extra_columns], inputs, targets),
    )
    return checkpoint_to_shared_folder(packed.filter(F.col("n_train") > 0))


def _as_sequences(packed: DataFrame, channels: int) -> DataFrame:
    """Replace ``examples`` with flat ``x`` and ``y`` arrays, keeping each example's last ``look_back`` input steps."""
    width = F.col("look_back") * channels
    x = F.flatten(
        F.transform("examples.x", lambda inputs: F.slice(inputs, -width, width))
    )
    return packed.withColumns({"x": x, "y": F.flatten("examples.y")}).drop("examples")


def _with_model_dimensions(packed: DataFrame, settings: OneStepSettings) -> DataFrame:
    return packed.withColumns(
        {"units": F.lit(settings.units), "look_back": F.lit(settings.look_back)}
    )


def _chunk_histories(
    lagged: DataFrame, history: SeriesOrder, scaling: DataFrame, examples: Column
) -> DataFrame:
    """Split histories into rows of ``n_train`` ``examples``, each with its portion of ``n_fit`` from ``scaling``."""
    chunk_size = MAX_HISTORY_ROWS.of(lagged.sparkSession)
    rows = lookup_join(
        with_position(lagged, history, "_place"), scaling, history.keys, history.order
    )
    chunk_keys = F.struct(*history.keys).alias("key"), integer_divide(
        "_place", chunk_size
    ).alias("piece_no")
    chunks = rows.groupBy(*chunk_keys, "n_fit").agg(
        F.count("*").alias("n_train"), examples
    )
    remaining_fit_rows = F.greatest(
        F.col("n_fit") - F.col("piece_no") * chunk_size, F.lit(0)
    )
    return chunks.withColumn("n_fit", F.least(remaining_fit_rows, "n_train"))


def _fit_long_histories(
    lagged: DataFrame,
    history: SeriesOrder,
    measures: Sequence[str],
    settings: OneStepSettings,
) -> DataFrame:
    """Fit one model per oversized history by streaming it in chunks.

    Chunks are shuffled once, then replicated per epoch within their partition. Spark's sort buffers them and may spill.
    """

    def fit(_: object, chunks: Iterator[Row]) -> Row:
        trainer = _BatchedTrainer(1, len(measures), settings)
        for chunk in chunks:
            trainer.take([chunk], [chunk["epoch"]])
        return trainer.results()[0]

    inputs, targets = _input_and_target_columns(measures, settings.look_back)
    keys = list(history.keys)
    fit_counts = lagged.groupBy(*keys).agg(
        fraction_to_row_count(F.count("*"), 1 - settings.validation).alias("n_fit")
    )
    scaling = checkpoint_to_shared_folder(
        minmax_fit(lagged, keys, inputs + targets, F.lit(True), _MIN_SCALE_RANGE).join(
            fit_counts, keys
        )
    )
    chunks = _chunk_histories(
        lagged, history, scaling, _scaled_examples(history.order, inputs, targets)
    )
    repartitioned = _as_sequences(
        _with_model_dimensions(chunks, settings), len(measures)
    ).repartition(scaling.count(), "key")
    epoch_chunks = repartitioned.withColumn(
        "epoch", F.explode(index_range(F.lit(settings.epochs)))
    )
    models = reduce_consecutive_rows(
        epoch_chunks.sortWithinPartitions("key", "epoch", "piece_no"),
        "key",
        fit,
        _MODEL_FIELDS,
    )
    return _with_model_dimensions(scaling.drop("n_fit"), settings).join(
        models.select("key.*", *models.columns[1:]), keys
    )


def fit_change_models(
    changes: DataFrame,
    series: SeriesOrder,
    keys: Sequence[str],
    measures: Sequence[str],
    settings: OneStepSettings,
) -> DataFrame:
    """Fit one model per ``keys`` on all of its series in time order. Examples never cross series boundaries.

    Each row has everything ``apply_change_models`` needs: ``units``, ``look_back``, scaling parameters and ``weights``.
    Histories can be of any length, as they are split into rows of at most ``limits.MAX_HISTORY_ROWS`` examples.
    """
    regular, oversized = split_oversized_groups(changes, keys, MAX_HISTORY_ROWS)
    tiebreakers = [key for key in series.keys if key not in keys]
    packed = _with_model_dimensions(
        _collect_examples(
            regular,
            series,
            keys,
            measures,
            settings.look_back,
            F.lit(True),
            tiebreakers,
        ),
        settings,
    )
    keep_columns = packed.drop("examples", "n_train").columns
    models = fit_series_models(
        _as_sequences(packed, len(measures)), keep_columns, len(measures), settings
    )
    if oversized is None:
        return models
    lagged = checkpoint_to_shared_folder(
        lag_features(
            oversized,
            series,
            _input_and_target_columns(measures, 0)[1],
            settings.look_back,
        )
    )
    history = SeriesOrder(keys, [*series.order, *tiebreakers], hot=F.lit(True))
    return models.unionByName(_fit_long_histories(lagged, history, measures, settings))


def apply_change_models(
    changes: DataFrame,
    series: SeriesOrder,
    keys: Sequence[str],
    measures: Sequence[str],
    models: DataFrame,
) -> DataFrame:
    """Add ``has_model`` and ``<measure>_predicted``, starting each series from zero state.

    Models may have different look-backs but must have the same number of units.
    """
    units, max_look_back = (
        size or 1 for size in models.select(F.max("units"), F.max("look_back")).first()
    )
    inputs, targets = _input_and_target_columns(measures, max_look_back)
    lagged = with_position(
        lag_features(changes, series, targets, max_look_back), series, "_place"
    )
    rows = checkpoint_to_shared_folder(
        lagged.join(
            models.select(*keys, *range_column_names(inputs + targets)),
            list(keys),
            "left",
        )
    )
    packed = rows.groupBy(*series.keys).agg(
        _scaled_examples(series.order, inputs, targets)
    )
    sequences = _as_sequences(
        packed.join(models.select(*keys, "look_back", "weights"), list(keys)),
        len(measures),
    )
    predicted = predict_one_step(sequences.drop("y"), series.keys, len(measures), units)
    offset = (F.col("_place") * len(measures)).cast("int")
    levels = (
        (
            F.col(f"{measure}_previous")
            + unscale_value(F.get("predicted", offset + i), target)
        ).alias(f"{measure}_predicted")
        for i, (measure, target) in enumerate(zip(measures, targets))
    )
    joined = rows.join(predicted, list(series.keys), "left")
    return joined.select(
        *changes.columns, F.isnotnull("predicted").alias("has_model"), *levels
    )


def forecast_changes(
    changes: DataFrame,
    series: SeriesOrder,
    measures: Sequence[str],
    settings: OneStepSettings,
) -> OneStepForecast:
    """Fit one model per series on its lagged differences and forecast the levels of its 'test' rows.

    ``changes`` must have ``split`` and the columns from ``operators.features.difference``. Each series is collected
    into a single row, so its length must be bounded (for example, one day of minute-level data).
    """
    keys = list(series.keys)
    channels = len(measures)
    _, targets = _input_and_target_columns(measures, settings.look_back)
    extra_columns = [*measures, *(f"{measure}_previous" for measure in measures)]
    packed = _collect_examples(
        changes,
        series,
        keys,
        measures,
        settings.look_back,
        F.col("split") == "train",
        extra_columns,
    )
    sequences = _as_sequences(_with_model_dimensions(packed, settings), channels)
    models = checkpoint_to_shared_folder(
        fit_series_models(
            sequences, sequences.drop("y", "n_train").columns, channels, settings
        )
    )

    test_examples = F.posexplode(
        slice_from("examples.row", F.col("n_train"), F.array_size("examples"))
    ).alias("position", "row")
    test_rows = packed.join(
        predict_one_step(models, keys, channels, settings.units), keys
    ).select("*", test_examples)
    offset = ((F.col("n_train") + F.col("position")) * channels).cast("int")
    levels = {
        f"{measure}_predicted": F.col(f"row.{measure}_previous")
        + unscale_value(F.get("predicted", offset + i), target)
        for i, (measure, target) in enumerate(zip(measures, targets))
    }
    return OneStepForecast(
        test_rows.withColumns(levels).select(*keys, "row.*", *levels), models.drop("x")
    )


def compare_look_backs(
    changes: DataFrame,
    series: SeriesOrder,
    measures: Sequence[str],
    look_backs: Sequence[int],
    settings: OneStepSettings,
) -> DataFrame:
    """Fit one model per series and ``look_back`` on the 'train' rows, as ``fit_change_models`` does, and evaluate it.

    ``final_validation_loss`` is the scaled MSE on the validation rows, and ``<measure>_rmse`` is the RMSE on the
    ``n_test`` test differences. Both use the final weights. Examples are collected once and reused for all look-backs.
    """
    if not look_backs or min(look_backs) < 1:
        raise ValueError(f"The look-backs must be positive, but are {list(look_backs)}")
    channels = len(measures)
    packed = _collect_examples(
        changes,
        series,
        series.keys,
        measures,
        max(look_backs),
        F.col("split") == "train",
    )
    trials = _with_model_dimensions(packed, settings).withColumn(
        "look_back", F.explode(F.lit(sorted(set(look_backs))))
    )
    sequences = _as_sequences(trials, channels)
    models = fit_series_models(
        sequences, [*sequences.columns, "n_fit"], channels, settings
    )

    def score(rows: list[Row]) -> Iterator[Columns]:
        for row, predicted in zip(rows, _predict(rows, channels, settings.units)):
            squared_errors = np.square(predicted - row["y"].reshape(predicted.shape))
            _, val_errors, test_errors = np.split(
                squared_errors, [row["n_fit"], row["n_train"]]
            )
            yield {
                "held": [val_errors.sum()],
                "n_held": [val_errors.size],
                "tested": [test_errors.sum(0)],
                "n_test": [len(test_errors)],
            }

    keep_columns = models.drop("x", "y", "n_fit", "n_train").columns
    score_schema = "held double, n_held bigint, tested array<double>, n_test bigint"
    rmse_columns = (
        (
            F.sqrt(F.try_divide(F.col("tested")[i], "n_test"))
            * F.col(f"{target}_range")
            / 2
        ).alias(f"{measure}_rmse")
        for i, (measure, target) in enumerate(
            zip(measures, _input_and_target_columns(measures, 0)[1])
        )
    )
    scored = _map_series_batches(
        models, score, F.array_size("x"), keep_columns, score_schema
    )
    return scored.select(
        *keep_columns,
        "n_test",
        F.try_divide("held", "n_held").alias("final_validation_loss"),
        *rmse_columns,
    )


def loss_history(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``train_loss`` and ``validation_loss`` from ``fit_series_models`` to one row per model and ``epoch``."""
    epochs = F.posexplode(F.arrays_zip("train_loss", "validation_loss")).alias(
        "epoch", "losses"
    )
    return models.select(*keys, epochs).select(*keys, "epoch", "losses.*")
