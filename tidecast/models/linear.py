"""Linear autoregression with weights shared across series.

Least squares is solved by tall-and-skinny QR (Demmel et al., 2012). Each task reduces its examples, rows of
``[inputs, 1, target]``, to a small triangular factor with the same Gram matrix, and factors are merged by
stacking them and factorizing again. One pass over the data is then enough to compute a linear model's fit,
error and gradient, for the full look-back window or any shorter one.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.models.training import AdamState, compute_run_fingerprint
from tidecast.operators.tasks import (
    Columns,
    Row,
    map_chunks,
    map_rows,
    merge_all,
    tree_merge_partials,
    reduce_groups,
)
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.model_store import (
    ANY_LENGTH,
    load_description,
    load_model,
    save_model,
)
from tidecast.sources.workspace import Location

_FACTOR_FIELDS = "n_examples bigint, factor array<double>"
_RANK_TOLERANCE = 1e-11
_ROWS_PER_REDUCTION = 1 << 12


class LinearModel(NamedTuple):
    """An autoregressive model with ``weights`` for each lag, oldest first, and a ``bias``."""

    weights: np.ndarray
    bias: float

    def save(self, output: Location) -> None:
        """Save the model to ``output``."""
        tensors = {"weights": self.weights, "bias": np.array([self.bias])}
        save_model(
            output, "linear", tensors, {"kind": "linear", "window": len(self.weights)}
        )

    @classmethod
    def load(cls, folder: Location) -> "LinearModel":
        """Load a saved model."""
        tensors = load_model(folder, "linear", {"weights": (ANY_LENGTH,), "bias": (1,)})
        return cls(tensors["weights"], float(tensors["bias"][0]))


class Summary(NamedTuple):
    """Sufficient statistics for least squares: the example count and the triangular QR ``factor``."""

    n_examples: int
    factor: np.ndarray

    @classmethod
    def of(cls, examples: Iterable[np.ndarray], window: int) -> "Summary":
        """Build a summary from arrays of ``[inputs, 1, target]`` rows, factorizing a few thousand at a time."""
        count = 0
        pending = [np.zeros((window + 2, window + 2))]
        for rows in examples:
            count += len(rows)
            pending.append(rows)
            if sum(map(len, pending)) > _ROWS_PER_REDUCTION:
                pending = [np.linalg.qr(np.vstack(pending), mode="r")]
        return cls(count, np.linalg.qr(np.vstack(pending), mode="r"))

    @classmethod
    def from_row(cls, row: Row, window: int) -> "Summary":
        """Deserialize a summary from a row with the ``_FACTOR_FIELDS`` schema."""
        return cls(row["n_examples"], row["factor"].reshape(window + 2, window + 2))

    def solve(self, window: int | None = None) -> LinearModel:
        """Fit the minimum-norm least-squares model on the last ``window`` inputs."""
        columns = self.factor if window is None else self.factor[:, -window - 2 :]
        solution = np.linalg.lstsq(
            columns[:, :-1], columns[:, -1], rcond=_RANK_TOLERANCE
        )[0]
        return LinearModel(solution[:-1], float(solution[-1]))

    def _residuals(self, model: LinearModel) -> np.ndarray:
        return self.factor[:, -len(model.weights) - 2 :] @ np.array(
            [*model.weights, model.bias, -1]
        )

    def mean_squared_error(self, model: LinearModel) -> float:
        """Return the model's MSE over all examples."""
        return float(np.square(self._residuals(model)).sum() / self.n_examples)

    def gradient(self, model: LinearModel) -> np.ndarray:
        """Return the MSE gradient with respect to the weights and the bias, in that order."""
        return 2 * self.factor[:, :-1].T @ self._residuals(model) / self.n_examples


def _sliding_windows(block: Row, length: int) -> np.ndarray:
    """Return a view of all windows of ``length`` values in a block's ``cells``, indexed by column and start step."""
    return sliding_window_view(
        block["cells"].reshape(-1, block["width"]).T, length, axis=1
    )


def _summarize(blocks: list[Row], window: int, horizon: int) -> Summary:
    def build_examples(windows: np.ndarray) -> np.ndarray:
        rows = np.column_stack(
            [windows[:, :window], np.ones(len(windows)), windows[:, -1]]
        )
        return rows[np.isfinite(rows).all(axis=1)]

    return Summary.of(
        (
            build_examples(windows)
            for block in blocks
            for windows in _sliding_windows(block, window + horizon)
        ),
        window,
    )


def _make_merge_fn(window: int) -> Callable[[list[Row]], Row]:
    def merge(rows: list[Row]) -> Row:
        factor = Summary.of(
            (Summary.from_row(row, window).factor for row in rows), window
        ).factor
        return {
            "n_examples": sum(row["n_examples"] for row in rows),
            "factor": factor.ravel(),
        }

    return merge


def summarize_examples(blocks_df: DataFrame, window: int, horizon: int) -> Summary:
    """Summarize all examples in blocks with ``width`` columns and row-major ``cells``.

    An example is ``window`` consecutive values of a column, with the target ``horizon`` steps after the last.
    Every block must be long enough for one example. Examples with missing values are skipped.
    """

    def summarize_chunk(chunk: list[Row]) -> list[Columns]:
        count, factor = _summarize(chunk, window, horizon)
        empty_result = {
            "n_examples": np.empty(0, int),
            "factor": np.empty((0, factor.size)),
        }
        return [{"n_examples": [count], "factor": factor.reshape(1, -1)}] + [
            empty_result
        ] * (len(chunk) - 1)

    partials_df = checkpoint_to_shared_folder(
        map_chunks(
            blocks_df.select("width", "cells"),
            summarize_chunk,
            [],
            _FACTOR_FIELDS,
            4096,
        )
    )
    slotted_df = partials_df.withColumn("slot", F.spark_partition_id())
    merged_row = merge_all(
        slotted_df,
        partials_df.rdd.getNumPartitions(),
        _make_merge_fn(window),
        _FACTOR_FIELDS,
    )
    return (
        Summary.from_row(merged_row, window) if merged_row else Summary.of([], window)
    )


def predict_blocks(
    blocks_df: DataFrame, keys: Sequence[str], model: LinearModel, horizon: int
) -> DataFrame:
    """Predict every example, returning ``column_no``, the target's ``step``, ``actual`` and ``predicted``."""
    window = len(model.weights)

    def predict(block: Row) -> Columns:
        windows = _sliding_windows(block, window + horizon)
        column_no, start_offset = np.indices(windows.shape[:2]).reshape(2, -1)
        return {
            "column_no": column_no,
            "step": block["first_step"] + start_offset + window + horizon - 1,
            "actual": windows[..., -1].ravel(),
            "predicted": (windows[..., :window] @ model.weights + model.bias).ravel(),
        }

    return map_rows(
        blocks_df,
        predict,
        keys,
        "column_no int, step int, actual double, predicted double",
    )


def compare_windows(
    blocks_df: DataFrame, keys: Sequence[str], window_sizes: Sequence[int], horizon: int
) -> DataFrame:
    """Fit a model per key and ``ar_window`` on the 'train' blocks and evaluate it on the 'test' blocks.

    All window sizes use the same examples, those of the longest window. Returns ``n_train, n_test, rmse``.
    """
    max_window = max(window_sizes)

    def summarize_block(block: Row) -> Columns:
        count, factor = _summarize([block], max_window, horizon)
        return {"n_examples": [count], "factor": factor.reshape(1, -1)}

    def evaluate_windows(rows: list[Row]) -> Row:
        summaries = {row["part"]: Summary.from_row(row, max_window) for row in rows}
        train = summaries["train"]
        test = summaries["test"]
        errors = [
            test.mean_squared_error(train.solve(window)) ** 0.5
            for window in window_sizes
        ]
        return {"n_train": train.n_examples, "n_test": test.n_examples, "rmse": errors}

    slotted_df = blocks_df.withColumnRenamed("block", "slot")
    partials_df = checkpoint_to_shared_folder(
        map_rows(slotted_df, summarize_block, [*keys, "part", "slot"], _FACTOR_FIELDS)
    )
    n_slots = partials_df.select(F.max("slot") + 1).first()[0] or 1
    merged_df = tree_merge_partials(
        partials_df,
        [*keys, "part"],
        n_slots,
        _make_merge_fn(max_window),
        _FACTOR_FIELDS,
    )
    scores_df = reduce_groups(
        merged_df,
        keys,
        evaluate_windows,
        "n_train bigint, n_test bigint, rmse array<double>",
    )
    rmse_by_window = F.inline(
        F.arrays_zip(F.lit(list(window_sizes)).alias("ar_window"), "rmse")
    )
    return scores_df.select(*keys, "n_train", "n_test", rmse_by_window)


def forecast_recursively(
    origins_df: DataFrame, model: LinearModel, n_steps: int
) -> DataFrame:
    """Replace each row's ``context`` window with a ``forecast``, feeding each prediction back as an input."""
    window = len(model.weights)

    def forecast(rows: list[Row]) -> list[Columns]:
        values = np.pad(
            np.stack([row["context"] for row in rows]), ((0, 0), (0, n_steps))
        )
        for step in range(n_steps):
            values[:, window + step] = (
                values[:, step : window + step] @ model.weights + model.bias
            )
        return [{"forecast": series[None, window:]} for series in values]

    passthrough_columns = [
        column for column in origins_df.columns if column != "context"
    ]
    return map_chunks(
        origins_df,
        forecast,
        passthrough_columns,
        "forecast array<double>",
        chunk_rows=4096,
    )


def fit_line(
    pairs_df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Regress ``y_col`` on ``x_col`` per group by least squares, returning ``n_pairs, slope, intercept, x_varies``.

    The slope is 0 where ``x_col`` is constant. This single-lag case needs only built-in aggregates.
    """
    x_varies = F.min(x_col) < F.max(x_col)
    slope = F.coalesce(F.when(x_varies, F.regr_slope(y_col, x_col)), F.lit(0.0))
    return (
        pairs_df.dropna(subset=[x_col, y_col])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            slope.alias("slope"),
            (F.avg(y_col) - slope * F.avg(x_col)).alias("intercept"),
            x_varies.alias("x_varies"),
        )
    )


def descend(
    summary: Summary,
    n_steps: int,
    learning_rate: float,
    clip: float,
    checkpoint_dir: Location,
) -> list[Row]:
    """Train from zero weights with full-batch Adam, checkpointing every step and resuming from any saved state.

    The summary provides the exact gradient over all shards without rereading the data.
    Returns ``step``, ``weights``, ``bias`` and ``mse`` after each step.
    """
    adam = AdamState.start(np.zeros(len(summary.factor) - 1))
    history = []
    gram_matrix = (summary.factor.T @ summary.factor / summary.n_examples).astype(
        np.float32
    ).round(6) + 0
    run_dir = checkpoint_dir / compute_run_fingerprint(
        summary.n_examples, gram_matrix.tolist(), learning_rate, clip
    )
    if run_dir.published():
        adam = AdamState(
            load_model(run_dir, "checkpoint", {"state": adam.vector.shape})["state"]
        )
        history = load_description(run_dir)["history"]

    def get_current_model() -> LinearModel:
        return LinearModel(adam.weights[:-1], float(adam.weights[-1]))

    for step in range(len(history) + 1, n_steps + 1):
        adam.step(summary.gradient(get_current_model()), learning_rate, clip)
        weights, bias = get_current_model()
        mse = summary.mean_squared_error(get_current_model())
        history.append(
            {"step": step, "weights": weights.tolist(), "bias": bias, "mse": mse}
        )
        save_model(run_dir, "checkpoint", {"state": adam.vector}, {"history": history})
    return history[:n_steps]
