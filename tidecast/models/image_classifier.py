"""Classifiers for square greyscale images: ReLU convolutions with 2x2 max pooling, then ReLU dense layers.

The default architecture follows LeNet (LeCun et al., 1998). Without convolutions it is a fully connected network.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.models.layers import Backward, dense, flatten, initial_tensors, unflatten
from tidecast.models.settings import parse_settings, require_fraction, require_positive
from tidecast.models.training import Schedule, split_even_batches, train_data_parallel
from tidecast.operators.images import GREY_STATISTICS
from tidecast.operators.tasks import Columns, Row, map_chunks
from tidecast.sources.model_store import (
    Shapes,
    Tensors,
    load_description,
    load_model,
    load_tensors,
    save_model,
)
from tidecast.sources.workspace import Location

HISTORY_METRICS = ("loss", "accuracy", "test_accuracy")
_MODEL_NAME = "image_classifier"
_IMAGES_PER_BATCH = 32


@dataclass(frozen=True)
class ClassifierSettings:
    """Architecture and hyperparameters. Inputs are normalised as ``(pixel/255 - mean) / deviation``.

    For ``shards``, ``local_steps``, ``merges`` and ``longest_round`` see ``models.training.Schedule``.
    """

    side: int = 28
    filters: tuple[int, ...] = (6, 16)
    kernels: tuple[int, ...] = (5, 3)
    hidden: tuple[int, ...] = (120, 84)
    classes: int = 10
    mean: float = GREY_STATISTICS[0][0]
    deviation: float = GREY_STATISTICS[1][0]
    learning_rate: float = 0.1
    momentum: float = 0.0
    batch_size: int = 256
    epochs: int = 10
    shards: int = 8
    local_steps: int = 10
    merges: int = 4
    longest_round: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(
            self,
            "side",
            "classes",
            "deviation",
            "learning_rate",
            "batch_size",
            "epochs",
        )
        require_positive(self, "shards", "local_steps", "merges", "longest_round")
        require_fraction(self, "momentum")
        if len(self.filters) != len(self.kernels):
            raise ValueError(
                "Every convolution needs both a number of filters and a kernel size"
            )
        if min(min(shape) for shape in self.shapes().values()) < 1:
            raise ValueError(
                f"The layers do not fit images of {self.side} by {self.side} pixels"
            )

    def schedule(self) -> Schedule:
        """Return the distributed training schedule."""
        schedule_args = self.epochs, self.batch_size, self.shards, self.local_steps
        return Schedule(
            *schedule_args,
            seed=self.seed,
            merges=self.merges,
            longest_round=self.longest_round,
        )

    def shapes(self) -> Shapes:
        """Return the shape of each parameter tensor, ordered from input to output."""
        shapes = {}
        channels = 1
        side = self.side
        for i, (filters, kernel) in enumerate(zip(self.filters, self.kernels), 1):
            shapes |= {
                f"conv{i}_w": (filters, channels, kernel, kernel),
                f"conv{i}_b": (filters,),
            }
            channels = filters
            side = max(side - kernel + 1, 0) // 2
        in_features = channels * side * side
        for i, units in enumerate(self.hidden, 1):
            shapes |= {f"dense{i}_w": (units, in_features), f"dense{i}_b": (units,)}
            in_features = units
        return shapes | {"out_w": (self.classes, in_features), "out_b": (self.classes,)}


@dataclass(frozen=True)
class ImageClassifier:
    """An image classifier's settings and weights."""

    settings: ClassifierSettings
    tensors: Tensors

    @classmethod
    def untrained(cls, settings: ClassifierSettings) -> "ImageClassifier":
        """Create a model with Xavier-initialised weights."""
        return cls(
            settings,
            initial_tensors(settings.shapes(), np.random.default_rng(settings.seed)),
        )

    @classmethod
    def from_table(
        cls, weights: DataFrame, name: str, settings: ClassifierSettings
    ) -> "ImageClassifier":
        """Load a pretrained model from a table of tensors."""
        return cls(settings, load_tensors(weights, name, settings.shapes()))

    def save(self, output: Location) -> None:
        """Save the model's settings and weights."""
        save_model(output, _MODEL_NAME, self.tensors, asdict(self.settings))

    @classmethod
    def load(cls, folder: Location) -> "ImageClassifier":
        """Load a saved model."""
        settings = parse_settings(ClassifierSettings(), load_description(folder))
        return cls(settings, load_model(folder, _MODEL_NAME, settings.shapes()))


def _conv_layer(
    tensors: Tensors, name: str, x: np.ndarray, is_first: bool
) -> tuple[np.ndarray, Backward]:
    """Apply convolution, 2x2 max pooling and ReLU to an input of shape (channels, height, width, batch)."""
    filters, _, kernel, _ = tensors[f"{name}_w"].shape
    out_size = (x.shape[1] - kernel + 1) // 2
    windows = sliding_window_view(x, (kernel, kernel), axis=(1, 2))[
        :, : 2 * out_size, : 2 * out_size
    ]
    patches = windows.transpose(0, 4, 5, 1, 2, 3)
    convolved, dense_backward = dense(
        tensors, name, patches.reshape(len(x) * kernel * kernel, -1), is_first
    )
    pool_windows = convolved.reshape(filters, out_size, 2, out_size, 2, -1)
    row_pooled = np.maximum(pool_windows[:, :, 0], pool_windows[:, :, 1])
    pooled = np.maximum(row_pooled[:, :, :, 0], row_pooled[:, :, :, 1])

    def backward(d_out: np.ndarray) -> tuple[np.ndarray | None, Tensors]:
        max_mask = (pool_windows == pooled[:, :, None, :, None]).astype(x.dtype)
        d_per_max = d_out.reshape(pooled.shape) * (pooled > 0) / max_mask.sum(2).sum(3)
        max_mask *= d_per_max[:, :, None, :, None]
        d_patches, gradients = dense_backward(max_mask.reshape(filters, -1))
        if is_first:
            return None, gradients
        d_x = np.zeros_like(x)
        d_patches = d_patches.reshape(patches.shape)
        for row, column in np.ndindex(kernel, kernel):
            d_x[
                :, row : row + 2 * out_size, column : column + 2 * out_size
            ] += d_patches[:, row, column]
        return d_x, gradients

    return np.maximum(pooled, 0), backward


def _hidden_layer(
    tensors: Tensors, name: str, x: np.ndarray, is_first: bool
) -> tuple[np.ndarray, Backward]:
    output, backward = dense(tensors, name, x, is_first)
    return np.maximum(output, 0), lambda d_out: backward(d_out * (output > 0))


def _forward(
    model: ImageClassifier, pixels: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Tensors]]:
    """Return (classes, batch) log-probabilities and a function that maps logit gradients to parameter gradients."""
    settings = model.settings
    tensors = model.tensors
    x = (
        np.ascontiguousarray(pixels.T, tensors["out_w"].dtype) / 255 - settings.mean
    ) / settings.deviation
    x = x.reshape(1, settings.side, settings.side, -1)
    backward_fns = []
    for i in range(len(settings.filters)):
        x, layer_backward = _conv_layer(
            tensors, f"conv{i + 1}", x, is_first=not backward_fns
        )
        backward_fns.append(layer_backward)
    x = x.reshape(-1, len(pixels))
    for i in range(len(settings.hidden)):
        x, layer_backward = _hidden_layer(
            tensors, f"dense{i + 1}", x, is_first=not backward_fns
        )
        backward_fns.append(layer_backward)
    logits, output_backward = dense(tensors, "out", x)

    def backward(gradient: np.ndarray) -> Tensors:
        gradients = {}
        for backward_fn in reversed([*backward_fns, output_backward]):
            gradient, layer_gradients = backward_fn(gradient)
            gradients |= layer_gradients
        return gradients

    logits = logits - logits.max(0)
    return logits - np.log(np.exp(logits).sum(0)), backward


def _loss_and_gradient(
    model: ImageClassifier, pixels: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's [total cross-entropy, correct prediction count] and the flattened gradient of its mean loss."""
    shapes = model.settings.shapes()
    totals = np.zeros(2)
    gradient = 0
    # Process convolutions in chunks so that the im2col patches fit in the CPU cache; a full batch would not.
    chunk_size = _IMAGES_PER_BATCH if model.settings.filters else len(labels)
    for start in range(0, len(labels), chunk_size):
        targets = labels[start : start + chunk_size]
        log_probabilities, backward = _forward(
            model, pixels[start : start + chunk_size]
        )
        one_hot = np.arange(model.settings.classes)[:, None] == targets
        totals += (
            -log_probabilities[one_hot].sum(),
            (log_probabilities.argmax(0) == targets).sum(),
        )
        gradient += flatten(
            backward((np.exp(log_probabilities) - one_hot) / len(labels)), shapes
        )
    return totals, gradient


def _model_from_state(
    settings: ClassifierSettings, state: np.ndarray
) -> ImageClassifier:
    """Return a model backed by a view of ``state``, which holds the weights followed by their momentum velocities."""
    return ImageClassifier(
        settings, unflatten(state[: len(state) // 2], settings.shapes())
    )


def _train_shard(
    settings: ClassifierSettings,
    images: list[Row],
    state: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Row:
    pixels, labels = (
        np.array([image[column] for image in images]) for column in ("pixels", "label")
    )
    state = state.copy()
    totals = np.zeros(2)
    weights, velocity = np.split(state, 2)
    for batch in split_even_batches(len(images), steps, rng):
        batch_metrics, gradient = _loss_and_gradient(
            _model_from_state(settings, state), pixels[batch], labels[batch]
        )
        totals += batch_metrics
        velocity *= settings.momentum
        velocity -= settings.learning_rate * gradient
        weights += velocity
    return {"n_examples": len(images), "state": state, "metrics": totals / len(images)}


def filter_known_labels(images: DataFrame, settings: ClassifierSettings) -> DataFrame:
    """Return the images whose label is a valid class index."""
    return images.filter(F.col("label").between(0, settings.classes - 1))


def fit_image_classifier(
    images: DataFrame,
    initial_model: ImageClassifier,
    checkpoints: Location,
    test_images: DataFrame | None = None,
) -> tuple[ImageClassifier, list[dict[str, float]]]:
    """Train all layers of ``initial_model`` on valid images by gradient descent on softmax cross-entropy.

    Returns the trained model and its history of ``HISTORY_METRICS``. ``test_images`` are used only for evaluation.
    """
    settings = initial_model.settings
    weights = flatten(initial_model.tensors, settings.shapes()).astype(np.float32)

    def evaluate(state: np.ndarray) -> dict[str, float]:
        if test_images is None:
            return {}
        predictions = classify(
            filter_known_labels(test_images, settings),
            _model_from_state(settings, state),
        )
        is_correct = (F.col("predicted") == F.col("label")).cast("int")
        return {"test_accuracy": predictions.select(F.avg(is_correct)).first()[0]}

    state, history = train_data_parallel(
        filter_known_labels(images, settings).select(
            F.col("image_id").alias("example_id"), "pixels", "label"
        ),
        partial(_train_shard, settings),
        np.concatenate([weights, np.zeros_like(weights)]),
        settings.schedule(),
        checkpoints,
        settings,
        HISTORY_METRICS,
        evaluate,
        n_weights=len(weights),
        epochs_ahead=2,
    )
    return _model_from_state(settings, state), history


def classify(images: DataFrame, model: ImageClassifier) -> DataFrame:
    """Return the ``label``, the ``predicted`` class and its ``probability`` for each valid image."""

    def predict(batch: list[Row]) -> Iterator[Columns]:
        log_probabilities, _ = _forward(
            model, np.array([image["pixels"] for image in batch])
        )
        for predicted, probability in zip(
            log_probabilities.argmax(0), np.exp(log_probabilities.max(0))
        ):
            yield {"predicted": [predicted], "probability": [probability]}

    passthrough_cols = ["image_id", "label"]
    added_schema = "predicted int, probability double"
    return map_chunks(
        images.select(*passthrough_cols, "pixels"),
        predict,
        passthrough_cols,
        added_schema,
        _IMAGES_PER_BATCH,
    )
