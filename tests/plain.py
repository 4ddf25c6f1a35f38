"""Naive reference implementations of the models. For clarity, they process one example and one step at a time."""

from collections import defaultdict

import numpy as np

from tests.support import read_input


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def dense_layer(model: dict, name: str, x: np.ndarray) -> np.ndarray:
    return model[f"{name}_w"] @ x + model[f"{name}_b"]


def fill_missing_with_nan(values: list) -> np.ndarray:
    """Convert values to a float array, replacing nulls and infinities with NaN."""
    array = np.array(values, float)
    return np.where(np.isfinite(array), array, np.nan)


class Lstm:
    """A stateful LSTM built from stored weights."""

    def __init__(self, model: dict) -> None:
        self.model = model
        self.hidden = self.cell = np.zeros(model["u"].shape[1])

    def feed(self, value: float | np.ndarray) -> np.ndarray:
        i, f, g, o = np.split(
            self.model["w"] @ np.ravel(value)
            + self.model["u"] @ self.hidden
            + self.model["b"],
            4,
        )
        self.cell = sigmoid(f) * self.cell + sigmoid(i) * np.tanh(g)
        self.hidden = sigmoid(o) * np.tanh(self.cell)
        return self.hidden

    def distribution(self) -> tuple[float, float]:
        return dense_layer(self.model, "mu", self.hidden)[0], np.log1p(
            np.exp(dense_layer(self.model, "sigma", self.hidden)[0])
        )


def warm_up_lstm(model: dict, values: list) -> tuple[Lstm, float]:
    """Feed the last week of values to a new LSTM and return it with the scaling factor."""
    context = np.nan_to_num(fill_missing_with_nan(values[-84:]))
    lstm = Lstm(model)
    scale = 1 + np.abs(context).mean()
    for value in context:
        lstm.feed(value / scale)
    return lstm, scale


def gru(model: dict, name: str, inputs: np.ndarray) -> np.ndarray:
    state = np.zeros(model[f"{name}_u"].shape[1])
    for x in inputs:
        input_proj = np.split(model[f"{name}_w"] @ x + model[f"{name}_bw"], 3)
        hidden_proj = np.split(model[f"{name}_u"] @ state + model[f"{name}_bu"], 3)
        reset = sigmoid(input_proj[0] + hidden_proj[0])
        update = sigmoid(input_proj[1] + hidden_proj[1])
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        ) + update * state
    return state


def multivariate_forecast(model: dict, window: np.ndarray) -> np.ndarray:
    """Return the stored network's forecast for a window of 168 time steps and six columns."""
    conv_outputs = [
        np.einsum("fck,kc->f", model["conv_w"], window[t : t + 6]) for t in range(163)
    ]
    activations = np.maximum(np.array(conv_outputs) + model["conv_b"], 0)
    states = [
        gru(model, "gru", activations),
        *(gru(model, "skip", activations[-160:][phase::5]) for phase in range(5)),
    ]
    return (
        dense_layer(model, "out", np.concatenate(states))
        + model["ar_w"][0] @ window[-6:]
        + model["ar_b"]
    )


def image_logits(model: dict, pixels: list) -> np.ndarray:
    """Return the stored CNN's logits for a 28x28 image."""
    x = (np.reshape(pixels, (1, 28, 28)) / 255 - 0.13) / 0.31
    for name in ("conv1", "conv2"):
        w = model[f"{name}_w"]
        b = model[f"{name}_b"]
        kernel_size = w.shape[-1]
        out_size = x.shape[-1] - w.shape[-1] + 1
        out = np.empty((len(w), out_size, out_size))
        for row, column in np.ndindex(out_size, out_size):
            out[:, row, column] = (
                w * x[:, row : row + kernel_size, column : column + kernel_size]
            ).sum(axis=(1, 2, 3)) + b
        x = (
            np.maximum(out, 0)
            .reshape(len(w), out_size // 2, 2, out_size // 2, 2)
            .max(axis=(2, 4))
        )
    x = np.maximum(dense_layer(model, "dense1", x.ravel()), 0)
    return dense_layer(model, "out", np.maximum(dense_layer(model, "dense2", x), 0))


def read_valid_images(data_dir: str, dataset: str, **shape: int) -> list[dict]:
    """Read the images in a dataset that have the given shape and valid pixel data."""

    def is_valid(image: dict) -> bool:
        dims = [image[dim] for dim in ("height", "width", "channels")]
        pixels = image["pixels"] or []
        has_valid_shape = min(dims) > 0 and len(pixels) == dims[0] * dims[1] * dims[2]
        return has_valid_shape and all(
            pixel is not None and 0 <= pixel <= 255 for pixel in pixels
        )

    filters = shape | {"dataset": dataset}
    images = read_input(data_dir, "images").to_pylist()
    return [
        image
        for image in images
        if filters.items() <= image.items() and is_valid(image)
    ]


def resized(photo: dict) -> np.ndarray:
    """Resize a photo so its shorter side is 256 pixels and return a (height, width, channel) array."""
    pixels = np.reshape(photo["pixels"], (photo["height"], photo["width"], 3)).astype(
        float
    )
    for axis, old_size in enumerate((photo["height"], photo["width"])):
        new_size = old_size * 256 // min(photo["height"], photo["width"])
        source_coords = (np.arange(new_size) + 0.5) * old_size / new_size - 0.5
        pixels = np.apply_along_axis(
            lambda line, coords: np.interp(coords, np.arange(len(line)), line),
            axis,
            pixels,
            source_coords,
        )
    return pixels


def read_scaled_matrices(data_dir: str) -> dict[int, np.ndarray]:
    """Read each non-empty matrix, divide it by its column maxima and fill missing or undefined values with 0."""
    lines_by_matrix = defaultdict(list)
    for row in read_input(data_dir, "load_matrix").sort_by("line_no").to_pylist():
        lines_by_matrix[row["matrix_id"]].append(row["loads"] or [])
    matrices = {}
    for matrix_id, loads in lines_by_matrix.items():
        if width := max(map(len, loads)):
            cells = fill_missing_with_nan(
                [line + [None] * (width - len(line)) for line in loads]
            )
            maxima = np.fmax.reduce(cells)
            matrices[matrix_id] = np.nan_to_num(
                cells / np.where(maxima == 0, np.nan, maxima)
            )
    return matrices


def build_linear_examples(
    matrix: np.ndarray, target_steps: range, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and targets per step and column. Features are the window ending 24 steps earlier plus a bias term."""
    cells = [
        (step, column) for step in target_steps for column in range(matrix.shape[1])
    ]
    features = [
        [*matrix[step - 23 - window_size : step - 23, column], 1]
        for step, column in cells
    ]
    return np.reshape(features, (-1, window_size + 1)), np.array(
        [matrix[cell] for cell in cells]
    )
