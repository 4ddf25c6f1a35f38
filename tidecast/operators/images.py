"""Operators on decoded images: ``height``, ``width``, ``channels`` and ``pixels`` flattened in HWC order."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.functions.arrays import index_range, slice_from
from tidecast.functions.values import integer_divide
from tidecast.operators.tasks import Columns, Row, map_chunks, map_rows
from tidecast.shipping import ship_package

Statistics = tuple[Sequence[float], Sequence[float]]

# Per-channel means and standard deviations of pixel/255, for greyscale and colour images.
GREY_STATISTICS: Statistics = ((0.13,), (0.31,))
COLOUR_STATISTICS: Statistics = ((0.485, 0.456, 0.406), (0.229, 0.224, 0.225))
STATISTICS_BY_CHANNELS = {1: GREY_STATISTICS, 3: COLOUR_STATISTICS}

SHORT_SIDE = 256
CROP_SIDE = 224
_SHAPE_COLUMNS = ("height", "width", "channels")
_PIXELS_PER_BATCH = 1 << 18


def pixel_validation_error() -> Column:
    """Return the first error that applies ('no_pixels', 'bad_shape', 'bad_pixel'), or NULL for a valid image."""
    height, width, channels = map(F.col, _SHAPE_COLUMNS)
    size_mismatch = F.array_size("pixels") != height.cast("double") * width * channels
    out_of_range = (F.array_min("pixels") < 0) | (F.array_max("pixels") > 255)
    # For an absent value, array_contains returns NULL exactly when the array has a NULL. This avoids a slow lambda.
    has_null = F.array_contains("pixels", F.lit(-1).cast("smallint")).isNull()
    return (
        F.when(F.isnull("pixels"), "no_pixels")
        .when((F.least(*_SHAPE_COLUMNS) <= 0) | size_mismatch, "bad_shape")
        .when(out_of_range | has_null, "bad_pixel")
    )


def with_status(images: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Add ``status``: a pixel validation error, 'unlabelled', 'bad_label' (not in ``class_lookup``) or 'ok'."""
    classes = class_lookup.select(
        "dataset", F.col("class_no").alias("label"), F.lit(True).alias("_is_class")
    )
    label_status = F.when(F.isnull("label"), "unlabelled").when(
        F.isnull("_is_class"), "bad_label"
    )
    status = F.coalesce(pixel_validation_error(), label_status, F.lit("ok"))
    return images.join(classes, ["dataset", "label"], "left").select(
        *images.columns, status.alias("status")
    )


def split_valid_images(images: DataFrame, **shape: int) -> tuple[DataFrame, DataFrame]:
    """Split into valid images of the given ``height``, ``width`` or ``channels``, and rejects with a ``reason``."""
    mismatches = (
        F.when(F.col(dim) != size, f"wrong_{dim}") for dim, size in shape.items()
    )
    reason = F.coalesce(*mismatches, pixel_validation_error())
    return images.filter(reason.isNull()), images.withColumn("reason", reason).dropna(
        subset=["reason"]
    )


def center_crop(
    images: DataFrame, height: int = CROP_SIDE, width: int = CROP_SIDE
) -> DataFrame:
    """Centre-crop images to at most ``height`` by ``width``, and add ``top_offset`` and ``left_offset``."""
    new_height = F.least("height", F.lit(height))
    new_width = F.least("width", F.lit(width))
    old_width = F.col("width")
    channels = F.col("channels")
    top, left = (
        integer_divide(margin, 2).cast("int")
        for margin in (F.col("height") - new_height, old_width - new_width)
    )

    def crop_row(row: Column) -> Column:
        return slice_from(
            "pixels", ((top + row) * old_width + left) * channels, new_width * channels
        )

    # Update the dimensions in a second projection; otherwise the lambda would resolve them to the new values.
    cropped = images.withColumn(
        "pixels", F.flatten(F.transform(index_range(new_height), crop_row))
    )
    return cropped.withColumns(
        {
            "top_offset": top,
            "left_offset": left,
            "height": new_height,
            "width": new_width,
        }
    )


def normalize(
    images: DataFrame, statistics: Mapping[int, Statistics] = STATISTICS_BY_CHANNELS
) -> DataFrame:
    """Return one row per valid image and ``channel``, with ``plane`` holding ``(pixel/255 - mean) / std``."""
    passthrough = ["image_id", "height", "width"]
    schema = StructType(
        [
            *images.select(*passthrough).schema,
            *StructType.fromDDL("channel int, plane array<float>"),
        ]
    )

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, pixels in _stack_by_shape(batches):
            count, channels, height, width = pixels.shape
            values = (
                standardize(pixels, statistics[channels]).astype(np.float32).ravel()
            )
            indices, channel = np.indices((count, channels), np.int32).reshape(2, -1)
            plane = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, height * width, np.int32), values
            )
            yield pa.record_batch(
                [*batch.select(passthrough).take(indices).columns, channel, plane],
                names=schema.names,
            )

    ship_package(images.sparkSession)
    valid_images = images.filter(
        F.col("channels").isin(list(statistics)) & pixel_validation_error().isNull()
    )
    return _select_pixel_columns(valid_images).mapInArrow(normalize_batches, schema)


def resize(images: DataFrame, short_side: int = SHORT_SIDE) -> DataFrame:
    """Resize valid images bilinearly to ``short_side``, preserving the aspect ratio. Pixels become floats."""

    def resize_image(image: Row) -> Columns:
        planes = _resize_bilinear(_to_channels_first(image), short_side)
        _, height, width = planes.shape
        pixels = planes.transpose(1, 2, 0).astype(np.float32).reshape(1, -1)
        return {"height": [height], "width": [width], "pixels": pixels}

    added_schema = "height int, width int, pixels array<float>"
    result = map_rows(
        _select_pixel_columns(images),
        resize_image,
        ["image_id", "channels"],
        added_schema,
    )
    return _select_pixel_columns(result)


def row_and_column_means(images: DataFrame) -> DataFrame:
    """Compute the mean of each pixel row and each pixel column, per image and ``channel``."""

    def compute_means(image: Row) -> Columns:
        planes = _to_channels_first(image).astype(np.float64)
        return {
            "channel": range(len(planes)),
            "row_means": planes.mean(2),
            "column_means": planes.mean(1),
        }

    added_schema = "channel int, row_means array<double>, column_means array<double>"
    return map_rows(
        _select_pixel_columns(images),
        compute_means,
        ["image_id", "height", "width"],
        added_schema,
    )


def score_photos(
    photos: DataFrame, model: Callable[[np.ndarray], np.ndarray], batch_size: int = 16
) -> DataFrame:
    """Resize, crop and normalise valid colour photos, then run ``model`` on batches to produce ``logits``.

    All steps run in one task, so the upscaled pixels are never serialised. Batches have shape (n, 3, 224, 224).
    """

    def predict_batch(batch: list[Row]) -> list[Columns]:
        crops = np.stack(
            [
                _resize_bilinear(_to_channels_first(photo), SHORT_SIDE, CROP_SIDE)
                for photo in batch
            ]
        )
        return [
            {"logits": logits[None]}
            for logits in model(standardize(crops, COLOUR_STATISTICS))
        ]

    return map_chunks(
        _select_pixel_columns(photos),
        predict_batch,
        ["image_id"],
        "logits array<double>",
        batch_size,
    )


def standardize(planes: np.ndarray, statistics: Statistics) -> np.ndarray:
    """Compute ``(pixel/255 - mean) / std`` for an array of shape (..., channels, height, width)."""
    mean, std = (np.reshape(values, (-1, 1, 1)) for values in statistics)
    return (planes / 255 - mean) / std


def _select_pixel_columns(images: DataFrame) -> DataFrame:
    return images.select("image_id", *_SHAPE_COLUMNS, "pixels")


def _stack_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batches of same-shape images, each with its pixels as an NCHW array."""
    for batch in batches:
        shapes, shape_ids = np.unique(
            np.column_stack(batch.select(_SHAPE_COLUMNS).columns),
            axis=0,
            return_inverse=True,
        )
        for shape_id, shape in enumerate(shapes):
            indices = np.flatnonzero(shape_ids == shape_id)
            batch_size = max(1, _PIXELS_PER_BATCH // shape.prod())
            for sub_batch in map(
                batch.take,
                np.split(indices, range(batch_size, len(indices), batch_size)),
            ):
                yield sub_batch, sub_batch["pixels"].flatten().to_numpy().reshape(
                    -1, *shape
                ).transpose(0, 3, 1, 2)


def _to_channels_first(image: Row) -> np.ndarray:
    return (
        image["pixels"]
        .reshape([image[dim] for dim in _SHAPE_COLUMNS])
        .transpose(2, 0, 1)
    )


def _resize_bilinear(
    planes: np.ndarray, short_side: int, crop_size: int | None = None
) -> np.ndarray:
    """Resize bilinearly with half-pixel centres. If ``crop_size`` is set, compute only the centre crop."""
    old_short_side = min(planes.shape[1:])
    for axis in (2, 1):
        old_size = planes.shape[axis]
        new_size = old_size * short_side // old_short_side
        target_coords = (
            np.arange(new_size)
            if crop_size is None
            else np.arange(crop_size) + (new_size - crop_size) // 2
        )
        source_coords = np.clip(
            (target_coords + 0.5) * old_size / new_size - 0.5, 0, old_size - 1
        )
        lower_indices = source_coords.astype(int)
        weights = (source_coords - lower_indices).reshape((-1, 1) if axis == 1 else -1)
        lower = planes.take(lower_indices, axis)
        upper = planes.take(np.minimum(lower_indices + 1, old_size - 1), axis)
        planes = lower + (upper - lower) * weights
    return planes
