"""Save and load fitted models.

A global model (shared by all series) is a set of named tensors, stored as Parquet rows of ``tensor``
(``<model>.<name>``), ``shape`` and ``weights`` in row-major order. Its size depends on the architecture
rather than the data, so it is saved and loaded without a Spark job. Per-series models
are rows of a keyed table and stay distributed.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.sources.incremental import IncrementalTable
from tidecast.sources.workspace import Location

Shapes = Mapping[str, tuple[int, ...]]
Tensors = dict[str, np.ndarray]

ANY_LENGTH = -1
_WEIGHTS_FILE = "model_weights.parquet"
_DESCRIPTION_FILE = "description.json"


class ModelError(ValueError):
    """Raised when a stored model is incomplete or does not match its architecture."""


def _validate_tensors(stored: pa.Table, model_name: str, shapes: Shapes) -> Tensors:
    row_indices = {
        tensor_name: i for i, tensor_name in enumerate(stored["tensor"].to_pylist())
    }
    tensors = {}
    for name, expected in shapes.items():
        tensor_name = f"{model_name}.{name}"
        if tensor_name not in row_indices:
            raise ModelError(f"The tensor {tensor_name} is missing")
        shape = stored["shape"][row_indices[tensor_name]].as_py()
        weights = stored["weights"][row_indices[tensor_name]]
        shape_matches = len(shape) == len(expected) and all(
            e in (s, ANY_LENGTH) for s, e in zip(shape, expected)
        )
        if None in shape or not shape_matches:
            raise ModelError(
                f"The tensor {tensor_name} has shape {shape}, but should have {list(expected)}"
            )
        if not weights.is_valid or len(weights) != math.prod(shape):
            raise ModelError(
                f"The tensor {tensor_name} does not have as many weights as its shape {shape} needs"
            )
        tensors[name] = weights.values.to_numpy(zero_copy_only=False).reshape(shape)
        if not np.isfinite(tensors[name]).all():
            raise ModelError(f"The tensor {tensor_name} has missing weights")
    return tensors


def load_tensors(table: DataFrame, model_name: str, shapes: Shapes) -> Tensors:
    """Fetch a model from a table of tensors, and fail if one is missing, misshapen or has missing weights."""
    model_rows = table.filter(
        F.col("tensor").isin([f"{model_name}.{name}" for name in shapes])
    )
    return _validate_tensors(model_rows.toArrow(), model_name, shapes)


def save_model(
    output: Location,
    model_name: str,
    tensors: Tensors,
    description: Mapping[str, Any],
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish a model's tensors, the JSON description needed to rebuild it, and any associated ``tables``."""
    flat_weights = [
        np.asarray(tensor, np.float64).ravel() for tensor in tensors.values()
    ]
    offsets = pa.array(np.cumsum([0, *map(len, flat_weights)]), pa.int32())
    table = pa.table(
        {
            "tensor": [f"{model_name}.{name}" for name in tensors],
            "shape": pa.array(
                [list(tensor.shape) for tensor in tensors.values()],
                pa.list_(pa.int32()),
            ),
            "weights": pa.ListArray.from_arrays(offsets, np.concatenate(flat_weights)),
        }
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    with output.new_version() as version:
        (version / _WEIGHTS_FILE).write_bytes(buffer.getvalue().to_pybytes())
        (version / _DESCRIPTION_FILE).write_bytes(
            json.dumps(description, indent=2).encode()
        )
        for name, df in (tables or {}).items():
            df.write.parquet((version / name).path)


def load_description(folder: Location) -> dict[str, Any]:
    """Load the JSON description of a saved model."""
    return json.loads((folder.current() / _DESCRIPTION_FILE).read_bytes())


def load_model(folder: Location, model_name: str, shapes: Shapes) -> Tensors:
    """Load a saved model's tensors, with the same validation as ``load_tensors``."""
    content = (folder.current() / _WEIGHTS_FILE).read_bytes()
    return _validate_tensors(
        pq.ParquetFile(pa.BufferReader(content)).read(), model_name, shapes
    )


def copy_model(source: Location, target: Location) -> None:
    """Publish a saved model to another folder, e.g. to promote it from training to serving."""
    current = source.current()
    with target.new_version() as version:
        for name in (_WEIGHTS_FILE, _DESCRIPTION_FILE):
            (version / name).write_bytes((current / name).read_bytes())


def model_table(folder: Location, key_fields: str) -> IncrementalTable:
    """Return a table with one model per key. ``key_fields`` is a DDL string, and writes upsert by key."""
    keys: Sequence[str] = StructType.fromDDL(key_fields).names
    schema = f"{key_fields}, kind string, settings string, weights array<double>"
    return IncrementalTable(folder, schema, keys)
