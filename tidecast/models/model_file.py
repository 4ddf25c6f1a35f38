"""Inference with user-supplied ONNX models. Requires the optional ``onnxruntime`` package."""

import functools
import posixpath
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tidecast.sources.model_store import ModelError
from tidecast.sources.workspace import Location


@functools.cache
def _get_cached_session(name: str):
    """Return the model's inference session, cached per process so a worker loads it once for all of its tasks."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "Scoring with a model file needs the onnxruntime package"
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        SparkFiles.get(name), options, providers=["CPUExecutionProvider"]
    )


def distribute_network(
    spark: SparkSession, path: str, input_shape: tuple[int, ...]
) -> Callable[[np.ndarray], np.ndarray]:
    """Distribute a model file to all executors and return a function that scores a batch of inputs.

    The model is validated on the driver, so an incompatible ``input_shape`` fails before any job runs.
    Spark identifies distributed files by name, so different models need different file names.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no model file at {path}")
    spark.sparkContext.addFile(Location(spark, path).uri())
    name = posixpath.basename(path)

    def score_batch(batch: np.ndarray) -> np.ndarray:
        session = _get_cached_session(name)
        (model_input,) = session.get_inputs()
        chunks = batch[:, None] if model_input.shape[0] == 1 else [batch]
        scores = [
            session.run(None, {model_input.name: chunk.astype(np.float32)})[0]
            for chunk in chunks
        ]
        return np.concatenate(scores).reshape(len(batch), -1).astype(np.float64)

    try:
        score_batch(np.zeros((1, *input_shape)))
    except ImportError:
        raise
    except Exception as error:
        raise ModelError(
            f"The network in {path} cannot score inputs of shape {input_shape}: {error}"
        ) from error
    return score_batch
