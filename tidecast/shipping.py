"""Distribute the package to executors that don't have it installed."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tidecast.session import new_run_folder
from tidecast.sources.workspace import Location

_ARCHIVE_NAME = f"{__package__}.zip"
_lock = threading.Lock()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to Python workers with ``addPyFile``, once per application."""
    with _lock:
        if any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(path, source)
        archive_location = (
            Location(spark, new_run_folder(spark, "package")) / _ARCHIVE_NAME
        )
        archive_location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_location.uri())
