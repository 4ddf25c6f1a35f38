"""Read and write custom-format shard files from Spark tasks.

A task writes to a temporary file and renames it on completion. File names and contents depend only on the task's
input, so writes are idempotent under retries and speculative execution. Readers rely on the manifest, which Spark
writes from the output of successful task attempts, and a folder is only valid once it has been published.

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import uuid
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tidecast.sources.workspace import Location

_MANIFEST_NAME = "manifest"


def _resolve(folder_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(folder_uri, safe=":/@"))


class AtomicShardWriter:
    """Context manager that writes to a temporary file and renames it to ``name`` only on success."""

    def __init__(self, folder_uri: str, name: str):
        self._files, folder = _resolve(folder_uri)
        self._files.create_dir(folder)
        self._path = f"{folder}/{name}"
        self._temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        self._stream = self._files.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self.name = name
        self.n_bytes = 0
        self.sha256 = hashlib.sha256()

    def write(self, content: bytes) -> None:
        """Append to the file."""
        self._stream.write(content)
        self.sha256.update(content)
        self.n_bytes += len(content)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        self._stream.close()
        if error or self._files.get_file_info(self._path).is_file:
            self._files.delete_file(self._temporary)
        else:
            self._files.move(self._temporary, self._path)


def open_shard(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a shard file for random-access reads."""
    filesystem, folder = _resolve(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def write_manifest(folder: Location, entries: DataFrame) -> None:
    """Trigger the tasks that write the shards and save the entries they return as the manifest."""
    entries.write.parquet((folder / _MANIFEST_NAME).path)


def read_manifest(folder: Location) -> DataFrame:
    """Read the manifest entries for the shards in ``folder``."""
    return folder.spark.read.parquet((folder / _MANIFEST_NAME).path)
