"""Versioned output folders on any file system that Spark can access.

Data is never overwritten or deleted. Each write goes to a new numbered version, such as
``<output>/v000001``, which supersedes the previous one once it is complete and marked as published. A job
that fails mid-write therefore leaves the last published version intact.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidecast.session import new_run_folder

_PUBLISHED = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")


@dataclass(frozen=True)
class Location:
    """A file or folder accessed with the session's Hadoop configuration. ``location / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full (e.g. settings or a model), or the first ``limit`` bytes of any file."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def _versions(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.children()
            if _VERSION_PATTERN.fullmatch(name)
        )

    def _version(self, number: int) -> "Location":
        return self / f"v{number:06d}"

    @contextmanager
    def new_version(self) -> Iterator["Location"]:
        """Yield a new version folder to write into, and publish it if the ``with`` block succeeds."""
        version = self._version(max(self._versions(), default=0) + 1)
        yield version
        (version / _PUBLISHED).write_bytes(b"")

    def published(self) -> "Location | None":
        """Return the latest published version of this output, or None."""
        newest_first = map(self._version, reversed(self._versions()))
        return next(
            (version for version in newest_first if (version / _PUBLISHED).exists()),
            None,
        )

    def current(self) -> "Location":
        """Return the location to read: the latest published version, or the folder itself if it is unversioned."""
        if version := self.published():
            return version
        if self._versions() or not self.exists():
            raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
        return self

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Publish ``df`` as a Parquet table and return a DataFrame that reads from it."""
        with self.new_version() as version:
            df.write.options(**options).parquet(version.path)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def load(self) -> DataFrame:
        """Read the current version of the Parquet table at this location."""
        return self.spark.read.parquet(self.current().path)


def open_workspace(spark: SparkSession, output: str | None, job_name: str) -> Location:
    """The folder for a job's outputs: ``output``, or a new folder under ``spark.checkpoint.dir``."""
    return Location(spark, output or new_run_folder(spark, job_name))
