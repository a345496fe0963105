"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path with basic file operations, backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with the given text. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)

    def temporary_child(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when Spark exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(child._path)
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def short_lived_child(self) -> Iterator[SharedPath]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        child = self / uuid4().hex
        self._files.mkdirs(child._path)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)
