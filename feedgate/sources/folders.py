"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a mounted disk, HDFS or an object store, accessed with the session's credentials.

    ``folder / name`` returns a child path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._hadoop_path(
            self._path, name
        )
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> Folder:
        """Create the directory if it does not exist, and return it."""
        self._files.mkdirs(self._path)
        return self

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return (self / name).exists()

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, creating the directory if needed. Never overwrites an existing file."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must be on the same file system and must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named directory, deleted when its ``with`` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
