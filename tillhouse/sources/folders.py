"""Small-file operations on any file system that Spark can read.

PySpark has no file system API, so this is the only module that calls Hadoop's directly.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(self._root, name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path that matches a glob pattern."""
        matches = self._files.globStatus(self._path(self._root, pattern)) or []
        return [status.getPath().getName() for status in matches]

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._files.open(self._path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Write a new file, raising an error if it already exists."""
        with closing(self._files.create(self._path(self._root, name), False)) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file, returning ``False`` if the target already exists."""
        source, target = (
            self._path(self._root, file_name) for file_name in (name, new_name)
        )
        return not self._files.exists(target) and self._files.rename(source, target)

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._path(self._root, name), True)
