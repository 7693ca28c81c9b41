"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

FILE_STREAM_OPTIONS = {
    # Split a large backlog into several micro-batches so that a failure loses only the current one.
    "maxFilesPerTrigger": "10000",
    # By default, Spark ignores a new file whose timestamp is over a week older than the latest one.
    "maxFileAge": "36500d",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def address_of(self, path: str) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def stamp(self, path: str) -> str:
        """Return a fingerprint of a file or directory: its modification time and size in bytes."""
        mtime = self._system.getFileStatus(self._path(path)).getModificationTime()
        return f"{mtime}:{self._system.getContentSummary(self._path(path)).getLength()}"

    def file_count(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getFileCount()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def remove(self, folder: str) -> None:
        """Recursively delete a working directory that the caller created during this run."""
        self._system.delete(self._path(folder), True)
