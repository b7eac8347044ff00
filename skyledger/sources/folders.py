"""Directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with ``maxFileAge`` effectively disabled.

    By default Spark skips files a week older than the newest one, and moved or copied files keep their timestamps.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


class Folder:
    """A Hadoop FileSystem wrapper for listing a directory and reading and writing small text files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the directory's fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def stamp(self, name: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._to_path(self._path, name))
        return status.getLen(), status.getModificationTime()

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
        statuses = self._fs.globStatus(self._to_path(self._path, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def file_urls(self) -> Iterator[str]:
        """Recursively yield the URL of every file, including hidden files that Spark ignores."""
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getPath().toUri().toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching every name from the JVM."""
        statuses = self._fs.globStatus(self._to_path(self._path, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}")
        target_path = self._to_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was published by another writer"
            )
