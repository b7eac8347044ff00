"""Recursively list and read the text files in a folder. File names are paths relative to that folder."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.folders import Folder, create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Recursively list the files whose base names match ``pattern``, as paths relative to ``folder``.

    Following Spark's convention, names that begin with a dot or an underscore are hidden.
    """
    urls = spark.read.text(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    ).inputFiles()
    return _relative_paths(spark, folder, urls)


def watch_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Stream the ``file_name`` of each file that ``list_files`` would find, regardless of age, without opening it.

    Empty files are skipped.
    """
    reader = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True).select(
        file_name(spark, folder)
    )


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV files that ``list_files`` skips as hidden."""
    paths = _relative_paths(spark, folder, Folder(spark, folder).file_urls())
    return [
        path
        for path in paths
        if re.search(r"(^|/)[._].*\.csv(\.gz|\.bz2)?$", path, re.IGNORECASE)
    ]


def scan_files(
    spark: SparkSession,
    folder: str,
    file_names: Collection[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read the given files with Spark's text source. Without ``line_sep``, LF, CR and CRLF all end a line."""
    escaped_names = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in file_names)
    paths = [f"{folder}/{name}" for name in escaped_names]
    return spark.read.text(paths, lineSep=line_sep, recursiveFileLookup=True)


def file_name(
    spark: SparkSession, folder: str, url_col: str = "_metadata.file_path"
) -> Column:
    """Convert a column of file URLs to a ``file_name`` column of paths relative to ``folder``."""
    encoded_path = F.regexp_replace(url_col, _folder_prefix_pattern(spark, folder), "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _relative_paths(spark: SparkSession, folder: str, urls: Iterable[str]) -> list[str]:
    prefix = re.compile(_folder_prefix_pattern(spark, folder))
    return sorted(unquote(prefix.sub("", url)) for url in urls)


def _folder_prefix_pattern(spark: SparkSession, folder: str) -> str:
    """Build a regex that matches the ``folder`` prefix of a file URL, regardless of scheme and host."""
    return f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{Folder(spark, folder).depth()}}}/"
