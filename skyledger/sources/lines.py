"""Utilities for reading and querying text files as rows of ``(file_name, position, line)``.

``position`` increases monotonically within a file. It is a byte offset in archived line tables. When files are read
directly, it is a line number and ``file_name`` is relative to the source directory. The first line of each file is
its header. No step requires processing a whole file in a single task.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import create_empty_df
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.scratch import new_scratch_path
from skyledger.session import clone_session
from skyledger.sources.line_index import LineIndex
from skyledger.sources.quoting import Quoting
from skyledger.sources.text_files import file_name, list_files, scan_files

_LINE_SCHEMA = "file_name string, position bigint, line string"
# Column metadata indicating that positions are already line numbers.
_NUMBERED_METADATA = {"line_numbers": True}
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64t",
    "spark.sql.files.openCostInBytes": "64t",
    "spark.sql.files.maxPartitionNum": None,
}
_RECORD_LOOKAHEAD_LINES = 1000


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    quoting: Quoting = Quoting.NONE,
) -> DataFrame:
    """Read the files matched by ``list_files``, using line numbers as positions."""
    names = list_files(spark, folder, pattern)
    # Fail fast so that a mistyped pattern cannot overwrite a table with empty data.
    if not names:
        raise FileNotFoundError(f"No file matches {pattern!r} in {folder}")
    return read_files(spark, folder, names, quoting)


def read_files(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    quoting: Quoting = Quoting.NONE,
) -> DataFrame:
    """Read the given files as numbered lines. Lines are counted eagerly, and each action re-reads them in place."""
    lines = (
        LineIndex.build(spark, folder, names, quoting.line_end).lines()
        if names
        else create_empty_df(spark, _LINE_SCHEMA)
    )
    return quoting.records(_mark_numbered(lines))


def read_file_heads(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    n_lines: int,
    quoting: Quoting = Quoting.NONE,
) -> DataFrame:
    """Read the records that start in the first ``n_lines`` of each file, at a cost independent of file size.

    Each file is read by one task, which stops at the limit. In multiline mode, up to ``_RECORD_LOOKAHEAD_LINES``
    extra lines are read to complete the last record.
    """
    if not names:
        return read_files(spark, folder, names)
    scan_df = scan_files(
        clone_session(spark, _ONE_TASK_PER_FILE), folder, names, quoting.line_end
    )
    text_df = scan_df.select(file_name(spark, folder), F.col("value").alias("line"))
    heads_df = _limit_per_partition(
        text_df, n_lines + _RECORD_LOOKAHEAD_LINES * (quoting is Quoting.MULTILINE)
    )
    # The low 33 bits of the generated ID hold the row index within the partition.
    position = (F.monotonically_increasing_id() % 2**33 + 1).alias("position")
    path = new_scratch_path(spark, "heads")
    heads_df.select("file_name", position, "line").write.parquet(path)
    return quoting.records(
        _mark_numbered(spark.read.schema(_LINE_SCHEMA).parquet(path))
    ).filter(F.col("position") <= n_lines)


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file. Only positions are fully scanned; text is read just at the file starts."""
    if _is_numbered(lines):
        return lines.filter("position = 1").select("file_name", "position", "line")
    header_positions_df = lines.groupBy("file_name").agg(
        F.min("position").alias("position")
    )
    max_header_position = header_positions_df.agg(F.max("position")).first()[0] or 0
    by_file = lines.filter(F.col("position") <= max_header_position).groupBy(
        "file_name"
    )
    return by_file.agg(
        F.min("position").alias("position"), F.min_by("line", "position").alias("line")
    )


def get_data_lines(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Drop header rows and add the ``header_exprs`` columns, evaluated once per file on the header's ``line``."""
    headers_df = (
        get_file_headers(lines)
        .withColumns(header_exprs)
        .selectExpr("file_name", "position AS _header", *header_exprs)
    )
    return (
        lookup_join(lines, headers_df, ["file_name"], "inner")
        .filter("position > _header")
        .drop("_header")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file."""
    if _is_numbered(lines):
        return lines.withColumn("line_no", F.col("position"))
    return (
        _file_order_window(lines)
        .apply(lines, line_no=row_number())
        .select(*lines.columns, "line_no")
    )


def number_records(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``record_no``, which numbers the data lines across all files in load order."""
    counts_df = lines.groupBy("file_name").agg((F.count("*") - 1).alias("n_records"))
    # The unpartitioned window sees one row per file, no more than the file listing Spark holds for any scan.
    offset = F.sum("n_records").over(Window.orderBy("file_name")) - F.col("n_records")
    numbered_df = lookup_join(
        number_lines(lines),
        counts_df.select("file_name", offset.alias("earlier")),
        ["file_name"],
    )
    return numbered_df.withColumn(
        "record_no", F.expr("IF(line_no > 1, earlier + line_no - 1, NULL)")
    ).drop("earlier")


def head_lines(lines: DataFrame, n_records: int) -> DataFrame:
    """Return each file's header and first ``n_records`` data lines, with ``line_no``."""
    if n_records < 0:
        raise ValueError(f"The number of records cannot be negative: {n_records}")
    return _number_first_lines(lines, n_records + 1)


def fetch_lines(
    lines: DataFrame, name: str, line_numbers: Collection[int]
) -> DataFrame:
    """Return the requested lines of a file, with ``line_no``."""
    numbered_df = _number_first_lines(
        lines.filter(F.col("file_name") == name), max(line_numbers, default=0)
    )
    return numbered_df.filter(F.col("line_no").isin(list(line_numbers)))


def search_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Return the lines containing a match for a Java regular expression."""
    return lines.filter(F.col("line").rlike(pattern))


def find_field_count_mismatches(lines: DataFrame, field_count: Column) -> DataFrame:
    """Return the lines whose ``field_count`` differs from their header's, with ``line_no`` and both counts."""
    expected_df = get_file_headers(lines).select(
        "file_name", field_count.alias("expected_fields")
    )
    counts_df = lookup_join(lines, expected_df, ["file_name"], "inner").withColumn(
        "n_fields", field_count
    )
    mismatches_df = number_selected_lines(
        lines, counts_df, F.col("n_fields") != F.col("expected_fields")
    )
    return mismatches_df.select(
        "file_name", "line_no", "n_fields", "expected_fields", "line"
    )


def number_selected_lines(
    lines: DataFrame, enriched_df: DataFrame, condition: Column
) -> DataFrame:
    """Filter ``enriched_df`` by ``condition`` and add each row's original ``line_no``.

    ``enriched_df`` must have one row per row of ``lines``. Non-matching rows are only counted, so their payload is
    not shuffled.
    """
    if _is_numbered(lines):
        return enriched_df.filter(condition).withColumn("line_no", F.col("position"))
    keys = ["file_name", "position"]
    pruned_df = enriched_df.select(
        *keys,
        F.when(condition, F.struct(*enriched_df.drop(*keys).columns)).alias("chosen"),
    )
    numbered_df = _file_order_window(lines).apply(
        pruned_df, summarized=lines, line_no=row_number()
    )
    return numbered_df.filter("chosen IS NOT NULL").select(*keys, "chosen.*", "line_no")


def _number_first_lines(lines: DataFrame, n_lines: int) -> DataFrame:
    """Number the first ``n_lines`` of each file, using a log2 histogram of positions to limit the text read."""
    if _is_numbered(lines):
        return number_lines(lines.filter(F.col("position") <= n_lines))
    bins = lines.groupBy("file_name", F.floor(F.log2("position")))
    histogram_df = bins.agg(F.count("*").alias("n"), F.max("position").alias("last"))
    n_preceding = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("last")
    ) - F.col("n")
    required_bins_df = histogram_df.withColumn("earlier", n_preceding).filter(
        F.col("earlier") < n_lines
    )
    heads_df = lines.filter(
        F.col("position") <= required_bins_df.agg(F.max("last")).first()[0]
    )
    return _file_order_window(heads_df).first_rows(heads_df, n_lines, "line_no")


def _limit_per_partition(df: DataFrame, n_rows: int) -> DataFrame:
    """Limit each partition to ``n_rows`` using a LocalLimit, which Spark SQL does not expose on its own."""
    spark = df.sparkSession
    local_limit_plan = df.limit(n_rows)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def _mark_numbered(lines: DataFrame) -> DataFrame:
    return lines.withMetadata("position", _NUMBERED_METADATA)


def _is_numbered(lines: DataFrame) -> bool:
    return lines.schema["position"].metadata == _NUMBERED_METADATA


def _file_order_window(lines: DataFrame) -> SplitWindow:
    return SplitWindow(lines, ["file_name"], ["position"])
