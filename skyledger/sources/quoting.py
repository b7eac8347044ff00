"""Handling of double-quoted CSV fields, with quotes escaped by doubling, and of multiline records.

Spark's multiline CSV reader processes each file in a single task. This module keeps files splittable. A prefix scan
over the lines with an odd quote count, which are usually rare, determines whether a line ends inside a quoted field.
Only lines that belong to multiline records are grouped and merged.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot, spill
from skyledger.operators.windows import SplitWindow, last_non_null, lead_row, row_number

MAX_RECORD_LINES_SETTING = "spark.skyledger.maxRecordLines"
_DEFAULT_MAX_RECORD_LINES = 100_000

# Matches a field and its leading comma. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
# Matches any complete fields followed by a field that starts with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:[^,"]++|"[^"]*+")*+,)*+"(?:[^"]++|"")*+\z'
# Column metadata indicating that any field in a line may be quoted.
_QUOTED_METADATA = {"quoted": True}
_LINE_KEY = ["file_name", "position"]


class Quoting(Enum):
    """The quoting mode of a batch of CSV files. Reference data files always allow single-line quoted fields."""

    NONE = "none"
    FIELDS = "fields"
    MULTILINE = "multiline"

    @property
    def line_end(self) -> str | None:
        """The line separator. Multiline mode splits on line feeds only, to preserve carriage returns in values."""
        return "\n" if self is Quoting.MULTILINE else None

    def records(self, lines: DataFrame) -> DataFrame:
        """Convert ``lines`` to records, adding the quoting metadata used by downstream parsing and validation.

        For ``MULTILINE``, positions must be line numbers. Each record takes the position of its first line.
        """
        if self is Quoting.MULTILINE:
            lines = _joined(lines).withMetadata(
                "position", lines.schema["position"].metadata
            )
        return (
            lines
            if self is Quoting.NONE
            else lines.withMetadata("line", _QUOTED_METADATA)
        )


def is_quoted(lines: DataFrame) -> bool:
    """Return whether ``lines`` is marked as allowing quoted fields."""
    return lines.schema["line"].metadata == _QUOTED_METADATA


def raw_fields() -> Column:
    """Split ``line`` on commas outside quotes, leaving the quotes in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD_PATTERN))


def unquoted(field: Column) -> Column:
    """If a raw field is quoted, strip its enclosing quotes and unescape doubled quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def unquoted_fields() -> Column:
    """Split ``line`` into an array of unquoted field values."""
    return F.transform(raw_fields(), unquoted)


def find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    A line with an odd quote count closes the open record, if any. Otherwise it opens one, provided that its unmatched
    quote starts a field. A stray quote inside a field therefore corrupts one line rather than the rest of the file.
    A quote that is not closed within ``spark.skyledger.maxRecordLines`` lines is also treated as a stray quote.
    """
    has_odd_quotes = F.expr(
        "(octet_length(line) - octet_length(replace(line, '\"'))) % 2 = 1"
    )
    unbalanced = snapshot(
        lines.filter(has_odd_quotes).select(
            *_LINE_KEY, F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN).alias("may_open")
        )
    )
    window = SplitWindow(unbalanced, ["file_name"], ["position"])
    numbered_df = window.apply(
        unbalanced.rows, number=row_number(), following=lead_row("position")
    )
    quote_state_df = window.apply(
        numbered_df,
        last_closed=last_non_null(F.when(~F.col("may_open"), F.col("number"))),
    )
    spans_df = quote_state_df.filter("(number - zeroifnull(last_closed)) % 2 = 1")
    max_lines = int(
        lines.sparkSession.conf.get(
            MAX_RECORD_LINES_SETTING, str(_DEFAULT_MAX_RECORD_LINES)
        )
    )
    valid_spans_df = spans_df.filter(
        F.col("following.position") - F.col("position") < max_lines
    )
    return valid_spans_df.selectExpr(
        "file_name", "position AS first", "following.position AS last"
    )


def _joined(lines: DataFrame) -> DataFrame:
    spans_df = find_multiline_spans(lines)
    span_lines = snapshot(
        spans_df.selectExpr(
            "file_name", "explode(sequence(first, last)) AS position", "first"
        )
    )
    if span_lines.n_rows:
        by_record = lookup_join(lines, span_lines, _LINE_KEY, "inner").groupBy(
            "file_name", "first"
        )
        record_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "line")))["line"], "\n"
        )
        merged_df = spill(by_record.agg(record_text).toDF(*_LINE_KEY, "line")).rows
        lines = lookup_join(lines, span_lines, _LINE_KEY, "left_anti").unionByName(
            merged_df
        )
    return lines.withColumn(
        "line", F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )
