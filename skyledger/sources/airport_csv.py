"""Parsing of airport CSV files: seven optionally double-quoted string fields, with quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.projections import create_empty_df
from skyledger.schemas import AIRPORT_COLUMNS, INPUT_SCHEMAS
from skyledger.sources.quoted_csv import parse_quoted_lines


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``line_no`` and seven fields, which are only valid if ``well_formed`` is true.

    Fields are resolved by header name and kept as strings: ``NA`` is a valid state, and empty fields are not nulled.
    """
    return parse_quoted_lines(lines, AIRPORT_COLUMNS)


def read_fixes(spark: SparkSession, path: str | None) -> DataFrame:
    """Read manual corrections from an ``airport_fixes`` CSV file, or return an empty DataFrame if ``path`` is None.

    A mismatched header or malformed line fails the job, since corrections must be unambiguous.
    """
    schema = INPUT_SCHEMAS["airport_fixes"]
    if path is None:
        return create_empty_df(spark, schema)
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
