"""Queries over the archived source files in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.routes.summary import SOURCE_COLUMNS
from skyledger.sources import lines
from skyledger.sources.airport_csv import parse_airport_lines
from skyledger.sources.datasets import read_line_table
from skyledger.sources.flight_csv import (
    flight_field_count,
    parse_flight_lines,
    find_invalid_integers,
    filter_well_formed_records,
)
from skyledger.sources.quoted_csv import quoted_field_count


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records in the airport files, with every field as a string."""
    parsed = parse_airport_lines(read_line_table(spark, data_dir, "airport_lines"))
    return parsed.filter("well_formed").drop("line", "well_formed")


def csv_scan_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = tuple(SOURCE_COLUMNS)
) -> DataFrame:
    """Read typed columns from the flight files by header name. Defaults to the columns needed to build routes."""
    parsed = parse_flight_lines(
        read_line_table(spark, data_dir, "flight_lines"), columns
    )
    return filter_well_formed_records(parsed).withColumnRenamed(
        "position", "byte_offset"
    )


def csv_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport and flight lines with the wrong field count, with line numbers for manual repair."""
    airport_lines, flight_lines = (
        read_line_table(spark, data_dir, name)
        for name in ("airport_lines", "flight_lines")
    )
    airports, flights = (
        lines.find_field_count_mismatches(table, field_count).select(
            F.lit(source).alias("source_name"), "*"
        )
        for source, table, field_count in [
            ("airports", airport_lines, quoted_field_count()),
            ("flights", flight_lines, flight_field_count(flight_lines)),
        ]
    )
    return airports.unionByName(flights)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid integers in the flight files that would load as null, with their line and column."""
    return find_invalid_integers(read_line_table(spark, data_dir, "flight_lines"))


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the flight files, numbered within each file and in overall load order."""
    numbered = lines.number_records(read_line_table(spark, data_dir, "flight_lines"))
    return numbered.select("file_name", "line_no", "record_no", "line")


def head_per_file(
    spark: SparkSession, data_dir: str, n_records: int = 10_000
) -> DataFrame:
    """Return the first ``n_records`` data lines of each flight file."""
    first_lines = lines.head_lines(
        read_line_table(spark, data_dir, "flight_lines"), n_records
    )
    return first_lines.filter("line_no > 1").select("file_name", "line_no", "line")


def regex_line_filter(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "^2007,1,1,[0-9,]*([A-Z]){2},2891",
) -> DataFrame:
    """Return the flight lines that match a regex. The default matches flight 2891 on 1 January 2007."""
    matches = lines.search_lines(
        read_line_table(spark, data_dir, "flight_lines"), pattern
    )
    return matches.withColumnRenamed("position", "byte_offset")
