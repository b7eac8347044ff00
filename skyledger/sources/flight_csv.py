"""Parsing of flight CSV files. Column order varies by file, and ``Quoting`` controls whether fields may be quoted.

Spark's CSV source applies a declared schema by position and stops checking field counts once columns are pruned, so
this module splits the lines itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import STRICT_INT_PATTERN, parse_strict_int
from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import select_without_pushdown
from skyledger.operators.snapshots import spill
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.schemas import HEADER_NAMES, RECORD_COLUMNS, TEXT_COLUMNS
from skyledger.sources.lines import (
    get_data_lines,
    get_file_headers,
    number_selected_lines,
)
from skyledger.sources.quoting import is_quoted, raw_fields, unquoted_fields

NULL_MARKERS = ("", "NA")


def flight_fields(lines: DataFrame) -> Column:
    """Split ``line`` into an array of field values."""
    return unquoted_fields() if is_quoted(lines) else F.split("line", ",")


def flight_field_count(lines: DataFrame) -> Column:
    """Count the fields in ``line``."""
    if is_quoted(lines):
        return F.size(raw_fields())
    return F.expr("octet_length(line) - octet_length(replace(line, ',')) + 1")


def parse_flight_lines(
    lines: DataFrame,
    columns: Sequence[str] = tuple(RECORD_COLUMNS),
    missing: Sequence[str] = NULL_MARKERS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Parse each data line into typed ``columns``, which are only valid if ``well_formed`` is true.

    Strings listed in ``missing``, absent columns and numbers that are not plain 32-bit integers become null.
    If ``headers`` is provided, every row of ``lines`` is treated as data.
    """
    unknown_columns = [column for column in columns if column not in HEADER_NAMES]
    if unknown_columns:
        raise ValueError(
            f"Unknown flight columns {unknown_columns}; choose from {list(HEADER_NAMES)}"
        )

    def parse_field(column: str) -> Column:
        field = F.get("fields", f"{column}_at")
        return (
            F.when(~field.isin(list(missing)), field)
            if column in TEXT_COLUMNS
            else parse_strict_int(field)
        ).alias(column)

    layout = {
        "expected_fields": flight_field_count(lines),
        **_get_column_indexes(lines, columns),
    }
    if headers is None:
        data_df = get_data_lines(lines, **layout)
    else:
        data_df = lookup_join(
            lines,
            headers.withColumns(layout).select("file_name", *layout),
            ["file_name"],
            "inner",
        )
    fields_df = data_df.withColumn("fields", flight_fields(lines))
    well_formed = F.expr("size(fields) = expected_fields AS well_formed")
    return select_without_pushdown(
        fields_df,
        "file_name",
        "position",
        "line",
        well_formed,
        *map(parse_field, columns),
    )


def filter_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Keep records whose field count matches their header's, and drop the ``line`` and ``well_formed`` columns."""
    return parsed_df.filter("well_formed").drop("line", "well_formed")


def parse_legs(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into the typed records that reports consume, numbered by ``seq`` in load order.

    The result is eagerly materialized to shared storage so that multiple jobs can reuse it.
    """
    records_df = filter_well_formed_records(
        parse_flight_lines(lines, list(HEADER_NAMES))
    )
    load_order_window = SplitWindow(lines, [], ["file_name", "position"])
    return spill(
        load_order_window.apply(records_df, seq=row_number()).select(
            "seq", *HEADER_NAMES
        )
    ).rows


def find_invalid_integers(lines: DataFrame) -> DataFrame:
    """Find numeric fields in well-formed lines that are neither null markers nor plain 32-bit integers.

    These values are loaded as null. Each is reported with its file, line number, header name and a ``reason`` of
    ``out_of_range`` or ``not_integer``.
    """

    def get_parse_error(column: str) -> Column:
        field = F.get("fields", f"{column}_at")
        error = F.struct(
            F.lit(HEADER_NAMES[column]).alias("column_name"), field.alias("raw_value")
        )
        return F.when(
            ~field.isin(list(NULL_MARKERS)) & parse_strict_int(field).isNull(), error
        )

    int_columns = [column for column in RECORD_COLUMNS if column not in TEXT_COLUMNS]
    layouts_df = get_file_headers(lines).select(
        "file_name",
        F.col("position").alias("header"),
        flight_field_count(lines).alias("n_fields"),
        *(
            index.alias(name)
            for name, index in _get_column_indexes(lines, int_columns).items()
        ),
    )
    fields_df = lookup_join(lines, layouts_df, ["file_name"], "inner").withColumn(
        "fields", flight_fields(lines)
    )
    errors = F.array_compact(F.array(*map(get_parse_error, int_columns)))
    is_record = F.expr("position > header AND size(fields) = n_fields")
    checked_df = select_without_pushdown(
        fields_df, "file_name", "position", F.when(is_record, errors).alias("faults")
    )
    invalid_df = number_selected_lines(lines, checked_df, F.size("faults") > 0)
    reason = F.when(
        F.col("raw_value").rlike(STRICT_INT_PATTERN), "out_of_range"
    ).otherwise("not_integer")
    return invalid_df.select("file_name", "line_no", F.inline("faults")).withColumn(
        "reason", reason
    )


def _get_column_indexes(lines: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    header = flight_fields(lines)
    return {
        f"{column}_at": (F.array_position(header, HEADER_NAMES[column]) - 1).cast("int")
        for column in columns
    }
