"""Parsing of CSV lines with optional double quotes, escaped by doubling, as used in the reference data files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import select_without_pushdown
from skyledger.sources.lines import get_file_headers, number_lines
from skyledger.sources.quoting import raw_fields, unquoted, unquoted_fields


def quoted_field_count() -> Column:
    """Count the fields in ``line``, ignoring commas inside quotes."""
    return F.size(raw_fields())


def parse_quoted_lines(
    lines: DataFrame, columns: Sequence[str], empty: str | None = ""
) -> DataFrame:
    """Parse each data line into ``line_no`` and ``columns``, which are only valid if ``well_formed`` is true.

    Fields are resolved by name if the file's header contains all ``columns``, and by position otherwise. Values are
    kept as strings, including ``NA``. Unquoted empty fields are set to ``empty``.
    """
    expected = F.lit(list(columns))
    header = F.when(
        F.size(F.array_except(expected, unquoted_fields())) == 0, unquoted_fields()
    ).otherwise(expected)
    indexes = F.transform(
        expected, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    layouts_df = get_file_headers(lines).select(
        "file_name", F.size(header).alias("n_fields"), indexes.alias("places")
    )
    data_df = lookup_join(
        number_lines(lines).filter("line_no > 1"),
        layouts_df,
        ["file_name"],
        "inner",
        like=lines,
    )

    def parse_field(index: int) -> Column:
        field = F.get("fields", F.col("places")[index])
        return (
            F.when(field == "", F.lit(empty))
            .otherwise(unquoted(field))
            .alias(columns[index])
        )

    fields_df = data_df.withColumn("fields", raw_fields())
    well_formed = F.expr("size(fields) = n_fields AS well_formed")
    return select_without_pushdown(
        fields_df,
        "file_name",
        "line_no",
        "line",
        well_formed,
        *map(parse_field, range(len(columns))),
    )
