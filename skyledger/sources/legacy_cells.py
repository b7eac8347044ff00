"""Parsing of dumps from the legacy wide-column flight store. Cell values look like JSON but are Python dict reprs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.projections import select_without_pushdown
from skyledger.operators.versions import get_latest_records
from skyledger.schemas import CELL_FIELDS, CELL_KEY, HEADER_NAMES, TEXT_COLUMNS

_TEXT_PATTERN = "'[^']*'"
_NUMBER_PATTERN = r"-?[0-9]+"
_NULL_MARKER = "nan"


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell by ``write_seq``."""
    return get_latest_records(cells, CELL_KEY, ["write_seq"])


def decode_cells(cells: DataFrame) -> DataFrame:
    """Add ``record``, a struct of ``CELL_FIELDS`` that is null if ``cell_value`` is malformed or out of range."""
    # Validate the layout first, so that sequential token extraction cannot match inside a string value.
    tokens = F.regexp_extract_all(
        "cell_value",
        F.lit(rf"'\w+': ({_TEXT_PATTERN}|{_NUMBER_PATTERN}|{_NULL_MARKER})"),
    )
    tokens_df = cells.withColumn(
        "tokens", F.when(F.col("cell_value").rlike(_layout()), tokens)
    )
    fields, is_valid = [], F.col("tokens").isNotNull()
    for index, name in enumerate(CELL_FIELDS):
        token = F.get("tokens", index)
        value = _text(token) if name in TEXT_COLUMNS else token.try_cast("int")
        fields.append(value.alias(name))
        is_valid &= value.isNotNull() | (token == _NULL_MARKER)
    return select_without_pushdown(
        tokens_df, *cells.columns, F.when(is_valid, F.struct(*fields)).alias("record")
    )


def _layout() -> str:
    regexes = {
        name: _TEXT_PATTERN if name in TEXT_COLUMNS else rf"{_NUMBER_PATTERN}(?:\.0)?"
        for name in CELL_FIELDS
    }
    entries = ", ".join(
        f"'{HEADER_NAMES[name]}': (?:{_NULL_MARKER}|{regex})"
        for name, regex in regexes.items()
    )
    return rf"\A\{{{entries}\}}\z"


def _text(token: Column) -> Column:
    return F.when(token != _NULL_MARKER, F.btrim(token, F.lit("'")))
