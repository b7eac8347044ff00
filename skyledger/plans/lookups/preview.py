"""Previews of the airports, flights and routes tables: their counts and the rows for their first row keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import flight_id
from skyledger.operators.smallest import collect_smallest_distinct
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.loading.current import read_current_rows
from skyledger.schemas import AIRPORT_COLUMNS, FLIGHT_DETAILS, FLIGHT_KEY
from skyledger.sources.warehouse import Warehouse


class _PreviewSpec(NamedTuple):
    """A table's row key expression, plus the ID column and sort order of the rows within each key."""

    row_key: str
    entry_id: str
    order: list[str]


PREVIEW_SPECS = {
    "airports": _PreviewSpec("iata", "iata", ["iata"]),
    "flights": _PreviewSpec(
        "day_key", "flight_id", ["flight_id", "carrier", "flight_num", "origin"]
    ),
    "routes": _PreviewSpec(
        "concat(origin, dest)", "carrier", ["origin", "carrier_rank"]
    ),
}


def count_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return one row with the table's number of distinct row keys (airport codes, days or routes) and its row count.

    There is one row per airport, so both counts for that table come from the file footers.
    """
    if table_name == "airports":
        counts = (
            warehouse.by_footers()
            .table(table_name)
            .read()
            .agg(F.count("*").alias("n_rows"))
        )
        return counts.selectExpr("n_rows AS n_row_keys", "n_rows")
    df = _read_without_lineage(warehouse, table_name)
    return df.agg(
        F.count_distinct(F.expr(PREVIEW_SPECS[table_name].row_key)).alias("n_row_keys"),
        F.count("*").alias("n_rows"),
    )


def preview_table(warehouse: Warehouse, table_name: str, limit: int) -> DataFrame:
    """Return all rows for the ``limit`` smallest row keys, each numbered and serialized as a JSON ``document``."""
    df = _read_without_lineage(warehouse, table_name)
    spec = PREVIEW_SPECS[table_name]
    keyed = df.withColumn("row_key", F.expr(spec.row_key))
    keys = collect_smallest_distinct(keyed, "row_key", limit)
    filtered = keyed.filter(F.col("row_key").isin(keys))
    numbered = SplitWindow(filtered, ["row_key"], spec.order).apply(
        filtered, row_pos=row_number()
    )
    return numbered.select(
        "row_key",
        F.array_position(F.lit(keys).cast("array<string>"), F.col("row_key"))
        .cast("int")
        .alias("key_pos"),
        "row_pos",
        F.col(spec.entry_id).alias("entry_id"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
            "document"
        ),
    )


def _read_without_lineage(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the table's current rows without the lineage columns."""
    if table_name not in PREVIEW_SPECS:
        raise ValueError(
            f"Unknown table {table_name!r}; choose from {list(PREVIEW_SPECS)}"
        )
    columns = {
        "airports": [*AIRPORT_COLUMNS, "repaired"],
        "flights": [*FLIGHT_KEY, *FLIGHT_DETAILS, "ym", flight_id()],
    }
    return read_current_rows(warehouse, table_name).select(
        *columns.get(table_name, ["*"])
    )
