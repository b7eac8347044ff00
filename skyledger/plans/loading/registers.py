"""The ``carriers`` and ``planes`` reference tables, used to enrich the route totals into ``named_routes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.projections import create_empty_df
from skyledger.operators.versions import get_latest_records
from skyledger.plans.routes.report import enrich_route_totals
from skyledger.plans.routes.summary import net_totals
from skyledger.schemas import CARRIER_COLUMNS, INPUT_SCHEMAS, PLANE_COLUMNS
from skyledger.sources.quoted_csv import parse_quoted_lines
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

REGISTER_COLUMNS = {"carriers": CARRIER_COLUMNS, "planes": PLANE_COLUMNS}


def load_register_files(
    table_name: str, lines: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite a table listed in ``REGISTER_COLUMNS`` from CSV files, quarantining lines with a wrong field count.

    Empty fields become null; all other values are unchanged. Carriers are deduplicated to their latest record; planes
    are not deduplicated.
    """
    parsed = parse_quoted_lines(lines, REGISTER_COLUMNS[table_name], empty=None)
    malformed = parsed.filter("NOT well_formed").select(
        "file_name", "line_no", F.lit("field_count").alias("reason"), "line"
    )
    warehouse.table(quarantine_table_name(table_name)).replace(
        malformed.hint("rebalance")
    )
    records = parsed.filter("well_formed").select(
        *REGISTER_COLUMNS[table_name], "file_name", "line_no"
    )
    if table_name == "carriers":
        records = get_latest_records(records, ["carrier"], ["file_name", "line_no"])
    warehouse.table(table_name).replace(records)


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for lines rejected while loading ``table_name``."""
    return f"{table_name.removesuffix('s')}_line_quarantine"


def enrich_routes_from_warehouse(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply ``enrich_route_totals`` with the warehouse's reference tables, treating a missing table as empty."""

    def read_reference_table(table_name: str) -> DataFrame:
        if not warehouse.table(table_name).exists():
            return create_empty_df(warehouse.spark, INPUT_SCHEMAS[table_name])
        return warehouse.table(table_name).read().select(*REGISTER_COLUMNS[table_name])

    return enrich_route_totals(
        totals, read_reference_table("carriers"), read_reference_table("planes")
    )


def write_named_routes(warehouse: Warehouse) -> Table:
    """Rebuild ``named_routes`` from the stored totals and reference tables, leaving no stale names, models or ranks."""
    totals = warehouse.table("route_totals")
    df = totals.read()
    named_routes = warehouse.table("named_routes", df.count())
    named_routes.replace(
        enrich_routes_from_warehouse(
            net_totals(df) if totals.partitions(min_writes=2) else df, warehouse
        )
    )
    return named_routes
