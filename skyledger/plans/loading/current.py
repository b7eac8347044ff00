"""Read the current state of the three main tables, regardless of which jobs wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.plans.loading.flights import read_current_flights
from skyledger.plans.loading.routes import newest_routes
from skyledger.sources.warehouse import Warehouse

MAIN_TABLES = ("airports", "flights", "routes")


def read_current_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table, excluding rows superseded by appended changes."""
    table = warehouse.table(name)
    if name == "flights":
        return read_current_flights(table)
    return (
        newest_routes(table.read())
        if name in ("routes", "named_routes")
        else table.read()
    )


def read_main_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current rows of each existing main table. Raise ``FileNotFoundError`` if none exist."""
    tables = {
        name: read_current_rows(warehouse, name)
        for name in MAIN_TABLES
        if warehouse.table(name).exists()
    }
    if not tables:
        raise FileNotFoundError(f"No table has been stored at {warehouse.root}")
    return tables
