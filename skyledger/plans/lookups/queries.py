"""Lookup queries over a data directory. Key lookups first write their table if it is missing from ``warehouse``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.loading.airports import apply_puts, write_airports
from skyledger.plans.loading.flights import write_flights
from skyledger.plans.lookups import batch, keyed, past
from skyledger.plans.records import get_latest_airports, get_latest_flights
from skyledger.plans.routes.summary import summarize_routes
from skyledger.sources.datasets import read_input, read_legs
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def airport_lookup(
    spark: SparkSession,
    data_dir: str,
    code: str = "QVX",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return all attributes of an airport."""
    return airport_projection(spark, data_dir, code, (), warehouse)


def airport_projection(
    spark: SparkSession,
    data_dir: str,
    code: str = "ZUQ",
    attributes: Sequence[str] = ("airport", "lat", "long"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the selected attributes of an airport."""
    return keyed.find_airport(
        _resolve_table(spark, data_dir, "airports", warehouse), code, attributes
    )


def flights_by_day(
    spark: SparkSession,
    data_dir: str,
    day: str = "20070102",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the flights on the given day, ordered by ID."""
    keyed.parse_day(day)
    return keyed.flights_on_day(
        _resolve_table(spark, data_dir, "flights", warehouse), day
    )


def flights_by_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "200804",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the flights in the given month."""
    keyed.parse_month(month)
    return keyed.flights_in_month(
        _resolve_table(spark, data_dir, "flights", warehouse), month
    )


def route_lookup(
    spark: SparkSession,
    data_dir: str,
    origin: str = "QVX",
    dest: str = "ZUQ",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the carriers serving a route, most frequent first."""
    return keyed.find_route(
        _resolve_table(spark, data_dir, "routes", warehouse), origin, dest
    )


def flight_legs(
    spark: SparkSession,
    data_dir: str,
    day: str = "20070101",
    flight_num: int | None = 2891,
) -> DataFrame:
    """Return all raw records for a flight number and date, to distinguish stopovers from duplicates."""
    return keyed.find_raw_legs(
        read_legs(spark, data_dir), keyed.parse_day(day), flight_num
    )


def scan_first_keys(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Preview the legacy flight store by returning all cells for its first ``limit`` row keys."""
    return keyed.first_rows(read_input(spark, data_dir, "flight_cells"), limit)


def batch_airport_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all airport lookups in the request log."""
    airports = get_latest_airports(read_input(spark, data_dir, "airport_records"))
    return batch.answer_airport_requests(
        read_input(spark, data_dir, "lookup_requests"), airports
    )


def batch_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all day and month lookups in the request log and count their matching flights."""
    flights = get_latest_flights(read_legs(spark, data_dir))
    return batch.answer_period_requests(
        read_input(spark, data_dir, "lookup_requests"), flights
    )


def batch_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all route lookups in the request log."""
    routes = summarize_routes(read_legs(spark, data_dir))
    return batch.answer_route_requests(
        read_input(spark, data_dir, "lookup_requests"), routes
    )


def replay_airport_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airports, apply all later writes, and run a point-in-time lookup for each airport request."""
    warehouse = Warehouse.scratch(spark)
    write_airports(read_input(spark, data_dir, "airport_records"), warehouse)
    apply_puts(read_input(spark, data_dir, "airport_puts"), warehouse)
    return past.answer_point_in_time_requests(
        read_input(spark, data_dir, "lookup_requests"), warehouse
    )


def _resolve_table(
    spark: SparkSession, data_dir: str, table_name: str, warehouse: Warehouse | None
) -> Table:
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(table_name)
    load_legs = partial(read_legs, spark, data_dir)
    loaders = {
        "airports": lambda: write_airports(
            read_input(spark, data_dir, "airport_records"), warehouse
        ),
        "flights": lambda: write_flights(load_legs(), warehouse),
        "routes": lambda: warehouse.table(table_name, load_legs().count()).replace(
            summarize_routes(load_legs())
        ),
    }
    if not table.exists():
        loaders[table_name]()
    return table
