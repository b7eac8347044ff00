"""Full load of all three tables, with count reconciliation against the source files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.projections import create_empty_df
from skyledger.operators.snapshots import snapshot
from skyledger.plans.loading.airports import load_airport_files
from skyledger.plans.loading.current import MAIN_TABLES, read_main_tables
from skyledger.plans.loading.flights import check_lines, write_staged_lines
from skyledger.plans.loading.ledger import FileLedger
from skyledger.plans.loading.routes import write_routes
from skyledger.schemas import DATE_PARTS, RAW_FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.flight_csv import parse_flight_lines, filter_well_formed_records
from skyledger.sources.warehouse import Warehouse


def load_all(
    airport_lines: DataFrame,
    fixes: DataFrame,
    flight_lines: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Load airports, flights and routes, then write and return the ``reconciliation`` report.

    The flight lines are parsed once for all steps. A count mismatch does not fail the job: it is expected when there
    are quarantined lines or duplicate keys.
    """
    staged = FileLedger(warehouse).begin(check_lines(flight_lines), flight_lines)
    return load_all_from_staged(airport_lines, fixes, staged, warehouse)


def load_all_from_staged(
    airport_lines: DataFrame, fixes: DataFrame, staged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Like ``load_all``, but for flight lines just staged at the start of a new ledger generation."""
    *_, source_counts = run_concurrently(
        warehouse.spark,
        lambda: load_airport_files(airport_lines, fixes, warehouse),
        lambda: _write_flights_and_routes(staged, warehouse),
        lambda: snapshot(
            count_sources(airport_lines, filter_well_formed_records(staged))
        ).rows,
    )
    return reconcile(source_counts, warehouse)


def load_flights_and_routes(lines: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the flights and routes tables, parsing the flight files only once."""
    _write_flights_and_routes(
        FileLedger(warehouse).begin(check_lines(lines), lines), warehouse
    )


def reconcile_files(
    airport_lines: DataFrame, flight_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the ``reconciliation`` report for an existing warehouse, without loading any data."""
    records = filter_well_formed_records(
        parse_flight_lines(flight_lines, RAW_FLIGHT_KEY)
    )
    return reconcile(count_sources(airport_lines, records), warehouse)


def count_sources(airport_lines: DataFrame, flight_records: DataFrame) -> DataFrame:
    """Count airports, flight days, flights and routes in the source files."""
    flight_keys = flight_records.select(*RAW_FLIGHT_KEY).distinct()
    source_counts = [
        airport_lines.agg(
            (F.count("*") - F.count_distinct("file_name")).alias("airports")
        ),
        flight_keys.agg(
            F.count_distinct(F.struct(*DATE_PARTS)).alias("flight_days"),
            F.count("*").alias("flights"),
            F.count_distinct(F.struct(*ROUTE_KEY)).alias("routes"),
        ),
    ]
    return _unpivot_counts(source_counts, "source_count")


def reconcile(source_counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return a comparison of ``count_sources`` output with the table counts. A missing table counts as 0."""
    tables = read_main_tables(warehouse)
    empty_df = create_empty_df(
        warehouse.spark, "day_key string, origin string, dest string"
    )
    airports, flights, routes = (tables.get(name, empty_df) for name in MAIN_TABLES)
    loaded_counts = [
        airports.agg(F.count("*").alias("airports")),
        flights.agg(
            F.count_distinct("day_key").alias("flight_days"),
            F.count("*").alias("flights"),
        ),
        routes.agg(F.count_distinct(*ROUTE_KEY).alias("routes")),
    ]
    counts = source_counts.join(
        _unpivot_counts(loaded_counts, "loaded_count"), "check_name"
    )
    report = warehouse.table("reconciliation")
    report.replace(
        counts.withColumn("matches", F.col("source_count") == F.col("loaded_count"))
    )
    return report.read()


def _write_flights_and_routes(staged: DataFrame, warehouse: Warehouse) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: write_staged_lines(staged, warehouse),
        lambda: write_routes(filter_well_formed_records(staged), warehouse),
    )


def _unpivot_counts(counts: list[DataFrame], value_column: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.unpivot([], df.columns, "check_name", value_column) for df in counts),
    )
