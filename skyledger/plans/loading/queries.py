"""Load jobs that read the input tables in a data directory, write to a scratch warehouse and return the result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import flight_id
from skyledger.operators.concurrency import run_concurrently
from skyledger.plans.audit.verification import verify_tables
from skyledger.plans.loading import airports, flights, routes
from skyledger.plans.loading.migration import migrate_cells
from skyledger.plans.loading.outcomes import (
    routes_with_control_totals,
    get_withdrawal_outcomes,
)
from skyledger.plans.loading.raw import write_raw_records
from skyledger.plans.loading.reconcile import load_all, load_flights_and_routes
from skyledger.plans.loading.registers import write_named_routes
from skyledger.plans.loading.resumable import ResumableFlightLoad
from skyledger.plans.lookups.preview import count_table, preview_table
from skyledger.plans.records import get_latest_flights, strip_attributes
from skyledger.schemas import FLIGHT_DETAILS, INTRADAY_FLIGHT_KEY, FLIGHT_KEY
from skyledger.sources.airport_csv import parse_airport_lines
from skyledger.sources.datasets import read_input, read_legs, read_line_table
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse

TRIAL_RECORDS = 10_000
DELIVERY_START = "2008-01-01 00:00:00"
PREVIEW_KEY_LIMITS = {"airports": 3, "flights": 1, "routes": 10}


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed airport records after manual fixes and before any cleaning."""
    parsed = parse_airport_lines(read_line_table(spark, data_dir, "airport_lines"))
    corrected = airports.apply_line_fixes(
        parsed, read_input(spark, data_dir, "airport_fixes")
    )
    return corrected.filter("well_formed").drop("line", "well_formed")


def strip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all airport records with their attribute values trimmed."""
    return strip_attributes(read_input(spark, data_dir, "airport_records"))


def dedup_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each flight, deduplicating as a load would but without writing anything."""
    return get_latest_flights(read_legs(spark, data_dir), *FLIGHT_DETAILS).select(
        *FLIGHT_KEY, *FLIGHT_DETAILS, "seq"
    )


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport files with manual fixes applied."""
    lines = read_line_table(spark, data_dir, "airport_lines")
    fixes = read_input(spark, data_dir, "airport_fixes")
    return (
        airports.load_airport_files(lines, fixes, Warehouse.scratch(spark))
        .read()
        .drop(*airports.LINE_KEY)
    )


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight files, keeping the latest record for each flight."""
    table = flights.load_flight_files(
        _read_flight_lines(spark, data_dir), Warehouse.scratch(spark)
    )
    return table.read().select(*FLIGHT_KEY, *FLIGHT_DETAILS, "ym", flight_id())


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the routes table from the flight files."""
    return routes.load_route_files(
        _read_flight_lines(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def reconcile_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all three tables, under ``target`` if given, and reconcile their counts with the source files."""
    return load_all(
        *_read_sources(spark, data_dir),
        Warehouse(spark, target) if target else Warehouse.scratch(spark),
    )


def load_route_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the routes and both reference tables, then write the routes enriched with carrier names and models."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.table("carriers").replace(
            read_input(spark, data_dir, "carriers")
        ),
        lambda: warehouse.table("planes").replace(
            read_input(spark, data_dir, "planes")
        ),
        lambda: routes.load_route_files(_read_flight_lines(spark, data_dir), warehouse),
    )
    return write_named_routes(warehouse).read()


def verify_warehouse(
    spark: SparkSession, data_dir: str, late_prefix: str = "resent"
) -> DataFrame:
    """Load the tables without manual fixes or late-arriving files, then count discrepancies against all sources."""
    airport_lines, fixes, flight_lines = _read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_all(
        airport_lines,
        fixes.limit(0),
        flight_lines.filter(~F.col("file_name").startswith(late_prefix)),
        warehouse,
    )
    return verify_tables(airport_lines, fixes, flight_lines, warehouse)


def inspect_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables, then preview the rows for each table's first row keys, with its key and row counts."""

    def preview_with_counts(table_name: str, limit: int) -> DataFrame:
        counts = count_table(warehouse, table_name).first().asDict()
        preview = preview_table(warehouse, table_name, limit).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        return preview.withColumns(
            {column: F.lit(count).cast("bigint") for column, count in counts.items()}
        )

    warehouse = Warehouse.scratch(spark)
    load_all(*_read_sources(spark, data_dir), warehouse)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(
                partial(preview_with_counts, *args)
                for args in PREVIEW_KEY_LIMITS.items()
            ),
        ),
    )


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all flight files by column name into one typed table of raw records."""
    table = write_raw_records(
        _read_flight_lines(spark, data_dir), Warehouse.scratch(spark)
    )
    return table.read().withColumnRenamed("position", "byte_offset")


def trial_load_flights(
    spark: SparkSession, data_dir: str, records_per_file: int = TRIAL_RECORDS
) -> DataFrame:
    """Run a trial flight load on the first ``records_per_file`` records of each file."""
    table = flights.trial_load_flight_files(
        _read_flight_lines(spark, data_dir), records_per_file, Warehouse.scratch(spark)
    )
    return table.read().selectExpr(
        *FLIGHT_KEY, *FLIGHT_DETAILS, "file_name", "position AS line_no"
    )


def replace_table(
    spark: SparkSession, data_dir: str, trial_records: int = TRIAL_RECORDS
) -> DataFrame:
    """Write a trial table, overwrite it with the full load and aggregate the result by day."""
    legs = read_legs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    flights.write_flights(
        flights.take_first_records_per_year(legs, trial_records), warehouse
    )
    flights_df = flights.write_flights(legs, warehouse).read()
    return flights_df.groupBy("day_key").agg(
        F.count("*").alias("n_flights"),
        F.sum("distance").alias("total_distance"),
        F.max("position").alias("last_seq"),
    )


def resume_flight_load(
    spark: SparkSession, data_dir: str, files_before_stop: int = 1
) -> DataFrame:
    """Interrupt a flight load, resume it in a second run and report line counts by outcome for each file."""
    lines = _read_flight_lines(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ResumableFlightLoad(warehouse, files_per_step=files_before_stop).stage(
        lines, max_steps=1
    )
    resumed_load = ResumableFlightLoad(warehouse)
    resumed_load.run(lines)
    return resumed_load.report()


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_prefix: str = "2007",
    next_prefix: str = "resent",
) -> DataFrame:
    """Run an initial flight load and two incremental loads, then reconcile the routes with the stored flights."""
    lines = _read_flight_lines(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_first, is_next = (
        F.col("file_name").startswith(prefix) for prefix in (first_prefix, next_prefix)
    )
    load_flights_and_routes(lines.filter(is_first), warehouse)
    for available_lines in (lines.filter(is_first | is_next), lines):
        ResumableFlightLoad(warehouse).run(available_lines)
    return routes_with_control_totals(warehouse)


def withdraw_flight_files(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("2008", "resent")
) -> DataFrame:
    """Load all flight files, withdraw those matching any of the name ``prefixes`` and return each flight's outcome."""
    warehouse = Warehouse.scratch(spark)
    load_flights_and_routes(_read_flight_lines(spark, data_dir), warehouse)
    load = ResumableFlightLoad(warehouse)
    previous_flights = warehouse.table("flights").read()
    files_to_withdraw = [
        name for name in load.finished_files() if name.startswith(tuple(prefixes))
    ]
    load.withdraw(files_to_withdraw)
    return get_withdrawal_outcomes(previous_flights, files_to_withdraw, warehouse)


def merge_flight_delivery(
    spark: SparkSession, data_dir: str, received_from: str = DELIVERY_START
) -> DataFrame:
    """Load the flights received before ``received_from``, then upsert the rest as an incremental batch."""
    base, delivery = _split_by_received_at(read_legs(spark, data_dir), received_from)
    warehouse = Warehouse.scratch(spark)
    batch = Batch(f"delivery from {received_from}")
    flights.merge_records(base, Batch("base"), warehouse)
    flights.merge_records(delivery, batch, warehouse)
    merged = flights.get_merge_outcomes(batch.source, warehouse)
    return merged.selectExpr(*FLIGHT_KEY, *FLIGHT_DETAILS, "position AS seq", "outcome")


def refresh_routes(
    spark: SparkSession, data_dir: str, received_from: str = DELIVERY_START
) -> DataFrame:
    """Build the routes from records received before ``received_from``, then add the rest as an incremental batch."""
    base, delivery = _split_by_received_at(read_legs(spark, data_dir), received_from)
    warehouse = Warehouse.scratch(spark)
    table = routes.write_routes(base, warehouse)
    previous_routes = table.read()
    routes.add_to_routes(delivery, Batch(f"delivery from {received_from}"), warehouse)
    return routes.with_previous_rank(
        routes.newest_routes(table.read()), previous_routes
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport records, then apply the subsequent single-attribute upserts."""
    warehouse = Warehouse.scratch(spark)
    airports.write_airports(read_input(spark, data_dir, "airport_records"), warehouse)
    return airports.apply_puts(read_input(spark, data_dir, "airport_puts"), warehouse)


def migrate_flight_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the dump of the legacy wide-column store into the flights table."""
    table = migrate_cells(
        read_input(spark, data_dir, "flight_cells"), Warehouse.scratch(spark)
    )
    return table.read().select(
        "day_key", flight_id(), *INTRADAY_FLIGHT_KEY, *FLIGHT_DETAILS
    )


def _read_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    airport_lines = read_line_table(spark, data_dir, "airport_lines")
    return (
        airport_lines,
        read_input(spark, data_dir, "airport_fixes"),
        _read_flight_lines(spark, data_dir),
    )


def _read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "flight_lines")


def _split_by_received_at(legs: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    return legs.filter(is_before_cutoff), legs.filter(~is_before_cutoff)
