"""Export queries that build keys, documents and cells from a data directory. Cells round-trip through a scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import keys
from skyledger.functions.dates import with_date_keys
from skyledger.plans.export import cells, wide_rows
from skyledger.plans.records import get_latest_airports, get_latest_flight_cells
from skyledger.plans.routes.measures import rank_carrier_counts
from skyledger.plans.routes.summary import summarize_routes
from skyledger.schemas import (
    DATE_PARTS,
    INTRADAY_FLIGHT_KEY,
    ROUTE_KEY,
    ROUTE_CARRIER_KEY,
)
from skyledger.scratch import new_scratch_path
from skyledger.sources.datasets import read_input, read_legs


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day row key for each record, or null if its date is invalid."""
    return with_date_keys(read_legs(spark, data_dir)).select(
        "seq", *DATE_PARTS, "day_key"
    )


def flight_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's column qualifier within its day row, or null if a component is missing."""
    return read_legs(spark, data_dir).select(
        "seq", *INTRADAY_FLIGHT_KEY, keys.flight_id()
    )


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route row key for each record, or null if either airport is missing."""
    return read_legs(spark, data_dir).select("seq", *ROUTE_KEY, keys.route_key())


def rank_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's column qualifier within its route row."""
    ranked = rank_carrier_counts(read_legs(spark, data_dir))
    return ranked.select(
        *ROUTE_CARRIER_KEY,
        "carrier_rank",
        keys.rank_label(F.col("carrier_rank")).alias("rank_label"),
    )


def route_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route table with carrier metrics and route duration serialized as JSON."""
    return cells.to_route_documents(summarize_routes(read_legs(spark, data_dir)))


def airport_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each airport as six cells."""
    airports = get_latest_airports(read_input(spark, data_dir, "airport_records"))
    return cells.write_cells(
        cells.to_airport_cells(airports), new_scratch_path(spark, "airport-cells")
    )


def flight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every flight as a JSON cell."""
    flights = get_latest_flight_cells(read_legs(spark, data_dir))
    return cells.write_cells(
        cells.to_flight_cells(flights), new_scratch_path(spark, "flight-cells")
    )


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each route as ordered JSON cells."""
    routes = summarize_routes(read_legs(spark, data_dir))
    return cells.write_cells(
        cells.to_route_cells(routes), new_scratch_path(spark, "route-cells")
    )


def flights_by_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of flights per day."""
    return wide_rows.to_daily_wide_rows(read_legs(spark, data_dir))


def flights_by_day_pages(
    spark: SparkSession, data_dir: str, page_size: int = 500
) -> DataFrame:
    """Return each day's flights as paginated wide rows, for days too large to fit in a single row."""
    return wide_rows.to_daily_pages(read_legs(spark, data_dir), page_size)
