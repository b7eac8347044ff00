"""Queries that replay a data folder's input tables through the streaming jobs and return the final output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.snapshots import snapshot
from skyledger.plans.loading.current import read_current_rows
from skyledger.plans.routes.summary import build_route_overview
from skyledger.schemas import (
    AIRPORT_CELL_KEY,
    FLIGHT_DETAILS,
    FLIGHT_KEY,
    INPUT_SCHEMAS,
    PUT_ORDER,
)
from skyledger.sources.datasets import input_path, read_legs
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.answers import answer_route_stream
from skyledger.streaming.departures import departure_windows, monitor_departures
from skyledger.streaming.duty_periods import duty_periods, track_duty_periods
from skyledger.streaming.loads import (
    airport_cells,
    maintain_airport_cells,
    maintain_flights,
    maintain_routes,
)
from skyledger.streaming.runner import StreamJob, run_until_caught_up, stream_archive
from skyledger.streaming.stopovers import match_stopovers


def stream_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flights table incrementally from a stream of flight records."""
    flights = read_current_rows(
        _replay_as_stream(spark, data_dir, "legs", maintain_flights), "flights"
    )
    return flights.selectExpr(*FLIGHT_KEY, *FLIGHT_DETAILS, "position AS seq")


def stream_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked route table incrementally from a stream of flight records."""
    return read_current_rows(
        _replay_as_stream(spark, data_dir, "legs", maintain_routes), "routes"
    )


def stream_airport_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each airport cell from a stream that includes late and duplicate writes."""
    cells = airport_cells(
        _replay_as_stream(spark, data_dir, "airport_puts", maintain_airport_cells)
    )
    return cells.select(*AIRPORT_CELL_KEY, "cell_value", *PUT_ORDER, "n_versions")


def stream_departure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures, cancellations and delays per airport over two-hour sliding windows."""
    return departure_windows(
        _replay_as_stream(spark, data_dir, "legs", monitor_departures)
    )


def stream_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one answer per streamed route request, including requests for unknown routes."""
    job = partial(
        answer_route_stream,
        overview=snapshot(build_route_overview(read_legs(spark, data_dir))),
    )
    return (
        _replay_as_stream(spark, data_dir, "lookup_requests", job)
        .table("route_answers")
        .read()
    )


def stream_aircraft_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of departures into duty periods per aircraft."""
    return duty_periods(_replay_as_stream(spark, data_dir, "legs", track_duty_periods))


def stream_through_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the inbound and outbound legs of each stopover from a stream of flight records."""
    return (
        _replay_as_stream(spark, data_dir, "legs", match_stopovers)
        .table("stopovers")
        .read()
    )


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_until_caught_up(
        job(
            stream_archive(
                spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
            ),
            warehouse,
        )
    )
    return warehouse
