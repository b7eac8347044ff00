"""Convert airports, flights and routes to cells keyed by ``(row_key, family, qualifier)`` with text or JSON values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import flight_id, rank_label, route_key
from skyledger.operators.versions import get_latest_records
from skyledger.plans.loading.current import MAIN_TABLES, read_current_rows
from skyledger.plans.loading.flights import PRECEDENCE_COLUMNS
from skyledger.schemas import (
    AIRPORT_ATTRIBUTES,
    CELL_FIELDS,
    CELL_KEY,
    HEADER_NAMES,
    ROUTE_KEY,
    ROUTE_CARRIER_KEY,
)
from skyledger.sources.warehouse import Warehouse

# Map source columns to the JSON field names that consumers of the route cells expect.
CARRIER_DOCUMENT_FIELDS = {
    "carrier": "UniqueCarrier",
    "avg_dep_delay": "AvgDelayDep",
    "avg_arr_delay": "AvgDelayArr",
    "n_flights": "Nroutes",
    "top_tail_num": "TailNum",
    "top_tail_flights": "NroutesAirplane",
}
DURATION_DOCUMENT_FIELDS = {"route_avg_air_time": "Route_avg_duration"}

# Column families, and the sentinel rank that sorts a route's duration cell after all its carrier cells.
AIRPORT_FAMILY = "I"
FLIGHT_FAMILY = "F"
ROUTE_FAMILY = "C"
DURATION_RANK = 99999


def to_airport_cells(airports: DataFrame) -> DataFrame:
    """Unpivot each airport into six cells keyed by IATA code, one per attribute, including nulls."""
    keyed = airports.withColumns(
        {"row_key": F.col("iata"), "family": F.lit(AIRPORT_FAMILY)}
    )
    return keyed.unpivot(
        ["row_key", "family"], AIRPORT_ATTRIBUTES, "qualifier", "cell_value"
    )


def to_flight_cells(flights: DataFrame) -> DataFrame:
    """Return one cell per flight, with the day as its row key and the seven detail fields as JSON."""
    return flights.select(
        F.col("day_key").alias("row_key"),
        F.lit(FLIGHT_FAMILY).alias("family"),
        F.col("flight_id").alias("qualifier"),
        _to_json_document({name: HEADER_NAMES[name] for name in CELL_FIELDS}).alias(
            "document"
        ),
    )


def to_route_documents(routes: DataFrame) -> DataFrame:
    """Serialize each row of the route table as two JSON documents: carrier metrics and route duration."""
    return routes.select(
        *ROUTE_CARRIER_KEY,
        "carrier_rank",
        _to_json_document(CARRIER_DOCUMENT_FIELDS).alias("carrier_document"),
        _to_json_document(DURATION_DOCUMENT_FIELDS).alias("route_document"),
    )


def to_route_cells(routes: DataFrame) -> DataFrame:
    """For each route, return one cell per carrier in rank order, followed by a cell with the mean duration.

    The job fails if a carrier rank would not sort before the duration cell.
    """
    rank = F.col("carrier_rank")
    error_message = F.format_string(
        "Carrier rank %d on route %s-%s does not fit the cell layout", rank, *ROUTE_KEY
    )
    carrier_qualifier = F.when(rank < DURATION_RANK, rank_label(rank)).otherwise(
        F.raise_error(error_message)
    )
    # Emit the duration cell from the top-ranked carrier's row to avoid a second pass over the routes.
    is_duration_cell = F.explode(
        F.when(rank == 1, F.lit([False, True])).otherwise(F.lit([False]))
    )
    return (
        to_route_documents(routes)
        .withColumn("closes", is_duration_cell)
        .select(
            *ROUTE_KEY,
            route_key().alias("row_key"),
            F.lit(ROUTE_FAMILY).alias("family"),
            F.when(F.col("closes"), str(DURATION_RANK))
            .otherwise(carrier_qualifier)
            .alias("qualifier"),
            F.expr("IF(closes, NULL, carrier) AS carrier"),
            F.expr("IF(closes, route_document, carrier_document) AS document"),
        )
    )


def write_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write cells to a new directory as sorted, range-partitioned files for bulk loading, and read them back."""
    cells.repartitionByRange(*CELL_KEY).sortWithinPartitions(*CELL_KEY).write.parquet(
        path
    )
    return cells.sparkSession.read.schema(cells.schema).parquet(path)


def export_warehouse(warehouse: Warehouse, output_dir: str) -> None:
    """Export the stored airports, flights and routes as cells, each to a new subdirectory of ``output_dir``."""
    airports, flights, routes = (
        read_current_rows(warehouse, name) for name in MAIN_TABLES
    )
    # Different flights can collide on the same ID. A cell holds only one, so keep the latest.
    deduplicated = get_latest_records(
        flights.select("*", flight_id()), ["day_key", "flight_id"], PRECEDENCE_COLUMNS
    )
    write_cells(to_airport_cells(airports), f"{output_dir}/airports")
    write_cells(to_flight_cells(deduplicated), f"{output_dir}/flights")
    write_cells(to_route_cells(routes), f"{output_dir}/routes")


def _to_json_document(fields: Mapping[str, str]) -> Column:
    record = F.struct(*(F.col(column).alias(field) for column, field in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})
