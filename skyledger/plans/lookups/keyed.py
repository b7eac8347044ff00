"""Point lookups that use partition pruning to read only the partition that can contain the key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import is_on_date
from skyledger.functions.keys import flight_id
from skyledger.operators.smallest import collect_smallest_distinct
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.loading.flights import read_current_flights
from skyledger.plans.loading.routes import newest_routes
from skyledger.plans.records import resolve_airport_attributes
from skyledger.schemas import CELL_KEY, FLIGHT_DETAILS, INTRADAY_FLIGHT_KEY, FLIGHT_KEY
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.legacy_cells import get_latest_cells
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def find_airport(
    airports: BucketedTable, code: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the given ``attributes`` of an airport (all by default), or no rows for an unknown code."""
    return airports.get(iata=code).select(
        "iata", *resolve_airport_attributes(attributes)
    )


def find_route(routes: BucketedTable, origin: str, dest: str) -> DataFrame:
    """Return the carriers flying from ``origin`` to ``dest``, most frequent first."""
    return newest_routes(routes.get(origin=origin, dest=dest)).orderBy("carrier_rank")


def find_route_details(warehouse: Warehouse, origin: str, dest: str) -> DataFrame:
    """Like ``find_route``, but enriched with carrier names and most-used models if ``named_routes`` exists."""
    carriers = find_route(warehouse.table("routes"), origin, dest)
    named_routes = warehouse.table("named_routes")
    if not named_routes.exists():
        return carriers
    detail_columns = ["carrier_name", "top_model", "top_model_flights"]
    details = newest_routes(named_routes.get(origin=origin, dest=dest)).select(
        "carrier", *detail_columns
    )
    return (
        carriers.join(details, "carrier", "left")
        .select(*carriers.columns, *detail_columns)
        .orderBy("carrier_rank")
    )


def flights_in_month(flights: Table, month: str) -> DataFrame:
    """Return the flights in ``month`` (YYYYMM), in no particular order."""
    return read_current_flights(flights, [parse_month(month)]).select(
        *FLIGHT_KEY, *FLIGHT_DETAILS, flight_id()
    )


def flights_on_day(flights: Table, day: str) -> DataFrame:
    """Return the flights on ``day`` (YYYYMMDD); ``scan_pos`` numbers them in the byte order of their IDs."""
    parse_day(day)
    day_flights = (
        read_current_flights(flights, [int(day[:6])])
        .filter(F.col("day_key") == day)
        .select("*", flight_id())
    )
    numbered = SplitWindow(
        day_flights, ["day_key"], ["flight_id", "position"]
    ).apply_sorted(day_flights, scan_pos=row_number())
    return numbered.select(*FLIGHT_KEY, *FLIGHT_DETAILS, "flight_id", "scan_pos")


def find_raw_legs(
    legs: DataFrame, day: date, flight_num: int | None = None
) -> DataFrame:
    """Return all raw records for ``day``, including superseded ones, optionally filtered by flight number."""
    matched = legs.filter(is_on_date(day))
    if flight_num is not None:
        matched = matched.filter(F.col("flight_num") == flight_num)
    return matched.select(
        "seq", *INTRADAY_FLIGHT_KEY, "dep_time", "arr_time", "tail_num"
    )


def first_rows(cells: DataFrame, limit: int) -> DataFrame:
    """Return the latest cells for the ``limit`` smallest row keys, numbered by ``key_pos`` and ``cell_pos``."""
    keys = collect_smallest_distinct(cells, "row_key", limit)
    filtered = cells.filter(F.col("row_key").isin(keys))
    numbered = SplitWindow(filtered, ["row_key"], ["qualifier"]).apply(
        get_latest_cells(filtered), cell_pos=row_number()
    )
    key_pos = F.array_position(
        F.lit(keys).cast("array<string>"), F.col("row_key")
    ).cast("int")
    return numbered.select(
        *CELL_KEY, "cell_value", key_pos.alias("key_pos"), "cell_pos"
    )


def parse_day(day: str) -> date:
    """Parse a YYYYMMDD string into a date, raising ``ValueError`` if it is invalid."""
    return _parse_date(day, f"{day!r} is not a day as YYYYMMDD")


def parse_month(month: str) -> int:
    """Parse a YYYYMM string into an integer, raising ``ValueError`` if it is invalid."""
    _parse_date(f"{month}01", f"{month!r} is not a month as YYYYMM")
    return int(month)


def _parse_date(text: str, error_message: str) -> date:
    if not re.fullmatch("[1-9][0-9]{7}", text):
        raise ValueError(error_message)
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(error_message) from error
