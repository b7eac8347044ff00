"""Validation and deduplication rules for flights, routes and airports, shared by all jobs.

Codes are always matched exactly, including case: ``qvx`` and ``QVX`` are different airports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    has_valid_date,
    is_valid_hhmm,
    has_invalid_date,
    midnight_minute,
    with_date_keys,
)
from skyledger.functions.keys import flight_id
from skyledger.functions.text import parse_strict_decimal, strip_whitespace
from skyledger.operators.versions import get_latest_records
from skyledger.schemas import (
    AIRPORT_ATTRIBUTES,
    CELL_FIELDS,
    INTRADAY_FLIGHT_KEY,
    RAW_FLIGHT_KEY,
    ROUTE_KEY,
)

LATE_THRESHOLD_MINUTES = 15
MIN_TRANSFER_MINUTES = 30


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def key_rejection_reason() -> Column:
    """Return the reason a record cannot be stored as a flight, or null if its key is valid."""
    return F.when(~all_not_null(*INTRADAY_FLIGHT_KEY), "missing_key").when(
        has_invalid_date(), "bad_date"
    )


def filter_valid_dates(legs: DataFrame) -> DataFrame:
    """Keep records with a valid date, and add ``flight_date``, ``day_key`` and ``ym``."""
    return with_date_keys(legs.filter(has_valid_date()))


def filter_valid_times(legs: DataFrame, time_col: str) -> DataFrame:
    """Keep records with a valid date and HHMM ``time_col``, and add that time as an absolute ``minute``."""
    valid_legs = filter_valid_dates(legs.filter(is_valid_hhmm(time_col)))
    return valid_legs.withColumn(
        "minute", midnight_minute() + hhmm_to_minutes(time_col)
    )


def filter_valid_keys(legs: DataFrame) -> DataFrame:
    """Keep records with a valid date and a complete flight key, including duplicates, and add the date keys."""
    return filter_valid_dates(legs.filter(all_not_null(*INTRADAY_FLIGHT_KEY)))


def get_latest_flights(legs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each flight, with its flight key, date keys, ``seq`` and ``columns``."""
    records = filter_valid_keys(legs).selectExpr(*RAW_FLIGHT_KEY, "seq", *columns)
    return with_date_keys(get_latest_records(records, RAW_FLIGHT_KEY, ["seq"]))


def get_records_with_flight_id(legs: DataFrame) -> DataFrame:
    """Keep records with a valid flight key, and add ``flight_id``."""
    return filter_valid_keys(legs).select("*", flight_id())


def get_latest_flight_cells(legs: DataFrame) -> DataFrame:
    """Return the latest record per ``day_key`` and ``flight_id``.

    As in a key-value store, flights whose IDs collide are deduplicated to one row.
    """
    records = get_records_with_flight_id(legs).select(
        "day_key", "flight_id", "seq", *CELL_FIELDS
    )
    return get_latest_records(records, ["day_key", "flight_id"], ["seq"])


def with_actual_times(flights: DataFrame) -> DataFrame:
    """Keep flights with valid HHMM times, and add ``departs`` and ``arrives`` as absolute minutes.

    An arrival time earlier than the departure time is treated as a next-day arrival.
    """
    overnight_offset = F.when(
        F.col("arr_time") < F.col("dep_time"), MINUTES_PER_DAY
    ).otherwise(0)
    dep_minutes = hhmm_to_minutes("dep_time")
    arr_minutes = hhmm_to_minutes("arr_time")
    return flights.filter(
        is_valid_hhmm("dep_time") & is_valid_hhmm("arr_time")
    ).withColumns(
        {
            "departs": midnight_minute() + dep_minutes,
            "arrives": midnight_minute() + arr_minutes + overnight_offset,
        }
    )


def filter_route_records(legs: DataFrame, *required_cols: str) -> DataFrame:
    """Keep records with a non-null origin, destination and ``required_cols``.

    Duplicates and records with invalid dates are kept, as they count towards route statistics.
    """
    return legs.filter(all_not_null(*ROUTE_KEY, *required_cols))


def count_route_records(legs: DataFrame) -> DataFrame:
    """Count records per route as ``n_records``."""
    return (
        filter_route_records(legs)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("n_records"))
    )


def build_route_edges(legs: DataFrame) -> DataFrame:
    """Build one edge per route, excluding self-loops, with the mean positive air time rounded to whole ``minutes``."""
    valid_legs = legs.filter("origin <> dest AND air_time > 0")
    return valid_legs.groupBy(*ROUTE_KEY).agg(
        F.expr("(2 * sum(air_time) + count(1)) DIV (2 * count(1)) AS minutes")
    )


def resolve_airport_attributes(names: Sequence[str]) -> list[str]:
    """Return ``names`` deduplicated, or all airport attributes if empty. Raise ``ValueError`` for unknown names."""
    if unknown := [name for name in names if name not in AIRPORT_ATTRIBUTES]:
        raise ValueError(
            f"Unknown airport attributes {unknown}; choose from {AIRPORT_ATTRIBUTES}"
        )
    return list(dict.fromkeys(names or AIRPORT_ATTRIBUTES))


def strip_attributes(airports: DataFrame) -> DataFrame:
    """Strip whitespace from the airport attributes that are present. ``iata`` is a key and is left unchanged."""
    return airports.withColumns(
        {
            name: strip_whitespace(name)
            for name in AIRPORT_ATTRIBUTES
            if name in airports.columns
        }
    )


def get_latest_airports(airport_records: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest record per non-empty IATA code, with whitespace-stripped ``attributes`` (default: all)."""
    records = airport_records.filter("iata <> ''").selectExpr(
        "iata", "seq", *(attributes or AIRPORT_ATTRIBUTES)
    )
    return strip_attributes(get_latest_records(records, ["iata"], ["seq"]).drop("seq"))


def get_airport_coordinates(airport_records: DataFrame) -> DataFrame:
    """Return ``iata``, ``lat`` and ``long`` in degrees for airports whose coordinates parse and are in range."""
    airports = get_latest_airports(airport_records, "lat", "long")
    coordinates = airports.withColumns(
        {name: parse_strict_decimal(F.col(name)) for name in ("lat", "long")}
    )
    return coordinates.filter("abs(lat) <= 90 AND abs(long) <= 180")


def get_model_per_tail(planes: DataFrame) -> DataFrame:
    """Return one ``model`` per ``tail_num``, taking the lexicographically smallest if ``planes`` lists several."""
    return (
        planes.filter(all_not_null("tail_num", "model"))
        .groupBy("tail_num")
        .agg(F.min("model").alias("model"))
    )
