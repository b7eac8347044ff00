"""Look up names and aircraft models in the reference tables. Unmatched rows are kept, with null lookup values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.joins import lookup_join, join_origin_and_dest
from skyledger.plans.records import (
    get_latest_airports,
    get_latest_flights,
    get_model_per_tail,
)
from skyledger.schemas import FLIGHT_KEY


def with_carrier_name(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name``."""
    return lookup_join(df, carriers, ["carrier"])


def with_model(
    df: DataFrame, planes: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Add the aircraft ``model`` by joining on ``tail_num``."""
    return lookup_join(df, get_model_per_tail(planes), ["tail_num"], like=like)


def enrich_flights(
    legs: DataFrame, airport_records: DataFrame, carriers: DataFrame, planes: DataFrame
) -> DataFrame:
    """Return one denormalized row per flight with its airline, airports, cities and aircraft model."""
    flights = with_carrier_name(
        get_latest_flights(legs, "tail_num").select("seq", *FLIGHT_KEY, "tail_num"),
        carriers,
    )
    with_airports = join_origin_and_dest(
        flights, get_latest_airports(airport_records, "airport", "city"), like=legs
    )
    return with_model(with_airports, planes, like=legs).select(
        "seq",
        *FLIGHT_KEY,
        "tail_num",
        "carrier_name",
        "origin_airport",
        "origin_city",
        "dest_airport",
        "dest_city",
        "model",
    )
