"""The route summary enriched with airport names, carrier names and aircraft models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.joins import join_origin_and_dest
from skyledger.plans.enrichment.names import with_carrier_name, with_model
from skyledger.plans.records import get_latest_airports
from skyledger.plans.routes.summary import sum_totals, rank_carriers, route_totals
from skyledger.schemas import ROUTE_CARRIER_KEY


def enrich_route_totals(
    totals: DataFrame,
    carriers: DataFrame,
    planes: DataFrame,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Rank the carriers in ``route_totals`` output, adding each carrier's name and most-used model on the route.

    Reference tables are joined to the aggregates, never to individual records. Unmatched lookups yield null.
    """
    model_totals = sum_totals(with_model(totals, planes, like=like), "model")
    return with_carrier_name(
        rank_carriers(model_totals, "model", "top_model", "top_model_flights"), carriers
    ).select(
        *ROUTE_CARRIER_KEY,
        "carrier_name",
        "carrier_rank",
        "n_flights",
        "avg_dep_delay",
        "avg_arr_delay",
        "route_avg_air_time",
        "top_model",
        "top_model_flights",
    )


def build_route_report(
    legs: DataFrame, airport_records: DataFrame, carriers: DataFrame, planes: DataFrame
) -> DataFrame:
    """Return one row per route and carrier with airport and carrier names, mean times and the most-used model."""
    enriched = enrich_route_totals(route_totals(legs), carriers, planes, like=legs)
    value_cols = enriched.drop(*ROUTE_CARRIER_KEY, "top_model_flights").columns
    report = join_origin_and_dest(
        enriched, get_latest_airports(airport_records, "airport"), like=legs
    )
    return report.select(
        *ROUTE_CARRIER_KEY, "origin_airport", "dest_airport", *value_cols
    )
