"""Batch lookups that each answer a request log with one join. Duplicate rows from retries are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_day_key
from skyledger.operators.joins import lookup_join
from skyledger.schemas import AIRPORT_ATTRIBUTES, ROUTE_KEY

_ROUTE_RESPONSE_COLUMNS = [
    "carrier",
    "carrier_rank",
    "n_flights",
    "avg_dep_delay",
    "avg_arr_delay",
    "route_avg_air_time",
]


def get_distinct_requests(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return ``request_id`` and ``columns`` for the deduplicated requests of the given ``kind``."""
    return (
        requests.filter(F.col("kind") == kind).select("request_id", *columns).distinct()
    )


def requested_attributes() -> Column:
    """Return the attribute names listed in ``wanted``, or all if it is null or empty. Unknown names are ignored."""
    all_attributes = F.lit(AIRPORT_ATTRIBUTES)
    return F.when(
        F.size("wanted") > 0, F.array_intersect(all_attributes, "wanted")
    ).otherwise(all_attributes)


def attribute_value(name_column: str, prefix: str = "") -> Column:
    """Return the value of the airport attribute whose name is in ``name_column``."""
    values = F.array(*(prefix + attribute for attribute in AIRPORT_ATTRIBUTES))
    return F.element_at(
        F.map_from_arrays(F.lit(AIRPORT_ATTRIBUTES), values), F.col(name_column)
    )


def answer_airport_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per request and requested attribute, dropping requests for unknown airports."""
    airport_requests = get_distinct_requests(requests, "airport", "iata", "wanted")
    matched = lookup_join(airport_requests, airports, ["iata"], "inner", like=requests)
    exploded = matched.withColumn("attribute_name", F.explode(requested_attributes()))
    value = attribute_value("attribute_name")
    return exploded.select(
        "request_id", "attribute_name", "iata", value.alias("attribute_value")
    )


def answer_period_requests(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Classify each request's date prefix as a day, a month or invalid, and count the matching days and flights."""
    daily_counts = flights.groupBy("day_key").agg(F.count("*").alias("n"))
    period_counts = (
        daily_counts.withColumn(
            "date_prefix", F.explode(F.array("day_key", F.substring("day_key", 1, 6)))
        )
        .groupBy("date_prefix")
        .agg(F.count("*").cast("int").alias("n_days"), F.sum("n").alias("n_flights"))
    )
    prefix = F.col("date_prefix")
    status = (
        F.when(parse_day_key(prefix).isNotNull(), "day")
        .when(parse_day_key(F.concat(prefix, F.lit("01"))).isNotNull(), "month")
        .otherwise("invalid")
    )
    period_requests = get_distinct_requests(
        requests, "flights", "date_prefix"
    ).withColumn("status", status)
    count_exprs = [
        f"IF(status = 'invalid', NULL, coalesce({name}, 0)) AS {name}"
        for name in ("n_days", "n_flights")
    ]
    return lookup_join(period_requests, period_counts, ["date_prefix"]).selectExpr(
        "request_id", "date_prefix", "status", *count_exprs
    )


def answer_route_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per request and carrier on the requested route."""
    route_requests = get_distinct_requests(requests, "route", *ROUTE_KEY)
    matched = lookup_join(
        route_requests,
        routes.select(*ROUTE_KEY, *_ROUTE_RESPONSE_COLUMNS),
        ROUTE_KEY,
        "inner",
        like=requests,
    )
    return matched.select("request_id", *_ROUTE_RESPONSE_COLUMNS)
