"""Aircraft and model usage per route and carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_count, top_value
from skyledger.operators.snapshots import snapshot
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.enrichment.names import with_model
from skyledger.plans.records import filter_route_records
from skyledger.schemas import ROUTE_CARRIER_KEY


def rank_aircraft(legs: DataFrame) -> DataFrame:
    """Rank non-null tail numbers by record count per route and carrier; ``tail_rank`` 1 is the most used."""
    counts = snapshot(
        _count_by_tail(legs)
        .filter("tail_num IS NOT NULL")
        .withColumn("fewer", -F.col("n_flights"))
    )
    usage_window = SplitWindow(counts, ROUTE_CARRIER_KEY, ["fewer", "tail_num"])
    ranked = usage_window.apply(counts.rows, tail_rank=row_number())
    return ranked.select(
        *ROUTE_CARRIER_KEY, "tail_num", "n_flights", F.col("tail_rank").cast("int")
    )


def get_top_aircraft(legs: DataFrame) -> DataFrame:
    """Return the most-used aircraft per route and carrier, excluding records with a null tail number."""
    tail_counts = _count_by_tail(legs).filter("tail_num IS NOT NULL")
    return tail_counts.groupBy(*ROUTE_CARRIER_KEY).agg(
        top_value("tail_num", "n_flights").alias("top_tail_num"),
        F.max("n_flights").alias("top_tail_flights"),
    )


def get_top_models(legs: DataFrame, planes: DataFrame) -> DataFrame:
    """Return the most-used model per route and carrier, which may differ from the most-used aircraft's model."""
    tail_counts = with_model(_count_by_tail(legs), planes, like=legs)
    model_counts = tail_counts.groupBy(*ROUTE_CARRIER_KEY, "model").agg(
        F.sum("n_flights").alias("n")
    )
    return model_counts.groupBy(*ROUTE_CARRIER_KEY).agg(
        F.sum("n").alias("n_flights"),
        F.expr("sum(IF(model IS NULL, 0, n)) AS n_with_model"),
        top_value("model", "n").alias("top_model"),
        top_count("model", "n").alias("top_model_flights"),
    )


def _count_by_tail(legs: DataFrame) -> DataFrame:
    return (
        filter_route_records(legs, "carrier")
        .groupBy(*ROUTE_CARRIER_KEY, "tail_num")
        .agg(F.count("*").alias("n_flights"))
    )
