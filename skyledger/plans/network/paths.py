"""Single-source shortest paths by hop count, air time and earliest arrival using actual flight times."""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import ceil_to_minute, minute_to_timestamp
from skyledger.operators.joins import lookup_join, repeated_lookups
from skyledger.operators.projections import create_literal_df
from skyledger.operators.snapshots import Snapshot, snapshot, spill
from skyledger.plans.records import (
    MIN_TRANSFER_MINUTES,
    get_latest_flights,
    build_route_edges,
    filter_route_records,
    with_actual_times,
)
from skyledger.schemas import ROUTE_KEY


def find_min_hops(legs: DataFrame, start: str) -> DataFrame:
    """Return each reachable airport's minimum hop count and predecessor, breaking ties by smallest IATA code."""
    labels = _run_bellman_ford(
        snapshot(filter_route_records(legs).select(*ROUTE_KEY).distinct()),
        start,
        initial=F.expr("struct(0 AS hops, CAST(NULL AS STRING) AS previous_iata)"),
        extended=F.expr("struct(label.hops + 1 AS hops, origin AS previous_iata)"),
        useful=F.expr("label IS NULL"),
    )
    return labels.select("iata", "label.*")


def find_min_air_times(legs: DataFrame, start: str) -> DataFrame:
    """Return the minimum sum of mean air times to each reachable airport, and the fewest hops that achieve it."""
    labels = _run_bellman_ford(
        snapshot(build_route_edges(legs)),
        start,
        initial=F.expr("struct(0L AS total_minutes, 0 AS hops)"),
        extended=F.expr(
            "struct(label.total_minutes + minutes AS total_minutes, label.hops + 1 AS hops)"
        ),
    )
    return labels.select("iata", "label.*")


def find_earliest_arrivals(
    legs: DataFrame,
    start: str,
    ready_at: datetime,
    transfer_minutes: int = MIN_TRANSFER_MINUTES,
) -> DataFrame:
    """Return the earliest arrival at each other reachable airport when leaving ``start`` at or after ``ready_at``."""
    ready_minute = ceil_to_minute(ready_at)
    flights = with_actual_times(
        get_latest_flights(legs, "dep_time", "arr_time")
    ).filter(F.col("departs") >= ready_minute)
    # An airport's label is the earliest minute at which the traveller can depart from it.
    labels = _run_bellman_ford(
        spill(
            flights.select(
                *ROUTE_KEY,
                "departs",
                (F.col("arrives") + transfer_minutes).alias("ready"),
            )
        ),
        start,
        initial=F.lit(ready_minute).cast("bigint"),
        extended=F.expr("IF(departs >= label, ready, NULL)"),
        useful=F.expr("label IS NULL OR ready < label"),
    )
    arrival = minute_to_timestamp(F.col("label") - transfer_minutes)
    return labels.filter(F.col("iata") != start).select(
        "iata", arrival.alias("arrival_at")
    )


def _run_bellman_ford(
    edges: Snapshot,
    start: str,
    initial: Column,
    extended: Column,
    useful: Column | None = None,
) -> DataFrame:
    """Compute the minimum ``label`` per ``iata`` with Bellman-Ford, relaxing only edges from changed airports.

    ``extended`` derives a candidate destination label from the origin's label; null if the edge cannot be traversed.
    ``useful`` tests whether an edge could still improve its destination's label. While the edges are too large to
    broadcast, those that fail are pruned after steps 2, 4, 8, etc., so later steps with few updates scan less data.
    """
    source = create_literal_df(edges.rows.sparkSession, "iata", [start])
    state = snapshot(source.withColumns({"label": initial, "changed": F.lit(True)}))
    steps = count(1)
    while True:
        with repeated_lookups(edges, ["origin"]) as join_out_edges:
            for step in steps:
                out_edges = join_out_edges(
                    state.part(
                        state.rows.filter("changed").selectExpr(
                            "iata AS origin", "label"
                        )
                    )
                )
                state = _relax_labels(
                    state, out_edges.select("dest", extended, F.lit(True))
                )
                if not state.metrics["n_changed"]:
                    return state.rows.drop("changed")
                if (
                    useful is not None
                    and not edges.fits_broadcast
                    and step > 1
                    and step.bit_count() == 1
                ):
                    break
        labelled_edges = lookup_join(
            edges.rows, state.renamed(iata="dest"), ["dest"], like=edges
        )
        edges = spill(labelled_edges.filter(useful).select(*edges.rows.columns))


def _relax_labels(state: Snapshot, updates: DataFrame) -> Snapshot:
    # False sorts first, so an update equal to the current label is not marked as changed.
    candidates = (
        state.rows.selectExpr("iata", "label", "FALSE AS changed")
        .union(updates)
        .filter("label IS NOT NULL")
    )
    min_labels = candidates.groupBy("iata").agg(
        F.expr("min(struct(label, changed)) AS best")
    )
    return snapshot(
        min_labels.select("iata", "best.*"), n_changed=F.count_if("changed")
    )
