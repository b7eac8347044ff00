"""PageRank over the route network, weighted by traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import repeated_lookups
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.plans.records import count_route_records


def pagerank(legs: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each airport's ``score``, summing to 1. Dangling nodes (no departures) redistribute theirs uniformly."""
    routes = snapshot(count_route_records(legs))
    # Scores have a mean of 1 until the final normalization.
    airports = _aggregate_scores(
        routes.rows.selectExpr(
            "stack(2, origin, n_records, dest, 0L) AS (iata, n_leaving)"
        ),
        F.lit(1.0),
    )
    n_airports = max(airports.n_rows, 1)

    with repeated_lookups(routes, ["origin"]) as join_out_edges:
        for _ in range(iterations):
            out_edges = join_out_edges(airports.renamed(iata="origin"))
            contribs = out_edges.selectExpr(
                "dest AS iata",
                "0L AS n_leaving",
                "score * n_records / n_leaving AS received",
            )
            zero_contribs = airports.rows.selectExpr(
                "iata", "n_leaving", "0D AS received"
            )
            base_score = (
                1 - damping + damping * airports.metrics["stranded"] / n_airports
            )
            airports = _aggregate_scores(
                contribs.union(zero_contribs), base_score + damping * F.sum("received")
            )
    return airports.rows.select("iata", (F.col("score") / n_airports).alias("score"))


def _aggregate_scores(df: DataFrame, score: Column) -> Snapshot:
    """Aggregate ``score`` per airport and record the total score of dangling nodes in the ``stranded`` metric."""
    airports = df.groupBy("iata").agg(
        F.expr("sum(n_leaving) AS n_leaving"), score.alias("score")
    )
    return snapshot(
        airports, stranded=F.expr("coalesce(sum(IF(n_leaving = 0, score, NULL)), 0D)")
    )
