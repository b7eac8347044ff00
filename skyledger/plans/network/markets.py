"""Regional market detection: communities of airports with more internal traffic than expected for their size.

Uses the Louvain method (Blondel et al., 2008). Airports move to the neighbouring community with the highest modularity
gain, then each community is contracted to one node and the process repeats. Unlike plain label propagation, this
does not collapse the whole network into a single community around a hub.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_value
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.plans.network.contraction import (
    symmetrize_edges,
    resolve_final_groups,
    contract_nodes,
    with_node_columns,
)
from skyledger.plans.records import filter_route_records
from skyledger.schemas import ROUTE_KEY


def find_markets(legs: DataFrame, min_gain: float = 0.003) -> DataFrame:
    """Return each airport's ``market``, named after its busiest member, and its share of intra-market traffic.

    Modularity is evaluated after every sweep, and only improvements are kept. The search stops when a whole level
    improves it by no more than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, not {min_gain}")
    routes = edges = _aggregate_edge_weights(
        symmetrize_edges(
            filter_route_records(legs).selectExpr(*ROUTE_KEY, "1L AS weight")
        )
    )
    groupings = []
    while True:
        grouping, gain = _optimize_modularity(edges, len(groupings), min_gain)
        groupings.append(grouping)
        if gain <= min_gain:
            return _summarize_markets(resolve_final_groups(groupings), routes)
        edges = _aggregate_edge_weights(contract_nodes(edges, grouping))


def _aggregate_edge_weights(edges: DataFrame) -> Snapshot:
    return snapshot(
        edges.groupBy(*ROUTE_KEY).agg(F.sum("weight").alias("weight")),
        total=F.zeroifnull(F.sum("weight")),
    )


def _optimize_modularity(
    edges: Snapshot, level: int, min_gain: float
) -> tuple[Snapshot, float]:
    """Run the local moving phase from singleton communities and return the grouping and its modularity gain.

    Simultaneous moves can cancel each other's gains, so only the highest-gain node and a random sample of the rest
    move. A sweep that gains at most ``min_gain`` halves the sampling fraction; one with no gain is also discarded.
    """
    degrees = edges.rows.groupBy(F.col("origin").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    best = _evaluate_moves(edges, snapshot(degrees.withColumn("group", F.col("node"))))
    fraction = 2 / 3
    for sweep in count():
        top_gain, top_node = best.metrics["keenest"] or (0, None)
        if max(top_gain, fraction * best.metrics["promised"]) <= min_gain:
            return (
                best.part(best.rows.select("node", "degree", "group")),
                best.metrics["modularity"],
            )
        is_sampled = F.expr(
            f"pmod(xxhash64({level}, {sweep}, node), 1000000) + 1 <= {fraction} * 1000000"
        )
        new_group = F.when(
            is_sampled | (F.col("node") == top_node), F.col("preferred")
        ).otherwise(F.col("group"))
        candidate = _evaluate_moves(
            edges,
            best.part(best.rows.select("node", "degree", new_group.alias("group"))),
        )
        gain = candidate.metrics["modularity"] - best.metrics["modularity"]
        best = candidate if gain > 0 else best
        fraction = fraction if gain > min_gain else fraction / 2


def _evaluate_moves(edges: Snapshot, members: Snapshot) -> Snapshot:
    """Return each node's current ``group`` and the ``preferred`` group that maximizes its modularity gain.

    The metrics are ``modularity`` (relative to singleton communities), ``promised`` (the sum of the gains of all
    moves, each evaluated independently) and ``keenest`` (the highest gain and its node).
    """
    total_weight = edges.metrics["total"]
    neighbours = with_node_columns(edges, members).filter("origin <> dest")
    current_groups = members.rows.selectExpr(
        "node", "degree", "group AS home", "group", "0L AS weight"
    )
    node_group_weights = (
        current_groups.union(
            neighbours.select(
                "origin", "origin_degree", "origin_group", "dest_group", "weight"
            )
        )
        .groupBy("node", "degree", "home", "group")
        .agg(F.expr("sum(weight) AS weight"))
    )
    volumes = members.part(
        members.rows.groupBy("group").agg(F.expr("sum(degree) AS volume"))
    )
    excess_weight = F.expr(
        f"weight - degree / {total_weight} * IF(group = home, volume - degree, volume)"
    )
    best_moves = (
        lookup_join(node_group_weights, volumes, ["group"], "inner", like=members)
        .withColumn("surplus", excess_weight)
        .groupBy("node", "degree", "home")
        .agg(
            F.expr("max(struct(surplus, group = home AS stays, group)) AS best"),
            F.expr("max(IF(group = home, surplus, NULL)) AS present"),
        )
    )
    gain_sql = f"2 * (surplus - present) / {total_weight}"
    return snapshot(
        best_moves.selectExpr(
            "node",
            "degree",
            "home AS group",
            "best.group AS preferred",
            "best.surplus",
            "present",
        ),
        modularity=F.expr(f"zeroifnull(sum(present / {total_weight}))"),
        promised=F.expr(f"zeroifnull(sum({gain_sql}))"),
        keenest=F.expr(f"max(struct({gain_sql}, node))"),
    )


def _summarize_markets(members: Snapshot, routes: Snapshot) -> DataFrame:
    markets = members.rows.groupBy("group").agg(
        top_value("node", "degree").alias("market"), F.count("*").alias("market_size")
    )
    airports = (
        with_node_columns(routes, members)
        .groupBy(F.col("origin").alias("iata"), F.col("origin_group").alias("group"))
        .agg(
            F.expr("sum(weight) AS n_movements"),
            F.expr(
                "sum(IF(origin_group = dest_group, weight, 0)) / sum(weight) AS inside_share"
            ),
        )
    )
    airport_markets = lookup_join(
        airports, members.part(markets), ["group"], like=members
    )
    return airport_markets.select(
        "iata", "market", "market_size", "n_movements", "inside_share"
    )
