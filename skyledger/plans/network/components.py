"""Connected components of each carrier's route network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.plans.network.contraction import (
    symmetrize_edges,
    resolve_final_groups,
    contract_nodes,
)
from skyledger.plans.records import filter_route_records
from skyledger.schemas import ROUTE_KEY


def find_carrier_components(legs: DataFrame) -> DataFrame:
    """Return the connected component (labelled by its smallest IATA code) and its size per carrier and airport."""
    endpoint_exprs = [
        f"struct(carrier, {endpoint} AS iata) AS {endpoint}" for endpoint in ROUTE_KEY
    ]
    members = _find_connected_components(
        symmetrize_edges(
            filter_route_records(legs, "carrier").selectExpr(*endpoint_exprs)
        )
    )
    components = members.rows.groupBy("group").agg(
        F.min("node.iata").alias("component"), F.count("*").alias("component_size")
    )
    labelled = lookup_join(
        members.rows, members.part(components), ["group"], like=members
    )
    return labelled.select("node.*", "component", "component_size")


def _find_connected_components(symmetric_edges: DataFrame) -> Snapshot:
    """Contract each node into the lowest-ranked node among itself and its neighbours until no edges remain.

    Nodes are ranked by hash so that a path graph shrinks by a constant fraction per iteration. If they were ranked
    by IATA code, an alphabetically ordered path would shrink by only one node per iteration.
    """
    ranked_endpoints = [
        f"struct(xxhash64({endpoint}) AS rank, {endpoint} AS node)"
        for endpoint in ROUTE_KEY
    ]
    min_rank_node = F.expr(f"min(least({', '.join(ranked_endpoints)})).node AS group")
    edges = snapshot(symmetric_edges.distinct())
    groupings = []
    while True:
        groupings.append(
            snapshot(
                edges.rows.groupBy(F.col("origin").alias("node")).agg(min_rank_node)
            )
        )
        edges = snapshot(
            contract_nodes(edges, groupings[-1]).filter("origin <> dest").distinct()
        )
        if not edges.n_rows:
            return resolve_final_groups(groupings)
