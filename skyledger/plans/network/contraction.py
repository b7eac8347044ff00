"""Iterative contraction of an undirected graph, merging each group of nodes into a single node.

Edges run from ``origin`` to ``dest`` and are stored in both directions. A grouping maps each ``node`` to a ``group``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.operators.joins import lookup_join, join_origin_and_dest
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.schemas import ROUTE_KEY


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "stack(2, origin, dest, dest, origin) AS (origin, dest)",
        *_edge_attribute_columns(edges),
    )


def with_node_columns(edges: Snapshot, nodes: Snapshot) -> DataFrame:
    """Add the node columns of both endpoints, prefixed with ``origin_`` and ``dest_``."""
    return join_origin_and_dest(edges.rows, nodes, "node", like=edges)


def contract_nodes(edges: Snapshot, grouping: Snapshot) -> DataFrame:
    """Replace each edge endpoint with its group, keeping self-loops and parallel edges."""
    endpoint_exprs = [f"{endpoint}_group AS {endpoint}" for endpoint in ROUTE_KEY]
    return with_node_columns(edges, grouping).selectExpr(
        *endpoint_exprs, *_edge_attribute_columns(edges.rows)
    )


def resolve_final_groups(groupings: Sequence[Snapshot]) -> Snapshot:
    """Map each node in the first grouping to its final group. Groups missing from later groupings are unchanged.

    Groupings are composed in reverse, smallest first, so each large early grouping is joined only once.
    """
    members = groupings[-1]
    for grouping in reversed(groupings[:-1]):
        group_mapping = members.part(
            members.rows.selectExpr("node AS group", "group AS merged")
        )
        joined = lookup_join(grouping.rows, group_mapping, ["group"], like=grouping)
        members = snapshot(
            joined.selectExpr(
                "* EXCEPT (group, merged)", "coalesce(merged, group) AS group"
            )
        )
    return members


def _edge_attribute_columns(edges: DataFrame) -> list[str]:
    return [name for name in edges.columns if name not in ROUTE_KEY]
