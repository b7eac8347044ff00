"""Connected components of a graph given as an edge list of 64-bit integer ``(node, other)`` rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import stored

LINK_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the smallest reachable node id.

    Each iteration first reduces bounded batches of edges to star graphs within each task. Every node is then contracted
    into the lowest-ranked node in its neighborhood, and the remaining edges feed the next iteration. From the second
    iteration on, nodes are ranked by hash, so even a chain of ascending ids shrinks by a constant fraction.
    """
    mappings = []
    edges = stored(edges.select("node", "other").filter("node <> other"))
    while n_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(n_edges / links_per_task))
        stars = stored(
            coalesced.mapInArrow(
                lambda batches: _reduce_to_stars(batches, links_per_task), LINK_SCHEMA
            )
        )
        rank = F.xxhash64("other", F.lit(len(mappings))) if mappings else F.col("other")
        neighbors = stars.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, other)"
        )
        mappings.append(
            stored(
                neighbors.groupBy("node").agg(
                    F.min_by("other", rank).alias("component")
                )
            )
        )
        contracted = _remap_nodes(
            _remap_nodes(stars, "node", mappings[-1]), "other", mappings[-1]
        )
        edges = stored(contracted.filter("node <> other").distinct())
    if len(mappings) <= 1:
        return mappings[0] if mappings else edges.toDF("node", "component")

    assignments = mappings.pop()
    for mapping in reversed(mappings):
        assignments = stored(_remap_nodes(mapping, "component", assignments))
    min_node_ids = (
        assignments.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return stored(_remap_nodes(assignments, "component", min_node_ids))


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each of ``n_nodes`` nodes through a single task's edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge list with the same connectivity, linking each node to its smallest reachable node."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[local_components(len(nodes), index[: len(left)], index[len(left) :])]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
    )


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    def reduce_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return star_links(
            *(endpoints.to_numpy() for endpoints in pa.concat_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_edges:
            yield reduce_buffer(buffer)
            buffer = []
    if buffer:
        yield reduce_buffer(buffer)


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
