"""Exact similarity search using blocked matrix multiplication. Tasks emit only link counts and spanning edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.embeddings.vectors import (
    cosine_similarity_matrix,
    group_by_dimension,
    matrix,
)
from skyledger.llm.support.components import local_components
from skyledger.llm.support.tiles import for_each_tile, split_into_parts

MATCH_SCHEMA = "node long, n_links long, other long"

_ROWS_PER_BATCH = 256


def count_links(
    probes: DataFrame, nodes: DataFrame, n_blocks: tuple[int, int], threshold: float
) -> DataFrame:
    """Count each probe's links to ``nodes`` as ``n_true``, excluding its own duplicates and omitting unlinked probes.

    ``n_blocks`` gives the number of hash buckets for the probes and for the nodes. A single job compares every probe
    block with every node block.
    """

    def hash_to_block(n: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(3)), F.lit(n)).cast("int")

    def explode_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def count_block_links(probe_block: pa.Table, node_block: pa.Table) -> pa.Table:
        return _counted(probe_block, node_block, threshold)

    sides = [
        probes.select(
            "*",
            hash_to_block(n_blocks[0]).alias("row"),
            explode_blocks(n_blocks[1]).alias("column"),
        ),
        nodes.select(
            "*",
            explode_blocks(n_blocks[0]).alias("row"),
            hash_to_block(n_blocks[1]).alias("column"),
        ),
    ]
    grouped_probes, grouped_nodes = (
        side.toDF(*side.columns).groupBy("row", "column") for side in sides
    )
    counts = grouped_probes.cogroup(grouped_nodes).applyInArrow(
        count_block_links, "node long, n_true long"
    )
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def search_within_groups(
    members: DataFrame, part_size: int, threshold: float
) -> DataFrame:
    """Find all matches within each ``group`` of same-dimension vectors, except within a hotspot (``crowd``)."""
    return for_each_tile(
        split_into_parts(members, F.lit(1), part_size),
        partial(_search_tile_exact, threshold),
        MATCH_SCHEMA,
    )


def summarize_tile_links(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    links: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Reduce batches of ``links`` between rows of ``left`` and ``right`` to per-node counts and spanning edges."""
    members = left if left is right else pa.concat_batches([left, right])
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for rows, columns in links:
        columns = columns + len(members) - len(right)
        np.add.at(n_links, rows, copies[columns])
        np.add.at(n_links, columns, copies[rows])
        roots = local_components(len(members), roots[rows], roots[columns])[roots]
    return pa.record_batch(
        {"node": nodes, "n_links": n_links, "other": nodes[roots]}
    ).filter(n_links > 0)


def _search_tile_exact(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> pa.RecordBatch:
    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_vectors = matrix(left["vector"])
        right_vectors = matrix(right["vector"])
        for start in range(0, len(left), _ROWS_PER_BATCH):
            is_linked = (
                cosine_similarity_matrix(
                    left_vectors[start : start + _ROWS_PER_BATCH], right_vectors
                )
                >= threshold
            )
            rows, columns = np.nonzero(
                np.triu(is_linked, start + 1) if left is right else is_linked
            )
            yield start + rows, columns

    return summarize_tile_links(left, right, iter_links())


def _counted(probes: pa.Table, nodes: pa.Table, threshold: float) -> pa.Table:
    probe_nodes = probes["node"].to_numpy()
    n_true = np.zeros(len(probes), np.int64)
    probes_by_dim = {
        values.shape[1]: (rows, values)
        for rows, values in group_by_dimension(probes["vector"].combine_chunks())
    }
    for batch in nodes.to_batches(_ROWS_PER_BATCH):
        for rows, values in group_by_dimension(batch["vector"]):
            if values.shape[1] in probes_by_dim:
                probe_rows, probe_vectors = probes_by_dim[values.shape[1]]
                is_other_node = (
                    probe_nodes[probe_rows, None] != batch["node"].to_numpy()[rows]
                )
                is_linked = (
                    cosine_similarity_matrix(probe_vectors, values) >= threshold
                ) & is_other_node
                n_true[probe_rows] += is_linked @ batch["copies"].to_numpy()[rows]
    return pa.table({"node": probe_nodes[n_true > 0], "n_true": n_true[n_true > 0]})
