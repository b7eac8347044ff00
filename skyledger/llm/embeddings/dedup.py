"""Group near-duplicate vectors by cosine similarity.

1. Identical vectors are deduplicated into one node. Each node is assigned to several nearby clusters, which are split
   into shards of bounded size.
2. Each shard builds a robustly pruned graph, and each node's adjacency lists are merged across shards.
3. Each node is queried against its clusters' shards, and candidates are verified in double precision. A pair is counted
   only in the first cluster both nodes share, so tasks emit counts and spanning edges rather than all pairs.
4. A sample of probe nodes is compared with all nodes to estimate recall separately for hotspots, large groups and the
   rest. If recall is too low, densely linked groups are recomputed exactly, at a cost close to their number of links.
   If it is still too low, the search is widened and retried, eventually falling back to exact search. If even a full
   block of probes has too few links to estimate recall, the search is widened until it finds few additional links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.embeddings.cells import ResidualQuantizer
from skyledger.llm.embeddings.exact import (
    MATCH_SCHEMA,
    count_links,
    search_within_groups,
    summarize_tile_links,
)
from skyledger.llm.embeddings.graph import NeighbourGraph, build_pruned_neighbours
from skyledger.llm.embeddings.vectors import (
    group_by_dimension,
    normalize_vectors,
    matrix,
    paired_cosines,
)
from skyledger.llm.support.arrays import list_array
from skyledger.llm.support.components import connected_components
from skyledger.llm.support.frames import bounded_sample, first_per_key, stored
from skyledger.llm.support.tiles import NO_HOTSPOT, for_each_tile, split_into_parts

_ROWS_PER_BATCH = 256
_SMALL_GROUP_MAX_NODES = 16
_CELL_RECALL_LOSS_FRACTION = 0.2
_MAX_FIT_ATTEMPTS = 3
_MIN_DENSITY = 1 / 32
_VALID_VECTOR_SQL = "forall(vector, x -> coalesce(abs(x) < DOUBLE('inf'), false)) AND exists(vector, x -> x <> 0)"


@dataclass(frozen=True)
class GraphSettings:
    """Similarity search settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    Each vector is assigned to ``overlap`` clusters, or more if needed to reach ``min_recall``. Clusters are fitted on
    at most ``sample_size`` vectors, and each shard has about ``shard_size``. ``degree`` and ``alpha`` control graph
    pruning, and ``beam`` is the search beam width. Recall is audited on a ``probe_share`` fraction of the vectors, with
    a minimum of about ``n_probes``. The sample is sufficient if ``min_linked_probes`` probes outside hotspots and large
    groups have a true link. Setting ``exact`` skips all of this and compares every pair in blocks of ``shard_size``.
    """

    threshold: float = 0.9
    overlap: int = 4
    shard_size: int = 2048
    sample_size: int = 16_384
    degree: int = 12
    alpha: float = 1.2
    beam: int = 4
    n_probes: int = 2048
    min_recall: float = 0.95
    probe_share: float = 0.01
    min_linked_probes: int = 100
    exact: bool = False


def similar_vector_groups(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per integer ``key`` with ``n_links``, ``component_id`` (the smallest connected key) and ``kept``.

    Every link meets the threshold, and ``audited_recall`` estimates the fraction of true links that were found.
    It is null if only some vectors were probed and neither the probes nor a wider search found any link.
    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    dimensions are never linked. Rows are deduplicated by key, keeping the vector with the smallest hash. Rows with a
    null key are dropped, other columns are ignored, and empty input produces no rows.
    """
    rows = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    ).dropna(subset=["id"])
    rows = stored(first_per_key(rows, "id", F.xxhash64("vector")))
    nodes = stored(
        rows.filter(_VALID_VECTOR_SQL)
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    groups, recall = (_exact_search if settings.exact else _search_with_recall_audit)(
        nodes, settings
    )

    vector_groups = nodes.join(groups, "node", "left").selectExpr(
        "vector",
        "copies - 1 + zeroifnull(n_links) AS n_links",
        "coalesce(component, node) AS component",
    )
    component = F.coalesce("component", "id")
    return rows.join(vector_groups, "vector", "left").select(
        F.col("id").alias(key),
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _search_with_recall_audit(
    nodes: DataFrame, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    """Return ``n_links`` and ``component`` for each matched ``node``, along with the estimated recall."""
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.selectExpr("node", "0L AS n_links", "node AS component"), 1.0
    quantizer, overlap = _fit_quantizer(nodes, n_nodes, settings)
    settings = replace(settings, overlap=overlap)

    probe_fraction = min(max(settings.probe_share, settings.n_probes / n_nodes), 1)
    block_fraction = min(settings.sample_size / n_nodes, 1)
    ground_truth = _sample_ground_truth(nodes, n_nodes, probe_fraction, settings)
    prev_groups = None
    while settings.beam <= settings.shard_size:
        matches = _search(nodes, quantizer, settings)
        groups = _build_groups(matches)
        recalls, n_linked = _estimate_recalls(groups, ground_truth)
        if n_linked < settings.min_linked_probes and probe_fraction < block_fraction:
            # Probing a full block is cheaper than widening the search, and gives exact counts.
            probe_fraction = block_fraction
            ground_truth = _sample_ground_truth(
                nodes, n_nodes, block_fraction, settings
            )
            recalls, n_linked = _estimate_recalls(groups, ground_truth)
        if (
            min(recalls, default=1) < settings.min_recall
            and not (dense_groups := _find_dense_groups(groups, ground_truth)).isEmpty()
        ):
            groups = _build_groups(
                _recompute_exact_matches(
                    matches, dense_groups.join(nodes, "node"), settings
                )
            )
            recalls = _estimate_recalls(groups, ground_truth)[0]
        is_reliable = probe_fraction == 1 or n_linked >= settings.min_linked_probes
        if not is_reliable and prev_groups is not None:
            # Use the wider search's results for all nodes as ground truth to estimate the previous search's recall.
            recalls += _estimate_recalls(
                prev_groups, groups.selectExpr("node", "n_links AS n_true")
            )[0]
            is_reliable = True
        if is_reliable and all(recall >= settings.min_recall for recall in recalls):
            return groups, min(recalls, default=1.0 if probe_fraction == 1 else None)
        prev_groups, settings = groups, replace(
            settings, overlap=2 * settings.overlap, beam=4 * settings.beam
        )
    return _exact_search(nodes, settings)


def _exact_search(nodes: DataFrame, settings: GraphSettings) -> tuple[DataFrame, float]:
    members = nodes.withColumns({"group": F.size("vector"), "crowd": F.lit(NO_HOTSPOT)})
    matches = search_within_groups(members, settings.shard_size, settings.threshold)
    return _build_groups(stored(matches.withColumn("crowd", F.lit(NO_HOTSPOT)))), 1.0


def _fit_quantizer(
    nodes: DataFrame, n_nodes: int, settings: GraphSettings
) -> tuple[ResidualQuantizer, int]:
    """Fit a quantizer and tune the overlap so that most cells fit in one shard and most similar pairs share a cell."""
    sample = _sample_nodes(nodes, settings.sample_size, 1)
    train_vectors = normalize_vectors(
        max(
            (values for _, values in group_by_dimension(sample["vector"].chunk(0))),
            key=len,
        )
    )
    # Cell assignment may account for only a fraction of the allowed recall loss.
    target_recall = settings.min_recall**_CELL_RECALL_LOSS_FRACTION
    planned_overlap = settings.overlap
    for _ in range(_MAX_FIT_ATTEMPTS):
        n_cells = math.ceil(2 * n_nodes * planned_overlap / settings.shard_size)
        quantizer = ResidualQuantizer(
            train_vectors, n_cells, settings.shard_size / n_nodes, settings.threshold
        )
        required_overlap = quantizer.needed_overlap(
            train_vectors, settings.threshold, target_recall, planned_overlap
        )
        if required_overlap <= 1.5 * planned_overlap:
            break
        planned_overlap = required_overlap
    return quantizer, required_overlap


def _sample_ground_truth(
    nodes: DataFrame, n_nodes: int, share: float, settings: GraphSettings
) -> DataFrame:
    """Sample a ``share`` of the nodes and compute the exact ``n_true`` of those with links, in bounded blocks."""
    # Sample by hash, since keys may not be uniformly distributed.
    probes = nodes.filter(
        F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 40)) < share * (1 << 40)
    )
    n_blocks = math.ceil(share * n_nodes / settings.sample_size), math.ceil(
        2 * n_nodes / settings.sample_size
    )
    return stored(count_links(probes, nodes, n_blocks, settings.threshold))


def _find_dense_groups(groups: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return the members of each large ``group`` whose probes show a link density of at least ``_MIN_DENSITY``."""
    probed = groups.join(ground_truth, "node", "left")
    group_stats = probed.groupBy("component").agg(
        F.count("*").alias("n"), F.avg("n_true").alias("links")
    )
    dense_groups = group_stats.filter(
        f"n > {_SMALL_GROUP_MAX_NODES} AND links >= n * {_MIN_DENSITY}"
    )
    return stored(
        groups.join(dense_groups, "component", "semi").selectExpr(
            "node", "component AS group", "crowd"
        )
    )


def _recompute_exact_matches(
    matches: DataFrame, members: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Replace the matches within the given complete groups with exact ones. Hotspot matches are already exact."""
    exact_matches = search_within_groups(
        stored(members), settings.shard_size, settings.threshold
    )
    in_hotspot = F.col("crowd") != NO_HOTSPOT
    other_matches = matches.filter(~in_hotspot).join(members, "node", "anti")
    return stored(
        matches.filter(in_hotspot)
        .union(other_matches)
        .union(exact_matches.withColumn("crowd", F.lit(NO_HOTSPOT)))
    )


def _sample_nodes(nodes: DataFrame, size: int, seed: int) -> pa.Table:
    sample = bounded_sample(nodes, size, F.xxhash64("node", F.lit(seed))).toArrow()
    return (
        (sample if len(sample) else nodes.limit(1).toArrow())
        .sort_by("node")
        .combine_chunks()
    )


def _search(
    nodes: DataFrame, cells: ResidualQuantizer, settings: GraphSettings
) -> DataFrame:
    """Return matches as rows of ``node``, partial ``n_links``, a connected ``other`` node and hotspot ID ``crowd``."""

    def assign_cells(vectors):
        return _assign_cells(vectors, cells, settings.overlap)

    def build_adjacency(shard: pa.Table) -> pa.Table:
        return _build_adjacency(shard.sort_by("node").combine_chunks(), settings)

    assignment = F.arrow_udf(assign_cells, "cells array<long>, crowd long")(
        "vector"
    ).alias("placement")
    assigned = stored(
        nodes.select("*", assignment).select(*nodes.columns, "placement.*")
    )
    members = assigned.selectExpr("*", "explode(cells) AS cell").withColumn(
        "group", F.xxhash64(F.size("vector"), "cell")
    )
    shards = stored(
        split_into_parts(
            members.select("group", "cell", "node", "crowd"),
            F.lit(1),
            settings.shard_size,
        )
    )

    adjacency = (
        shards.select("group", "part", "node")
        .join(nodes, "node")
        .groupBy("group", "part")
    )
    adjacency = adjacency.applyInArrow(
        build_adjacency, "node long, neighbours array<long>"
    )
    graph = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )
    indexed = shards.join(assigned.drop("crowd").join(graph, "node"), "node")
    graph_matches = for_each_tile(
        indexed, partial(_search_tile, settings), MATCH_SCHEMA
    )

    hotspot_nodes = assigned.filter(F.col("crowd") != NO_HOTSPOT)
    # Safe to broadcast: the sample size bounds the number of hotspots.
    hotspots = F.broadcast(
        hotspot_nodes.groupBy("crowd").agg(
            F.sum("copies").alias("size"), F.min("node").alias("other")
        )
    )
    hotspot_matches = hotspot_nodes.join(hotspots, "crowd").selectExpr(
        "node", "size - copies", "other", "crowd"
    )
    return stored(
        graph_matches.withColumn("crowd", F.lit(NO_HOTSPOT)).union(hotspot_matches)
    )


def _build_groups(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one row per linked ``node`` with its ``n_links``, ``crowd`` and ``component``."""
    linked_nodes = matches.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.max("crowd").alias("crowd")
    )
    return stored(linked_nodes.join(connected_components(matches), "node"))


def _estimate_recalls(
    groups: DataFrame, ground_truth: DataFrame
) -> tuple[list[float], int]:
    """Return recall on ``ground_truth`` per stratum (hotspots, large groups, the rest) and the size of the last one.

    Each value is the lower of the micro-averaged and per-node macro-averaged recall. Without stratification, the many
    easy links between near-identical vectors would mask missed links elsewhere.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_nodes"))
    probe_counts = ground_truth.join(
        groups.join(ground_truth, "node", "semi").join(sizes, "component"),
        "node",
        "left",
    )
    stratum = f"IF(crowd <> {NO_HOTSPOT}, 'crowd', IF(n_nodes > {_SMALL_GROUP_MAX_NODES}, 'large', 'rest')) AS kind"
    recall = F.expr(
        "least(sum(n_links) / sum(n_true), avg(n_links / n_true), 1D) AS recall"
    )
    strata = (
        probe_counts.fillna({"n_links": 0})
        .groupBy(F.expr(stratum))
        .agg(recall, F.count("*").alias("n_linked"))
        .collect()
    )
    return [row.recall for row in strata], sum(
        row.n_linked for row in strata if row.kind == "rest"
    )


def _assign_cells(
    vectors: pa.ListArray, cells: ResidualQuantizer, overlap: int
) -> pa.Array:
    row_indices, cell_ids, hotspot_ids = [], [], []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        for rows, values in group_by_dimension(
            vectors[start : start + _ROWS_PER_BATCH]
        ):
            row_indices.append(start + rows)
            cell_ids.append(cells.nearest(normalize_vectors(values), overlap))
            hotspot_ids.append(cells.crowd(normalize_vectors(values)))
    cell_lists = list_array(
        np.concatenate(cell_ids).ravel(), np.full(len(vectors), cell_ids[0].shape[1])
    )
    assignments = pa.StructArray.from_arrays(
        [cell_lists, np.concatenate(hotspot_ids)], ["cells", "crowd"]
    )
    return assignments.take(np.argsort(np.concatenate(row_indices)))


def _build_adjacency(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    nodes = shard["node"].to_numpy()
    neighbours = build_pruned_neighbours(
        normalize_vectors(matrix(shard["vector"].chunk(0))),
        settings.degree,
        settings.alpha,
    )
    return pa.table(
        {
            "node": nodes,
            "neighbours": list_array(
                nodes[neighbours[neighbours >= 0]], (neighbours >= 0).sum(axis=1)
            ),
        }
    )


def _build_shard_graph(shard: pa.RecordBatch, vectors: np.ndarray) -> NeighbourGraph:
    """Build the subgraph of the merged graph induced by a shard's nodes."""
    adjacency = shard["neighbours"]
    targets = pc.index_in(adjacency.flatten(), shard["node"]).fill_null(-1).to_numpy()
    return NeighbourGraph(
        normalize_vectors(vectors),
        adjacency.value_parent_indices().to_numpy()[targets >= 0],
        targets[targets >= 0],
    )


def _search_tile(
    settings: GraphSettings, left: pa.RecordBatch, right: pa.RecordBatch
) -> pa.RecordBatch:
    left_vectors, right_vectors = (matrix(side["vector"]) for side in (left, right))
    left_graph = _build_shard_graph(left, left_vectors)
    search_args = (settings.threshold, settings.beam)
    if left is right:
        candidates = left_graph.within_range(left_graph, *search_args)
        candidates = np.triu(candidates | candidates.T, 1)
    else:
        right_graph = _build_shard_graph(right, right_vectors)
        candidates = (
            right_graph.within_range(left_graph, *search_args)
            | left_graph.within_range(right_graph, *search_args).T
        )

    def iter_verified_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_cells, right_cells = (
            side["cells"].flatten().to_numpy().reshape(len(side), -1)
            for side in (left, right)
        )
        earlier_cells = np.where(left_cells < left["cell"][0].as_py(), left_cells, -1)
        for start in range(0, len(left), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            rows, columns = np.nonzero(candidates[batch])
            for cell_ids in earlier_cells[batch].T:
                is_new_pair = (right_cells[columns] != cell_ids[rows, None]).all(axis=1)
                rows = rows[is_new_pair]
                columns = columns[is_new_pair]
            is_linked = (
                paired_cosines(left_vectors[batch], rows, right_vectors, columns)
                >= settings.threshold
            )
            yield start + rows[is_linked], columns[is_linked]

    return summarize_tile_links(left, right, iter_verified_links())
