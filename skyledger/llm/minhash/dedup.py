"""Cluster and deduplicate documents by the Jaccard similarity of their shingle sets.

1. Compute a bottom-k sketch of each set with a single hash function. Collapse identical sets into one node.
2. Build posting lists over the sketch values. Prefix filtering indexes only the rarest values of each sketch, but
   enough of them that any two sketches that can pass the next step share a posting list.
3. Connect the members of each posting list into candidate groups, using the Jaccard estimate from the union sketch.
4. Verify candidates by the exact Jaccard similarity of the full sets. A Bloom filter avoids shuffling most other texts.

Sketches cannot distinguish a large cluster of merely similar documents from duplicates. An oversized posting list
therefore becomes a candidate group directly, and an oversized candidate group is split into posting lists again using
its full sets. This only defers the estimate: at any size, a pair is linked if and only if it passes both the estimate
and the exact check.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.minhash.linking import link_within_groups
from skyledger.llm.minhash.lists import build_posting_lists, with_prefix_filter_values
from skyledger.llm.minhash.sets import (
    JaccardPredicate,
    PrefilteredPredicate,
    build_shingle_sets,
)
from skyledger.llm.support.arrays import list_array, make_text_udf
from skyledger.llm.support.components import connected_components
from skyledger.llm.support.frames import pack_passthrough_columns, first_per_key, stored
from skyledger.llm.support.key_filter import BloomFilter
from skyledger.llm.support.tiles import NO_HOTSPOT


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking documents whose ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    ``miss_rate`` is the approximate false negative rate for pairs exactly at the threshold; it is far lower for more
    similar pairs. ``sets_per_part`` limits task size, and ``max_parts`` limits the size of groups compared directly.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6
    sets_per_part: int = 512
    max_parts: int = 16

    def link_test(self) -> PrefilteredPredicate:
        """Return the predicate that a pair must satisfy to be linked."""
        exact = JaccardPredicate(self.percent)
        return PrefilteredPredicate(
            exact.on_sketches(self.sketch_size, self.miss_rate), exact
        )


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key`` with ``n_shingles``, ``component_id`` (smallest connected key) and ``kept``.

    Text is not truncated. Text that is null or has no words produces no shingles and is never linked. Rows with the
    same key count as one document, represented by the text with the smallest hash. Rows with a null key are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("node"), F.col(text).alias("text")
    ).dropna(subset=["node"])
    sketch_udf = make_text_udf(
        partial(_sketches, settings),
        "n_shingles long, digest binary, values array<long>",
    )
    sketched = texts.select(
        "node", F.xxhash64("text").alias("version"), sketch_udf("text").alias("set")
    )
    unique_docs = stored(
        first_per_key(sketched, "node", F.col("version")).select("node", "set.*")
    )

    canonical_nodes = stored(
        unique_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("original"))
    )
    sketches = unique_docs.join(
        canonical_nodes.selectExpr("original AS node").hint("merge"), "node"
    )
    candidates = _find_candidate_groups(stored(sketches.drop("digest")), settings)

    shingle_udf = make_text_udf(
        partial(_compute_shingle_arrays, settings), "array<long>"
    )
    prefiltered_texts = BloomFilter.of(candidates, "node").admitted(texts, "node")
    candidate_texts = first_per_key(prefiltered_texts, "node", F.xxhash64("text")).join(
        candidates.hint("merge"), "node"
    )
    sets = stored(candidate_texts.select("node", shingle_udf("text").alias("values")))
    groups, oversized = _split_by_size(candidates, settings)
    if oversized is not None:
        groups = stored(
            groups.unionByName(
                build_posting_lists(
                    sets.join(oversized, "node", "semi"), settings.percent
                )
            )
        )
    links = link_within_groups(
        groups, sets, settings.link_test(), settings.sets_per_part
    )

    components = connected_components(links).toDF("original", "component")
    labelled = unique_docs.join(canonical_nodes, "digest", "left").join(
        components, "original", "left"
    )
    component_id = F.coalesce("component", "original", "node")
    is_kept = (component_id == F.col("node")).alias("kept")
    return labelled.select(
        F.col("node").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest key in each group. Rows with a null key are all kept.

    Only rows that a Bloom filter flags as possible near-duplicates or duplicate keys are shuffled.
    """
    groups = near_duplicate_groups(docs, settings, key=key, text=text)
    near_duplicates = stored(groups.filter("NOT kept").select(F.col(key).alias("node")))
    rows = docs.select(
        pack_passthrough_columns(docs), F.col(key).cast("long").alias("node")
    )
    duplicate_keys = stored(
        rows.groupBy("node").count().filter("count > 1").select("node")
    )
    bloom_filter = BloomFilter.of(near_duplicates.union(duplicate_keys), "node")
    unique_rows = first_per_key(
        bloom_filter.admitted(rows, "node"), "node", F.xxhash64(F.col("row")[text])
    )
    deduplicated = unique_rows.join(near_duplicates.hint("merge"), "node", "anti")
    return deduplicated.unionByName(bloom_filter.refused(rows, "node")).select("row.*")


def _find_candidate_groups(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the nodes whose sketch is similar to another node's, with their connected component as ``group``."""
    sketch_predicate = settings.link_test().estimate
    ranked = with_prefix_filter_values(sketches, sketch_predicate.percent).withColumn(
        "crowd", F.lit(NO_HOTSPOT)
    )
    postings = ranked.selectExpr(
        "explode(rarest) AS group", "node", "n_values", "typicality", "crowd"
    )
    postings, oversized = _split_by_size(postings, settings)
    links = link_within_groups(
        postings,
        sketches.select("node", "values"),
        sketch_predicate,
        settings.sets_per_part,
    )
    if oversized is not None:
        links = links.union(oversized.select("node", "first").distinct())
    grouped = ranked.join(connected_components(links), "node")
    return stored(
        grouped.selectExpr(
            "component AS group",
            "node",
            "n_shingles AS n_values",
            "typicality",
            "crowd",
        )
    )


def _split_by_size(
    members: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Split members by whether their group fits within ``max_parts``.

    The second result holds members of oversized groups, with the group's smallest node as ``first``, or is None.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    oversized = stored(
        group_sizes.filter(F.col("size") > settings.max_parts * settings.sets_per_part)
    )
    if oversized.isEmpty():
        return members, None
    return stored(members.join(oversized, "group", "anti")), stored(
        members.join(oversized, "group")
    )


def _sketches(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, settings.shingle_words)
    sizes = pa.array(map(len, sets), pa.int64())
    digests = pa.array(
        (hashlib.sha256(values).digest()[:16] for values in sets), pa.binary()
    )
    bottom_k = _to_list_array([values[: settings.sketch_size] for values in sets])
    return pa.StructArray.from_arrays(
        [sizes, digests, bottom_k], ["n_shingles", "digest", "values"]
    )


def _compute_shingle_arrays(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    return _to_list_array(build_shingle_sets(texts, settings.shingle_words))


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate([np.zeros(0, np.int64), *sets]),
        np.fromiter(map(len, sets), np.int64),
    )
