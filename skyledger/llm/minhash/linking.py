"""Link similar sets within each group without materializing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.minhash.sets import JaccardPredicate, PrefilteredPredicate
from skyledger.llm.support.arrays import list_views
from skyledger.llm.support.components import LINK_SCHEMA, star_links
from skyledger.llm.support.frames import stored
from skyledger.llm.support.tiles import for_each_tile, split_into_parts

_VALUES_PER_PART = 500_000
_LEADER_COMPARISON = 0


def link_within_groups(
    members: DataFrame,
    sets: DataFrame,
    predicate: JaccardPredicate | PrefilteredPredicate,
    sets_per_part: int,
) -> DataFrame:
    """Return links that satisfy ``predicate`` and give the same connected components as all matching in-group pairs.

    ``members`` has the columns ``group``, ``node``, ``n_values``, ``typicality`` and ``crowd``; ``sets`` has each
    node's ``values``. Each member is first compared with its group's leader, the member with the highest typicality.
    Matches are linked to the leader, so a group of near-duplicates needs only one comparison per member. Unmatched
    members are compared with the rest of the group in tiles.
    """

    def compare_pairs(left_sets, right_sets):
        return pa.array(
            map(predicate.holds, list_views(left_sets), list_views(right_sets)),
            pa.bool_(),
        )

    def link_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
        left_sets = list_views(left["values"])
        right_sets = left_sets if left is right else list_views(right["values"])
        left_indices, right_indices = np.nonzero(
            predicate.matrix(left_sets, right_sets)
        )
        return star_links(
            left["node"].to_numpy()[left_indices],
            right["node"].to_numpy()[right_indices],
        )

    # Force sort-merge joins with the sets: both sides grow with the corpus, so neither is safe to broadcast.
    sets = sets.hint("merge")
    leaders = stored(
        members.groupBy("group").agg(F.max_by("node", "typicality").alias("other"))
    )
    followers = stored(
        members.join(leaders, "group").filter("node <> other").drop("typicality")
    )
    pairs = (
        followers.select("node", "other")
        .distinct()
        .join(sets, "node")
        .join(sets.toDF("other", "leading"), "other")
    )
    leader_links = stored(
        pairs.filter(F.arrow_udf(compare_pairs, "boolean")("values", "leading")).select(
            "node", "other"
        )
    )

    flagged = followers.join(
        leader_links.withColumn("passed", F.lit(True)), ["node", "other"], "left"
    )
    tile_members = stored(
        flagged.selectExpr(
            "group",
            "node",
            "n_values",
            f"IF(passed, {_LEADER_COMPARISON}, crowd) AS crowd",
        )
    )
    weight = F.greatest("n_values", F.lit(_VALUES_PER_PART // sets_per_part))
    parts = split_into_parts(tile_members, weight, _VALUES_PER_PART).drop(
        "n_values", "crowd"
    )
    return leader_links.union(
        for_each_tile(parts.join(sets, "node"), link_tile, LINK_SCHEMA)
    )
