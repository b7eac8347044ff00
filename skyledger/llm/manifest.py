"""A Merkle tree over a corpus, with an inclusion proof per document and a tree version per edit.

Each source has a tree over its documents, and a top-level tree combines their subroots. Nodes are content-addressed
by the SHA-256 of their children's hex digests. This makes the tree a persistent data structure: an edit copies only
the ancestors of its leaf (path copying) and shares all other nodes with the original.

Trees are stored as tiers of aligned blocks, where each block is one row holding several levels. A version is computed
within its leaf's block first and then along the path above that block. Paths are propagated down tier by tier, so no
task has to collect all leaves of a large source or all versions under one ancestor. Only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.support.expressions import let
from skyledger.llm.support.frames import stored
from skyledger.operators.windows import SplitWindow, lead_row, row_number

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE = "top"
_BLOCK_KEYS = ["tree", "block"]
_BLOCK_MEMBERS_SQL = "transform(levels[0], (digest, index) -> struct(index AS index, keys[index] AS key, digest AS digest))"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fanout`` children per node. ``block_levels`` (levels per block) does not affect digests."""

    fanout: int = 3
    block_levels: int = 6

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs two children at least, and a block one level"
            )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if it is empty) and its tiers of blocks, from lowest to highest."""

    root: str | None
    tiers: Sequence[DataFrame]
    fanout: int

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The summary is written last, so a partial write cannot be loaded."""
        for tier_index, tier in enumerate(self.tiers):
            tier.write.parquet(f"{path}/tier_{tier_index}")
        metadata = {
            "root": self.root,
            "n_tiers": len(self.tiers),
            "fanout": self.fanout,
        }
        summary_sql = (
            "SELECT STRING(:root) AS root, :n_tiers AS n_tiers, :fanout AS fanout"
        )
        self.tiers[0].sparkSession.sql(summary_sql, metadata).write.parquet(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by ``save``."""
        root, n_tiers, fanout = spark.read.parquet(f"{path}/summary").first()
        return cls(
            root,
            [
                spark.read.parquet(f"{path}/tier_{tier_index}")
                for tier_index in range(n_tiers)
            ],
            fanout,
        )

    def nodes(self) -> DataFrame:
        """Return each internal node's ``digest`` and the concatenated digests of its ``children``."""
        children_sql = _concat_digests_sql(
            "levels[height]", f"at * {self.fanout}", self.fanout
        )
        level_nodes_sql = f"transform(level, (digest, at) -> struct(digest AS digest, {children_sql} AS children))"
        nodes_sql = f"transform(slice(levels, 2, size(levels)), (level, height) -> {level_nodes_sql})"
        return reduce(
            DataFrame.union,
            (tier.selectExpr(f"inline(flatten({nodes_sql}))") for tier in self.tiers),
        )

    def proofs(self) -> DataFrame:
        """Return an inclusion proof for each document: its ``key``, ``leaf``, ``subroot`` and ``path``.

        A path has one step per ancestor, bottom-up, with the concatenated sibling digests ``before`` and ``after``.
        """
        return self._with_paths(
            self._lowest_blocks(), _BLOCK_MEMBERS_SQL
        ).withColumnRenamed("digest", "leaf")

    def versions(self, edits: DataFrame, unedited: bool = False) -> DataFrame:
        """Return one tree version per document and distinct ``new_leaf`` that ``edits`` maps its ``leaf`` to.

        Each row has the ``proofs`` columns plus ``new_leaf``, ``version_root`` and ``copies``, the nodes not shared
        with the original tree. Edits that reference unknown leaves or contain nulls are ignored. If ``unedited`` is
        true, each unedited document also gets a row, whose copies equal its original ancestors.
        """
        distinct_edits = stored(
            edits.select(F.col("leaf").alias("digest"), "new_leaf").dropna().distinct()
        )
        leaves = self.tiers[0].selectExpr(*_BLOCK_KEYS, f"inline({_BLOCK_MEMBERS_SQL})")
        # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
        edited_leaves = leaves.join(
            distinct_edits.hint("merge"), "digest", "left" if unedited else "inner"
        )
        member = F.struct(
            "index", "key", "digest", F.coalesce("new_leaf", "digest").alias("new_leaf")
        )
        edits_by_block = edited_leaves.groupBy(*_BLOCK_KEYS).agg(
            F.collect_list(member).alias("edited")
        )
        paths = self._with_paths(
            self._lowest_blocks().join(edits_by_block.hint("merge"), _BLOCK_KEYS),
            "edited",
        )

        last_digest_sql = "coalesce(try_element_at(copies, -1).digest, new_leaf)"
        node_copy_sql = let(
            "struct(sha2(children, 256) AS digest, children AS children)",
            children=f"concat(step.before, {last_digest_sql}, step.after)",
        )
        empty_copies_sql = (
            "CAST(array() AS array<struct<digest: string, children: string>>)"
        )
        copies = F.expr(
            f"aggregate(path, {empty_copies_sql}, (copies, step) -> array_append(copies, {node_copy_sql}))"
        )
        paths_with_copies = paths.withColumnRenamed("digest", "leaf").withColumn(
            "copies", copies
        )
        return paths_with_copies.withColumn("version_root", F.expr(last_digest_sql))

    def _lowest_blocks(self) -> DataFrame:
        """Return the leaf-tier blocks, each with its ``subroot`` and its path to the root (``above``)."""
        *lower_tiers, top_tier = self.tiers
        empty_path_sql = "CAST(array() AS array<struct<before: string, after: string>>)"
        blocks = top_tier.selectExpr(
            "*", f"{empty_path_sql} AS above", "STRING(NULL) AS subroot"
        )
        for tier in reversed(lower_tiers):
            subroot_sql = f"coalesce(subroot, IF(key.tree = '{_TOP_TREE}', NULL, digest)) AS subroot"
            block_paths = self._with_paths(blocks, _BLOCK_MEMBERS_SQL).selectExpr(
                "key.*", "path AS above", subroot_sql
            )
            blocks = tier.join(block_paths.hint("merge"), _BLOCK_KEYS)
        return blocks

    def _with_paths(self, blocks: DataFrame, members_sql: str) -> DataFrame:
        """Explode ``members_sql`` into one row per block member, with its path through the block up to the root."""
        ancestor_sql = f"INT(member.index / pow({self.fanout}, height))"
        start_sql = f"at - at % {self.fanout}"
        before_sql, after_sql = (
            _concat_digests_sql("level", start_sql, self.fanout, f"{{}} {op} at")
            for op in "<>"
        )
        step_sql = let(
            f"struct({before_sql} AS before, {after_sql} AS after)", at=ancestor_sql
        )
        path_sql = f"transform(slice(levels, 1, size(levels) - 1), (level, height) -> {step_sql})"
        explode_sql = f"inline(transform({members_sql}, member -> struct(member AS member, {path_sql} AS within)))"
        members = blocks.selectExpr("subroot", "above", explode_sql)
        return members.selectExpr(
            "member.*", "subroot", "concat(within, above) AS path"
        ).drop("index")


def leaf_digest(*cols: Column | str) -> Column:
    """Hash one record. Each value is prefixed with its byte length and a colon; a null is encoded as a hyphen."""
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    ]
    return F.sha2(F.concat(*encoded), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """Recompute the root from an inclusion proof, so it can be checked against a trusted root without the manifest."""
    return F.aggregate(
        path,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def build_manifest(
    docs: DataFrame,
    shape: TreeShape = TreeShape(),
    *,
    key: str = "doc_id",
    source: str = "source",
    columns: Sequence[str] = LEAF_COLUMNS,
) -> Manifest:
    """Build a manifest by hashing each row's ``columns`` in full into a leaf, ordered by ``source`` and ``key``.

    Null sources and keys sort first, and ties on the key are broken by digest. Every row becomes a leaf, including
    duplicates, and nulls hash differently from empty strings. An incomplete final sibling group is hashed like any
    other, even if it has one node, but a single-node tree uses that node as its root. Other columns are ignored.
    Empty input has no root, nodes or proofs.
    """
    # "-" sorts before "=", so null sources come first, and neither form can collide with the top tree's name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    leaves = stored(
        docs.select(
            tree.alias("tree"),
            F.col(key).alias("key"),
            leaf_digest(*columns).alias("digest"),
        )
    )
    tiers = _build_tiers(_assign_positions(leaves, "key", "digest"), shape)
    subroots = _get_block_roots(tiers[-1]).selectExpr(
        f"'{_TOP_TREE}' AS tree", "tree AS name", "key", "digest"
    )
    tiers += _build_tiers(_assign_positions(subroots, "name"), shape)
    return Manifest(
        _get_block_roots(tiers[-1]).agg(F.max("digest")).first()[0], tiers, shape.fanout
    )


def _assign_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    numbered = SplitWindow(nodes, ["tree"], order_by).apply(
        nodes, number=row_number(), following=lead_row("tree")
    )
    return numbered.selectExpr(
        "tree",
        "number - 1 AS position",
        "key",
        "digest",
        "following IS NULL AS is_last",
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Recursively build tiers above ``nodes`` until every tree fits in a single block."""
    children_sql = _concat_digests_sql("level", "first", shape.fanout)
    parents_sql = f"transform(sequence(0, size(level) - 1, {shape.fanout}), first -> sha2({children_sql}, 256))"
    add_level_sql = let(
        f"IF(block = 0 AND is_last AND size(level) = 1, levels, array_append(levels, {parents_sql}))",
        level="element_at(levels, -1)",
    )
    levels_sql = f"aggregate(sequence(1, {shape.block_levels}), array(members.digest), (levels, n) -> {add_level_sql}) AS levels"
    blocks = nodes.groupBy(
        "tree", F.expr(f"position div {shape.fanout**shape.block_levels} AS block")
    ).agg(
        F.expr("sort_array(collect_list(struct(position, key, digest))) AS members"),
        F.max("is_last").alias("is_last"),
    )
    tier = stored(
        blocks.selectExpr(*_BLOCK_KEYS, "is_last", "members.key AS keys", levels_sql)
    )
    return (
        [tier]
        if tier.filter("block > 0").isEmpty()
        else [tier, *_build_tiers(_get_block_roots(tier), shape)]
    )


def _get_block_roots(tier: DataFrame) -> DataFrame:
    """Return the root of each block as an input node for the next tier."""
    root_sql = "element_at(levels, -1)[0] AS digest"
    return tier.selectExpr(
        "tree", "block AS position", "struct(tree, block) AS key", root_sql, "is_last"
    )


def _concat_digests_sql(
    level: str, start: str, fanout: int, predicate: str = "true"
) -> str:
    """Build SQL that concatenates up to ``fanout`` digests from ``start``, at indices that satisfy ``predicate``."""
    indices = [f"{start} + {offset}" for offset in range(fanout)]
    return "concat_ws('', {})".format(
        ", ".join(
            f"IF({predicate.format(i)}, get({level}, {i}), NULL)" for i in indices
        )
    )
