"""Learn a tree of path templates for each host.

1. Count all pages by host, depth and segment, and replace low-support segments with wildcards.
2. Aggregate label counts by host and generalized path.
3. Merge sibling branches whose label distributions do not differ significantly at any node.
4. Compute each template's purity: its fraction of good labels, smoothed towards that of the rest of its parent.

All trees are stored in a single edge table and traversed with many-to-one joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.urls.branches import PathTrieNode
from skyledger.llm.urls.parts import extract_host_and_path, segment_shapes, wildcard
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot, spill

_SEGMENT_KEYS = ["host", "depth", "shape"]
_EDGE_KEYS = [*_SEGMENT_KEYS, "parent"]
_EDGE_TYPES = {
    **dict.fromkeys(["host", "parent", "shape", "template"], "string"),
    **dict.fromkeys(["depth", "n_labelled", "n_good"], "long"),
    "purity": "double",
}


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for fitting and applying a template tree.

    Attributes:
        min_support: Minimum number of pages a segment must appear in to avoid being replaced by a wildcard.
        significance: Significance level for testing whether branches differ.
        smoothing: Weight of a template's inherited prior, as a pseudocount of labels.
        prior_purity: Prior purity at the root of each host.
        min_purity: Purity threshold below which a template is rejected.
        max_depth: Maximum number of directory levels that templates distinguish.
        max_labels_per_host: Hosts with more labels are fitted on the paths from a sample of roughly this many labels.
    """

    min_support: int = 5
    significance: float = 0.001
    smoothing: float = 4.0
    prior_purity: float = 0.9
    min_purity: float = 0.5
    max_depth: int = 8
    max_labels_per_host: int = 50_000

    def smoothed(self, n_good: int, n_labelled: int, prior: float) -> float:
        """Return the fraction of good labels, smoothed towards ``prior``."""
        return (
            (n_good + self.smoothing * prior) / (n_labelled + self.smoothing)
            if n_labelled
            else prior
        )


@dataclass(frozen=True)
class TemplateTree:
    """Edge table that maps a ``host``, ``parent`` template and segment ``shape`` to a child ``template``."""

    edges: Snapshot
    settings: TemplateSettings

    def templates(self) -> DataFrame:
        """Return each template with its label counts and purity.

        In template names, ``{de|+2}`` means ``de`` merged with two other segments, and ``$`` means an empty file name.
        """
        return self.edges.rows.select(
            "host", "template", "n_labelled", "n_good", "purity"
        ).distinct()

    def walk(self, urls: DataFrame) -> DataFrame:
        """Add the deepest matching ``template`` and its ``purity`` to rows with ``host`` and ``path`` columns.

        Unknown segments fall back to the wildcard edge, if any. Unknown hosts get a null template and the prior purity.
        Rows are shuffled only if the edge table is too large to broadcast.
        """
        edges = self.edges.part(
            self.edges.rows.select(
                *_EDGE_KEYS, F.struct("template", "purity").alias("child")
            )
        )
        shapes = F.array_prepend(segment_shapes("path", self.settings.max_depth), "/")
        start_node = F.struct(
            F.lit("").alias("template"),
            F.lit(float(self.settings.prior_purity)).alias("purity"),
        )
        df = urls.withColumns({"shapes": shapes, "node": start_node})
        for depth in range(self.edges.metrics["height"] or 0):
            shape = F.get("shapes", depth)
            df = df.withColumns(
                {
                    "depth": F.lit(depth).cast("long"),
                    "shape": shape,
                    "parent": df.node.template,
                }
            )
            df = df if edges.fits_broadcast else spill(df).rows
            with_exact = lookup_join(df, edges.renamed(child="exact"), _EDGE_KEYS)
            wildcard_cols = {"shape": wildcard("shape")}
            with_fallback = lookup_join(
                with_exact.withColumns(wildcard_cols),
                edges,
                _EDGE_KEYS,
                like=df.withColumns(wildcard_cols),
            )
            next_node = F.coalesce(
                "exact", F.when(shape.isNotNull(), F.col("child")), "node"
            )
            df = with_fallback.select(*urls.columns, "shapes", next_node.alias("node"))
        return df.select(
            *urls.columns,
            F.nullif("node.template", F.lit("")).alias("template"),
            "node.purity",
        )


def fit_template_tree(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    *,
    url: str = "url",
    good: str = "good",
) -> TemplateTree:
    """Fit a template tree on all rows, including duplicates. ``good`` is a boolean label, null for unlabelled pages.

    Null and malformed URLs are grouped under the empty host. Other columns are ignored. Hosts without labels are
    omitted from the tree, and empty input produces an empty tree.
    """
    labels = pages.select(
        *extract_host_and_path(url), F.col(good).cast("boolean").alias("good")
    )
    by_shapes = labels.groupBy(
        "host", segment_shapes("path", settings.max_depth).alias("shapes")
    )
    count_exprs = [
        "count(*) AS n_pages",
        "count(good) AS n_labelled",
        "count_if(good) AS n_good",
    ]
    paths = snapshot(
        _generalize_paths(
            snapshot(by_shapes.agg(*map(F.expr, count_exprs))).rows,
            settings.min_support,
        )
    )

    sampling_rates = paths.rows.groupBy("host").agg(
        (settings.max_labels_per_host / F.sum("n_labelled")).alias("share")
    )
    sample_predicate = "share IS NULL OR shiftrightunsigned(xxhash64(host, shapes), 11) / pow(2, 53) < share * n_labelled"
    sampled_paths = lookup_join(
        paths.rows, sampling_rates.filter("share < 1"), ["host"], like=paths
    ).filter(sample_predicate)
    paths_by_host = sampled_paths.groupBy("host").agg(
        F.expr("collect_list(struct(shapes, n_labelled, n_good)) AS paths")
    )
    edges = paths_by_host.mapInArrow(
        partial(_build_host_trees, settings),
        ", ".join(map(" ".join, _EDGE_TYPES.items())),
    )
    return TemplateTree(spill(edges, height=F.max("depth") + 1), settings)


def _generalize_paths(paths: DataFrame, min_support: int) -> DataFrame:
    """Replace low-support segments with wildcards, then aggregate label counts by ``host`` and ``shapes``."""
    segments = paths.selectExpr("*", "posexplode(shapes) AS (depth, shape)")
    frequent_segments = (
        segments.groupBy(*_SEGMENT_KEYS)
        .agg(F.sum("n_pages").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    with_support = lookup_join(
        segments.filter("n_labelled > 0"), frequent_segments, _SEGMENT_KEYS
    )
    generalized_segment = F.struct(
        "depth",
        F.when(F.isnull("support"), wildcard("shape"))
        .otherwise(F.col("shape"))
        .alias("shape"),
    )
    generalized_paths = with_support.groupBy(*paths.columns).agg(
        F.sort_array(F.collect_list(generalized_segment))["shape"].alias("general")
    )
    by_path = generalized_paths.groupBy("host", F.col("general").alias("shapes"))
    return by_path.agg(
        F.sum("n_labelled").alias("n_labelled"), F.sum("n_good").alias("n_good")
    )


def _build_host_trees(
    settings: TemplateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for host, paths in zip(batch["host"].to_pylist(), batch["paths"]):
            root = PathTrieNode.pooled(
                PathTrieNode.of_path(**path) for path in paths.as_py()
            )
            virtual_root = PathTrieNode(root.n_labelled, root.n_good, {"/": root})
            edges = [
                (host, *edge)
                for edge in _iter_edges(
                    virtual_root, "", 0, settings.prior_purity, settings
                )
            ]
            yield pa.record_batch(dict(zip(_EDGE_TYPES, zip(*edges))))


def _iter_edges(
    parent: PathTrieNode,
    template: str,
    depth: int,
    prior: float,
    settings: TemplateSettings,
) -> Iterator[tuple]:
    """Recursively yield the edges below a template. A child's prior excludes its own labels to avoid double counting."""
    for shapes in parent.similar_children(settings.significance):
        child, child_template = PathTrieNode.pooled(
            parent.children[shape] for shape in shapes
        ), template + _format_group_name(shapes)
        child_prior = settings.smoothed(
            parent.n_good - child.n_good, parent.n_labelled - child.n_labelled, prior
        )
        purity = settings.smoothed(child.n_good, child.n_labelled, child_prior)
        yield from (
            (
                template,
                shape,
                child_template,
                depth,
                child.n_labelled,
                child.n_good,
                purity,
            )
            for shape in shapes
        )
        yield from _iter_edges(child, child_template, depth + 1, child_prior, settings)


def _format_group_name(shapes: list[str]) -> str:
    first, slash, _ = (shapes[0] or "$").partition("/")
    return (first if len(shapes) == 1 else f"{{{first}|+{len(shapes) - 1}}}") + slash
