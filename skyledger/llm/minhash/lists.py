"""Inverted index over the rarest values of each set, based on the prefix filter of Xiao et al. (2008).

Under any fixed ordering, two sets that share k values must have one in common in their prefixes, which omit the last
k - 1 values. Ordering by frequency puts common phrases and boilerplate last, so their long posting lists are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import stored
from skyledger.llm.support.tiles import NO_HOTSPOT

_LARGER_SET_ONLY = 1


def with_prefix_filter_values(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return nodes that share at least ``threshold_pct`` percent of their ``values``, with their prefix in ``rarest``.

    Values found in only one set are not indexed. ``typicality`` is highest for large sets of only common values.
    """
    postings = sets_df.selectExpr("node", "explode(values) AS value")
    frequencies = stored(postings.groupBy("value").count().filter("count > 1"))
    shared_values = postings.join(frequencies, "value").groupBy("node")
    shared_values = shared_values.agg(
        F.expr("sort_array(collect_list(struct(count, value))).value AS shared"),
        F.expr("sum(ln(count)) AS weight"),
    )
    with_sizes = shared_values.join(
        sets_df.withColumn("n_values", F.size("values")).drop("values"), "node"
    )
    prefix_length = F.expr(
        f"INT(size(shared) - ceil(n_values * {threshold_pct}L / 100) + 1)"
    )
    derived_columns = {
        "rarest": F.slice("shared", 1, prefix_length),
        "n_shared": F.size("shared"),
        "typicality": F.expr("weight * weight / n_values"),
    }
    return stored(
        with_sizes.filter(prefix_length > 0)
        .withColumns(derived_columns)
        .drop("shared", "weight")
    )


def build_posting_lists(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Group full sets so that all pairs reaching ``threshold_pct`` Jaccard similarity share a group, and few others do.

    A value's position bounds the overlap with any set whose first match is that value. A node is dropped if the bound
    is too low even for the smallest set in the posting list. If it is too low for a set of the node's own size, the
    node is assigned to a hotspot (``crowd``) whose members are not compared with each other. Pages generated from one
    template therefore add no comparisons, however many there are.
    """

    def positional_filter_sql(other_size: str) -> str:
        return f"{100 + threshold_pct}L * (n_shared - place) >= {threshold_pct}L * (n_values + {other_size})"

    postings = with_prefix_filter_values(sets_df, threshold_pct).selectExpr(
        "* EXCEPT (rarest)", "posexplode(rarest) AS (place, group)"
    )
    min_set_sizes = stored(
        postings.groupBy("group").agg(F.min("n_values").alias("smallest"))
    )
    hotspot_sql = f"IF({positional_filter_sql('n_values')}, {NO_HOTSPOT}, {_LARGER_SET_ONLY}) AS crowd"
    filtered_postings = postings.join(min_set_sizes, "group").filter(
        positional_filter_sql("smallest")
    )
    return filtered_postings.selectExpr(
        "group", "node", "n_values", "typicality", hotspot_sql
    )
