import re

import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import (
    lookup_join,
    repeated_lookups,
    anti_join_aggregated,
)
from skyledger.operators.snapshots import snapshot
from tests.support import make_df, get_query_plan, collect_sorted_rows

LOOKUP = [
    (0, "hot"),
    (0, "hot too"),
    (1, None),
    (7, "cold"),
    (None, "no key"),
    (99, "unused"),
]


def make_join_tables(spark):
    facts = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN INT(id % 50) END AS key"
    )
    return facts, make_df(spark, "key int, name string", LOOKUP)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_lookup_join_matches_plain_join(request, session, how):
    facts, lookup = make_join_tables(request.getfixturevalue(session))
    assert collect_sorted_rows(
        lookup_join(facts, lookup, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_small_lookup_is_broadcast(spark):
    plan = get_query_plan(lookup_join(*make_join_tables(spark), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_joined_on_salted_keys(large_cluster):
    plan = get_query_plan(lookup_join(*make_join_tables(large_cluster), ["key"]))
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_salting_reduces_partition_skew(large_cluster):
    facts, lookup = make_join_tables(large_cluster)
    partition_sizes = (
        lookup_join(facts, lookup, ["key"], "left_semi")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        max(size for _, size in collect_sorted_rows(partition_sizes))
        < facts.filter("key = 0").count() / 2
    )


def test_repeated_lookups_shuffle_only_the_lookup_and_unpersist_on_exit(large_cluster):
    facts, lookup = make_join_tables(large_cluster)
    with repeated_lookups(snapshot(facts), ["key"]) as join:
        joined = join(snapshot(lookup))
        plan_above_cache = re.search(
            r"SortMergeJoin(.*?)InMemoryTableScan", get_query_plan(joined), re.DOTALL
        ).group(1)
        assert "Exchange" not in plan_above_cache and "Sort" not in plan_above_cache
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            facts.join(lookup, "key")
        )
    assert "InMemory" not in get_query_plan(joined.select("id"))


def test_join_types_that_would_duplicate_lookup_rows_are_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*make_join_tables(spark), ["key"], "full")


def test_anti_join_aggregated_matches_left_anti_join(spark):
    facts, lookup = make_join_tables(spark)
    totals = facts.groupBy("key").agg(F.count("*"))
    assert collect_sorted_rows(
        anti_join_aggregated(totals, lookup, ["key"])
    ) == collect_sorted_rows(totals.join(lookup, "key", "left_anti"))
