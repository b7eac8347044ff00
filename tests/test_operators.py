"""Tests for last-write-wins deduplication, exact quantiles, snapshots and concurrent actions."""

import math
import statistics
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.quantiles import (
    nearest_rank_percentile,
    value_counts,
    with_median,
    with_cumulative_counts,
)
from skyledger.operators.snapshots import snapshot, spill
from skyledger.operators.versions import get_latest_records
from skyledger.scratch import CHECKPOINT_DIR_CONF, get_shared_dir
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("data_type, old, new", [("int", 9, 1), ("string", "z", "a")])
def test_deduplication_keeps_entire_latest_record_including_nulls(
    spark, data_type, old, new
):
    rows = [("k", 2, None, new), ("k", 1, old, old), (None, 3, old, None)]
    writes_df = make_df(
        spark, f"key string, seq int, a {data_type}, b {data_type}", rows
    )
    latest_df = get_latest_records(writes_df, ["key"], ["seq"], n_writes=F.count("*"))
    assert collect_sorted_rows(latest_df) == [
        (None, 3, old, None, 1),
        ("k", 2, None, new, 2),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(2**31), 2**31 - 1), min_size=1),
        min_size=10,
    )
)
def test_quantiles_from_value_counts_are_exact(spark, groups):
    df = make_df(
        spark,
        "key int, value int",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    counts = value_counts(df, ["key"], "value")
    medians = with_median(counts, ["key"], "value", "median")
    percentiles = (
        with_cumulative_counts(counts, ["key"], "value")
        .groupBy("key")
        .agg(nearest_rank_percentile("value", 90))
    )
    assert dict(collect_sorted_rows(medians, "key", "median")) == dict(
        enumerate(map(statistics.median, groups))
    )
    assert collect_sorted_rows(percentiles) == [
        (key, sorted(v)[math.ceil(9 * len(v) / 10) - 1]) for key, v in enumerate(groups)
    ]


@pytest.mark.parametrize("store", [snapshot, spill])
def test_materialization_collects_metrics_and_writes_to_checkpoint_dir(spark, store):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    files_before = set(checkpoint_dir.rglob("part-*"))
    df = spark.range(10).selectExpr(
        "id", "struct(repeat('x', 1000)) AS nested", "array(repeat('y', 500)) AS list"
    )
    materialized = store(df, total=F.sum("id"))
    assert (materialized.n_rows, materialized.metrics) == (10, {"total": 45})
    assert 15_000 < materialized.n_bytes < 20_000
    assert collect_sorted_rows(materialized.rows) == collect_sorted_rows(df)
    assert set(checkpoint_dir.rglob("part-*")) - files_before


def test_size_estimates_do_not_grow_across_iterative_joins(spark):
    df = snapshot(spark.range(3)).rows
    estimates = set()
    for _ in range(30):
        df = snapshot(df.join(df, "id")).rows
        estimates.add(df._jdf.queryExecution().optimizedPlan().stats().simpleString())
        assert len(estimates) == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
