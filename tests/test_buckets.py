"""Tests for data skipping in keyed tables: buckets, Bloom filters and footers. One file is intentionally corrupted."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger.plans.loading.airports import write_airports
from skyledger.plans.lookups.preview import count_table
from skyledger.session import clone_session
from skyledger.sources.buckets import BucketedTable
from tests.support import make_df, get_query_plan, collect_sorted_rows


def count_scanned_rows(df):
    """Run a lookup and return the number of rows in the row groups it scanned."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("for_joins", [False, True])
def test_lookup_reads_the_correct_bucket_regardless_of_configured_bucket_count(
    spark, tmp_path, for_joins
):
    df = make_df(spark, "key string, seq int", [(f"k{i}", i) for i in range(40)])
    BucketedTable(
        spark, str(tmp_path), bucket_by=["key"], buckets=5, for_joins=for_joins
    ).replace(df)
    actual = BucketedTable(spark, str(tmp_path), bucket_by=["key"], buckets=64).get(
        key="k7"
    )
    assert collect_sorted_rows(actual) == [("k7", 7)] and len(actual.inputFiles()) == 1


@pytest.mark.parametrize("for_joins", [False, True])
def test_lookup_skips_non_matching_row_groups_despite_overlapping_ranges(
    spark, tmp_path, for_joins
):
    session = clone_session(spark, {"parquet.block.row.count.limit": "100"})
    table = BucketedTable(
        session, str(tmp_path), bucket_by=["origin", "dest"], for_joins=for_joins
    )
    # Each batch contains every origin and destination, so neither statistics nor dictionaries can prune it.
    pairs = session.range(1600).selectExpr(
        "STRING(id div 40) AS origin", "STRING(id % 40) AS dest"
    )
    for batch_id in range(3):
        table.append(pairs.filter(f"(INT(origin) + INT(dest)) % 4 = {batch_id}"))
    assert (
        count_scanned_rows(table.read().filter("origin = '20' AND dest = '21'")) == 300
    )
    assert count_scanned_rows(table.get(origin="20", dest="21")) == 100
    assert count_scanned_rows(table.get(origin="20", dest="23")) == 0
    assert collect_sorted_rows(table.get(origin="20", dest="21")) == [("20", "21")]


def test_bucket_count_scales_with_data_size_and_changes_only_on_rewrite(
    spark, warehouse
):
    df = make_df(
        spark,
        "origin string, dest string, carrier_rank int",
        [(str(n), "B", 1) for n in range(50)],
    )
    warehouse.table("routes", 5_500_000).replace(df)
    warehouse.table("routes", 10**12).append(df)
    assert warehouse.table("routes").partitions() == list(range(6))
    warehouse.table("routes", 100).replace_partitions(df, None)
    assert warehouse.table("routes", 10**12).buckets() == 1


def test_airport_count_reads_no_data_pages(spark, warehouse):
    airports = write_airports(
        make_df(spark, "airport_records", [(n, f"A{n % 70}") for n in range(99)]),
        warehouse,
    )
    for path in (Path(urlparse(url).path) for url in airports.read().inputFiles()):
        content = path.read_bytes()
        n_page_bytes = len(content) - int.from_bytes(content[-8:-4], "little") - 12
        path.write_bytes(
            content[:4] + bytes(n_page_bytes) + content[4 + n_page_bytes :]
        )
    counts = count_table(warehouse, "airports")
    assert collect_sorted_rows(counts) == [
        (70, 70)
    ] and "PushedAggregation: [COUNT(*)]" in get_query_plan(counts)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
