"""Reconcile an existing warehouse with the source files row by row, to catch mismatches that counts would miss.

Both sides are first reduced to a row count and a checksum per partition (a day or a hash bucket). Both are
order-independent, so the rows themselves are not shuffled. Only mismatched partitions are then joined.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.snapshots import spill
from skyledger.plans.loading.airports import (
    validate_airport_lines,
    build_airports_table,
)
from skyledger.plans.loading.current import read_main_tables
from skyledger.plans.loading.flights import (
    get_accepted_lines,
    check_lines,
    build_flights_table,
)
from skyledger.plans.routes.summary import summarize_routes
from skyledger.schemas import (
    AIRPORT_COLUMNS,
    FLIGHT_DETAILS,
    FLIGHT_KEY,
    ROUTE_KEY,
    ROUTE_CARRIER_KEY,
)
from skyledger.sources.flight_csv import filter_well_formed_records
from skyledger.sources.warehouse import Warehouse

_RELATIVE_TOLERANCE = 1e-9
_NUM_HASH_BUCKETS = 1024
_MISMATCH_STATUSES = ("missing", "extra", "different")


class TableComparison(NamedTuple):
    """The row counts of two tables, their mismatched partitions, and the differing rows in those partitions."""

    n_expected: int
    n_stored: int
    parts: list
    differences: DataFrame


def verify_tables(
    airport_lines: DataFrame,
    fixes: DataFrame,
    flight_lines: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write and return the ``verification`` report, and write the mismatched rows to ``differences``.

    For airports, flights and routes, the report counts the rows expected from a fresh load, the stored rows, and the
    missing, extra and different rows. A table that was never loaded is treated as empty. No other table is modified.
    """
    stored = read_main_tables(warehouse)
    checked_lines = spill(check_lines(flight_lines)).rows

    def compare(
        name: str, expected: DataFrame, keys: list[str], partition_expr: Column
    ) -> TableComparison:
        return compare_tables(
            expected, stored.get(name, expected.limit(0)), keys, partition_expr
        )

    airports = build_airports_table(
        validate_airport_lines(airport_lines, fixes)
    ).select(*AIRPORT_COLUMNS)
    flights = build_flights_table(get_accepted_lines(checked_lines)).select(
        *FLIGHT_KEY, *FLIGHT_DETAILS
    )
    tables = {
        "airports": (airports, ["iata"], hash_bucket("iata")),
        "flights": (flights, FLIGHT_KEY, F.col("day_key")),
        "routes": (
            summarize_routes(filter_well_formed_records(checked_lines)),
            ROUTE_CARRIER_KEY,
            hash_bucket(*ROUTE_KEY),
        ),
    }
    comparisons = run_concurrently(
        warehouse.spark,
        *(partial(compare, name, *spec) for name, spec in tables.items()),
    )
    return _write_report(dict(zip(tables, comparisons)), warehouse)


def hash_bucket(*keys: str) -> Column:
    """Hash ``keys`` into one of ``_NUM_HASH_BUCKETS`` buckets, for tables with no natural partition column."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))


def compare_tables(
    expected: DataFrame, stored: DataFrame, keys: Sequence[str], partition_expr: Column
) -> TableComparison:
    """Compare two tables on the columns of ``expected``. ``keys`` must form a unique, non-null key.

    ``partition_expr`` must be derived from the key and have bounded cardinality. Each difference has a ``status`` and,
    as JSON, its ``key`` and the ``expected`` and ``stored`` values. Doubles that differ only by rounding cause a
    checksum mismatch for their partition, but are not reported as differences.
    """
    # xxhash64 skips nulls, so hash the null flags too to detect a value that has shifted to the next column.
    digest = F.xxhash64(*expected.columns, *map(F.isnull, expected.columns)).alias(
        "digest"
    )
    digest_dfs = [
        df.select(
            partition_expr.alias("part"), digest, F.lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((expected, False), (stored, True))
    ]
    agg_exprs = [
        "count_if(NOT is_stored) AS n_expected",
        "count_if(is_stored) AS n_stored",
        "bit_xor(digest) AS rest",
    ]
    partition_stats = (
        digest_dfs[0].union(digest_dfs[1]).groupBy("part").agg(*map(F.expr, agg_exprs))
    )
    n_expected, n_stored, mismatched_partitions = partition_stats.selectExpr(
        "zeroifnull(sum(n_expected))",
        "zeroifnull(sum(n_stored))",
        "sort_array(collect_list(IF(n_expected = n_stored AND rest = 0, NULL, part)))",
    ).first()
    filtered_dfs = (
        df.filter(partition_expr.isin(mismatched_partitions))
        for df in (expected, stored)
    )
    return TableComparison(
        n_expected, n_stored, mismatched_partitions, _diff_rows(*filtered_dfs, keys)
    )


def _diff_rows(
    expected: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def column_matches(name: str, data_type: str) -> Column:
        expected_col = F.col(f"expected.{name}")
        stored_col = F.col(f"stored.{name}")
        if data_type != "double":
            return expected_col.eqNullSafe(stored_col)
        return F.coalesce(
            F.abs(expected_col - stored_col)
            <= _RELATIVE_TOLERANCE * F.abs(expected_col),
            expected_col.eqNullSafe(stored_col),
        )

    values = expected.drop(*keys)
    record = F.struct(*values.columns)
    joined = expected.select(*keys, record.alias("expected"))
    joined = joined.join(
        stored.select(*keys, record.alias("stored")), list(keys), "full"
    )
    all_match = reduce(
        operator.and_, (column_matches(*column) for column in values.dtypes)
    )
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("expected"), "extra")
        .when(~all_match, "different")
    )
    structs = {
        "key": F.struct(*keys),
        "expected": F.col("expected"),
        "stored": F.col("stored"),
    }
    json_cols = [
        F.to_json(value, {"ignoreNullFields": "false"}).alias(name)
        for name, value in structs.items()
    ]
    return joined.filter(status.isNotNull()).select(status.alias("status"), *json_cols)


def _write_report(
    comparisons: dict[str, TableComparison], warehouse: Warehouse
) -> DataFrame:
    differences = warehouse.table("differences")
    report = warehouse.table("verification")
    diff_dfs = [
        result.differences.select(F.lit(name).alias("table_name"), "*")
        for name, result in comparisons.items()
    ]
    differences.replace(reduce(DataFrame.union, diff_dfs))

    sizes_sql = ", ".join(
        f"('{name}', {result.n_expected}L, {result.n_stored}L)"
        for name, result in comparisons.items()
    )
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _MISMATCH_STATUSES
    ]
    summary = warehouse.spark.sql(
        f"VALUES {sizes_sql} AS sizes (table_name, n_expected, n_stored)"
    ).join(
        differences.read().groupBy("table_name").agg(*status_counts),
        "table_name",
        "left",
    )
    report.replace(
        summary.fillna(0).withColumn(
            "matches", F.expr("n_missing + n_extra + n_different = 0")
        )
    )
    return report.read()
