"""Bottom-k selection of a column's distinct values, without shuffling all distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_smallest_distinct(df: DataFrame, column: str, limit: int) -> list:
    """Return the ``limit`` smallest distinct non-null values in ascending order.

    Each pass collects the smallest remaining value from each of ``limit`` hash buckets. Several result values can share
    a bucket, so passes repeat until none can be left. Once ``limit`` values are found, the largest is pushed down to
    the scan as an upper bound. The bucket with the most result values sets the number of passes, usually three or four.
    """
    if limit < 0:
        raise ValueError(f"The limit cannot be negative: {limit}")
    smallest, remaining_df = [], df
    while limit:
        minima = [
            row[0] for row in min_per_hash_bucket(remaining_df, column, limit).collect()
        ]
        smallest = sorted(smallest + minima)[:limit]
        is_full = len(smallest) == limit
        if not minima or (is_full and min(minima) >= smallest[-1]):
            break
        remaining_df = df.filter(~F.col(column).isin(smallest))
        if is_full:
            remaining_df = remaining_df.filter(F.col(column) < smallest[-1])
    return smallest


def min_per_hash_bucket(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Return the minimum value in each hash bucket. Each task shuffles at most one value per bucket."""
    buckets = df.filter(F.col(column).isNotNull()).groupBy(
        F.pmod(F.xxhash64(column), F.lit(n_buckets))
    )
    return buckets.agg(F.min(column).alias(column)).select(column)
