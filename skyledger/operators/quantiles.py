"""Exact quantiles of integer measures, computed from value counts.

Each group is first aggregated to one row per distinct value, so its size depends on the range of the measure and not
on the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each ``value_col`` value per group, as column ``n``."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_up_to``, the group's record count at or below each value, and ``n_total``, its total record count."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "n_up_to": F.sum("n").over(running_window),
            "n_total": F.sum("n").over(group_window),
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the smallest value whose cumulative share reaches ``percent``."""
    return F.expr(f"min(IF(n_up_to * 100 >= n_total * {percent}, {value_col}, NULL))")


def with_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median to each value count, averaging the two middle values if the record count is even."""
    group_window = Window.partitionBy(*keys)
    lower, upper = (
        F.expr(f"min(IF(n_up_to * 2 {op} n_total, {value_col}, NULL))").over(
            group_window
        )
        for op in (">=", ">")
    )
    return (
        with_cumulative_counts(counts_df, keys, value_col)
        .withColumn(output_col, lower / 2 + upper / 2)
        .drop("n_up_to", "n_total")
    )
