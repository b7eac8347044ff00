"""Mergeable partial aggregates, so that no single task has to process an entire group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def partial_mean_aggs(*measures: str) -> list[Column]:
    """Return ``<measure>_sum`` and ``<measure>_count`` aggregates, which can be rolled up into exact means."""
    return [
        F.expr(f"{agg}({measure}) AS {measure}_{agg}")
        for measure in measures
        for agg in ("sum", "count")
    ]


def merge_partial_mean_aggs(*measures: str) -> list[Column]:
    """Return aggregates that sum the ``partial_mean_aggs`` columns, preserving their names."""
    return [
        F.expr(f"sum({measure}_{agg}) AS {measure}_{agg}")
        for measure in measures
        for agg in ("sum", "count")
    ]


def mean_from_partials(measure: str, window: WindowSpec | None = None) -> Column:
    """Compute the mean of a group or window from its ``partial_mean_aggs`` columns; null if there are no values."""
    total = F.sum(f"{measure}_sum")
    count = F.sum(f"{measure}_count")
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return F.try_divide(total, count)


def top_value(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count (the smallest on a tie). Expects one input row per value."""
    return F.expr(
        f"min(IF({value_col} IS NULL, NULL, struct(-{count_col} AS rank, {value_col} AS value))).value"
    )


def top_count(value_col: str, count_col: str) -> Column:
    """Return the count for the value selected by ``top_value``."""
    return F.expr(f"max(IF({value_col} IS NULL, NULL, {count_col}))")
