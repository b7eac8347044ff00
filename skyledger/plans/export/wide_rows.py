"""Nest each day's flights into wide rows for serving from a key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.records import get_latest_flight_cells, get_records_with_flight_id
from skyledger.schemas import CELL_FIELDS


def to_daily_wide_rows(legs: DataFrame) -> DataFrame:
    """Return one row per day with one entry per flight ID, sorted in byte order.

    A Spark row is limited to 2 GB, or roughly ten million flights. ``to_daily_pages`` avoids this limit.
    """
    return (
        get_latest_flight_cells(legs)
        .groupBy("day_key")
        .agg(*_flight_entry_aggregates())
    )


def to_daily_pages(legs: DataFrame, page_size: int) -> DataFrame:
    """Like ``to_daily_wide_rows``, but split each day into consecutive pages of ``page_size`` entries, numbered from 1."""
    if page_size < 1:
        raise ValueError(f"A page needs at least one entry, not {page_size}")
    day_window = SplitWindow(
        get_records_with_flight_id(legs), ["day_key"], ["flight_id"]
    )
    numbered = day_window.apply(get_latest_flight_cells(legs), place=row_number())
    return numbered.groupBy(
        "day_key", F.expr(f"(place - 1) DIV {page_size} + 1 AS page_no")
    ).agg(*_flight_entry_aggregates())


def _flight_entry_aggregates() -> list[Column]:
    entries = F.sort_array(F.collect_list(F.struct("flight_id", *CELL_FIELDS)))
    return [F.count("*").alias("n_flights"), entries.alias("flights")]
