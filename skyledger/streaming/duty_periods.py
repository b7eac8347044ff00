"""Sessionize each aircraft's departures into duty periods separated by long inactivity gaps.

Spark's session windows either need a watermark, which would drop late records, or rewrite all sessions on every
batch. Instead, each batch appends its own departure intervals, and adjacent intervals are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.dates import minute_to_timestamp, to_year_month
from skyledger.plans.records import filter_valid_times
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import foreach_batch, with_compaction

MAX_GAP_MINUTES = 360


def track_duty_periods(legs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update ``duty_periods``. A late record may extend an existing period or merge two."""
    return foreach_batch(
        legs,
        "duty_periods",
        warehouse,
        with_compaction(_append_departures, fold_duty_periods),
    )


def duty_periods(warehouse: Warehouse) -> DataFrame:
    """Return the current duty periods for each aircraft."""
    boundary_cols = [
        minute_to_timestamp(F.col(f"{prefix}_minute")).alias(f"{prefix}_departure")
        for prefix in ("first", "last")
    ]
    periods = _merge_adjacent_intervals(warehouse.table("duty_periods").read())
    return periods.select("tail_num", *boundary_cols, "n_records", "total_air_time")


def fold_duty_periods(warehouse: Warehouse) -> None:
    """Compact the table by replacing the stored intervals with the merged duty periods."""
    table = warehouse.table("duty_periods")
    if table.partitions(min_writes=2):
        table.replace_partitions(_merge_adjacent_intervals(table.read()), None)


def _append_departures(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    departures = filter_valid_times(
        legs.filter("tail_num IS NOT NULL"), "dep_time"
    ).selectExpr(
        "tail_num",
        "minute AS first_minute",
        "minute AS last_minute",
        "1L AS n_records",
        "air_time AS total_air_time",
    )
    warehouse.table("duty_periods").append(_merge_within_slots(departures), batch)


def _merge_within_slots(intervals: DataFrame) -> DataFrame:
    """Merge intervals that start in the same ``MAX_GAP_MINUTES`` tumbling window, as they always share a period."""
    return _merged(
        intervals.withColumn("period", F.floor(F.col("first_minute") / MAX_GAP_MINUTES))
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    # Pre-aggregate to at most four rows per aircraft per day, so window partition size is bounded by the date range.
    periods = _merge_within_slots(intervals)
    aircraft_window = Window.partitionBy("tail_num").orderBy("first_minute")
    previous_end = F.max("last_minute").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_periods = periods.withColumn(
        "rested", F.col("first_minute") - previous_end > MAX_GAP_MINUTES
    )
    return _merged(
        flagged_periods.withColumn("period", F.count_if("rested").over(aircraft_window))
    )


def _merged(intervals: DataFrame) -> DataFrame:
    periods = intervals.groupBy("tail_num", "period").agg(
        F.min("first_minute").alias("first_minute"),
        F.max("last_minute").alias("last_minute"),
        F.sum("n_records").alias("n_records"),
        F.sum("total_air_time").alias("total_air_time"),
    )
    return periods.drop("period").withColumn(
        "ym", to_year_month(minute_to_timestamp(F.col("last_minute")))
    )
