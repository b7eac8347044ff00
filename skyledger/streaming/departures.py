"""Aggregate departures, cancellations and delays per airport over sliding windows of scheduled departure time.

Without a watermark Spark could never evict a window from its state store, so the table itself holds the state: each
batch is aggregated into partial sums per window, which are then appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.dates import minute_to_timestamp, to_year_month
from skyledger.plans.records import LATE_THRESHOLD_MINUTES, filter_valid_times
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import foreach_batch, with_compaction

_LENGTH, _SLIDE = "2 hours", "1 hour"

_WINDOW_KEY = ["ym", "origin", "window_start"]
_METRIC_EXPRS = {
    "n_records": "1L",
    "n_cancelled": "IF(cancelled = 1, 1L, 0L)",
    "n_delayed": f"IF(dep_delay >= {LATE_THRESHOLD_MINUTES}, 1L, 0L)",
    "dep_delay_sum": "BIGINT(dep_delay)",
    "dep_delay_count": "IF(dep_delay IS NULL, 0L, 1L)",
}


def monitor_departures(legs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate flight records, including duplicates, into ``departure_windows``."""
    return foreach_batch(
        legs,
        "departure_windows",
        warehouse,
        with_compaction(_append_window_metrics, fold_departure_windows),
    )


def departure_windows(warehouse: Warehouse) -> DataFrame:
    """Return the current metrics for each airport and window."""
    totals = _sum_window_metrics(warehouse.table("departure_windows").read())
    mean_delay = F.try_divide("dep_delay_sum", "dep_delay_count").alias("avg_dep_delay")
    return totals.select(
        "origin", "window_start", "n_records", "n_cancelled", "n_delayed", mean_delay
    )


def fold_departure_windows(warehouse: Warehouse) -> None:
    """Compact monthly partitions with multiple writes to one row per airport and window."""
    table = warehouse.table("departure_windows")
    if months := table.partitions(min_writes=2):
        table.replace_partitions(_sum_window_metrics(table.read(months)), months)


def _append_window_metrics(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    valid_legs = filter_valid_times(legs.filter("origin IS NOT NULL"), "sched_dep_time")
    metrics = _assign_windows(valid_legs).selectExpr(
        *_WINDOW_KEY, *(f"{expr} AS {name}" for name, expr in _METRIC_EXPRS.items())
    )
    warehouse.table("departure_windows").append(_sum_window_metrics(metrics), batch)


def _assign_windows(df: DataFrame) -> DataFrame:
    window_start = F.window(minute_to_timestamp(F.col("minute")), _LENGTH, _SLIDE).start
    return df.withColumn("window_start", window_start).withColumn(
        "ym", to_year_month("window_start")
    )


def _sum_window_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_EXPRS)
    )
