"""Warehouse tables under one root folder, each with a layout suited to its query pattern."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.schemas import INTRADAY_FLIGHT_KEY, PUT_ORDER, ROUTE_KEY
from skyledger.scratch import new_scratch_path
from skyledger.session import clone_session
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.tables import Table

_MIN_ROWS_PER_BUCKET = 20_000
_MAX_ROWS_PER_BUCKET = 1_000_000
_MAX_BUCKETS = 4096

_RANKED_ROUTES_LAYOUT = {"bucket_by": ROUTE_KEY, "then_by": ["carrier_rank"]}
_BUCKETED_LAYOUTS = {
    "airports": {"bucket_by": ["iata"], "for_joins": True},
    "airport_writes": {"bucket_by": ["iata"], "then_by": ["qualifier", *PUT_ORDER]},
    "airport_cells": {"bucket_by": ["iata"], "then_by": ["qualifier"]},
    "routes": _RANKED_ROUTES_LAYOUT,
    "named_routes": _RANKED_ROUTES_LAYOUT,
    "route_report": _RANKED_ROUTES_LAYOUT,
    "route_totals": {"bucket_by": ROUTE_KEY, "then_by": ["carrier"]},
}

_DATE_LAYOUT = {"partition_by": "ym", "sort_by": ["day_key"]}
# Tables not listed here, such as the quarantine tables, are unpartitioned.
_LAYOUTS = {
    "airport_cells_keys": {"sort_by": ["put_seq"]},
    "route_answers_keys": {"sort_by": ["request_id"]},
    "flights": _DATE_LAYOUT | {"spread_by": INTRADAY_FLIGHT_KEY},
    "staged_flight_lines": {"partition_by": "step"},
    "departure_windows": {"partition_by": "ym", "sort_by": ["origin", "window_start"]},
    "duty_periods": {"partition_by": "ym", "sort_by": ["tail_num", "first_minute"]},
    "stopover_legs": _DATE_LAYOUT | {"spread_by": ["seq"]},
}

# Parquet aggregate pushdown requires Spark's DataSource V2 reader.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Warehouse:
    """A collection of tables under one root folder.

    Unless ``buckets`` is set, a bucketed table gets one bucket per million rows, or smaller buckets to use all cores.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._buckets = buckets

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, estimated_rows: int = 0) -> Table:
        """Return the named table, which need not exist yet. ``estimated_rows`` sizes the buckets for a full write."""
        if name not in _BUCKETED_LAYOUTS:
            return Table(self.spark, f"{self.root}/{name}", **_LAYOUTS.get(name, {}))
        parallelism = min(
            estimated_rows // _MIN_ROWS_PER_BUCKET,
            self.spark.sparkContext.defaultParallelism,
        )
        buckets = self._buckets or min(
            max(estimated_rows // _MAX_ROWS_PER_BUCKET + 1, parallelism), _MAX_BUCKETS
        )
        return BucketedTable(
            self.spark,
            f"{self.root}/{name}",
            buckets=buckets,
            **_BUCKETED_LAYOUTS[name],
        )

    def by_footers(self) -> Warehouse:
        """Return this warehouse with aggregate pushdown, so row counts and numeric min/max use only Parquet footers."""
        return Warehouse(
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.root,
            self._buckets,
        )
