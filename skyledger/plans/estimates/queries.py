"""Fast profiling queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.estimates.key_ranges import find_hot_routes, compute_split_points
from skyledger.plans.estimates.sketches import (
    estimate_delay_quantiles,
    estimate_distinct_counts,
)
from skyledger.sources.datasets import read_legs


def approx_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flights, routes and aircraft per month and overall."""
    return estimate_distinct_counts(read_legs(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of departure delay for each airport."""
    return estimate_delay_quantiles(read_legs(spark, data_dir))


def approx_busy_routes(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the hot route keys, which each hold at least ``1 / one_in`` of all route records."""
    return find_hot_routes(read_legs(spark, data_dir), one_in).withColumnRenamed(
        "n_records", "approx_flights"
    )


def row_key_split_points(
    spark: SparkSession, data_dir: str, n_ranges: int = 16
) -> DataFrame:
    """Return row key split points that evenly distribute a bulk load of the route table."""
    return compute_split_points(read_legs(spark, data_dir), n_ranges)
