"""Network analysis queries over a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.network import paths
from skyledger.plans.network.components import find_carrier_components
from skyledger.plans.network.importance import pagerank
from skyledger.plans.network.markets import find_markets
from skyledger.sources.datasets import read_legs


def fewest_hops(spark: SparkSession, data_dir: str, start: str = "QVX") -> DataFrame:
    """Return the minimum number of flights from ``start`` to each reachable airport."""
    return paths.find_min_hops(read_legs(spark, data_dir), start)


def fastest_air_time(
    spark: SparkSession, data_dir: str, start: str = "QVX"
) -> DataFrame:
    """Return the minimum total air time from ``start`` to each reachable airport."""
    return paths.find_min_air_times(read_legs(spark, data_dir), start)


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    start: str = "QVX",
    ready_at: datetime = datetime(2007, 1, 2),
) -> DataFrame:
    """Return the earliest arrival at each airport reachable from ``start``, using actual flight times."""
    return paths.find_earliest_arrivals(read_legs(spark, data_dir), start, ready_at)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank score in the route network."""
    return pagerank(read_legs(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each carrier's route network."""
    return find_carrier_components(read_legs(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regional markets: communities of airports with mostly internal traffic."""
    return find_markets(read_legs(spark, data_dir))
