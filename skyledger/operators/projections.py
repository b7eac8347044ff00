"""Helpers for projecting and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` while blocking predicate pushdown through the projection.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parser would run again for
    each column the filter tests. Filters are not pushed below a generator, so the projection is wrapped in one.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark``, so that downstream operations use that session's configuration."""
    return (
        df if df.sparkSession is spark else create_empty_df(spark, df.schema).union(df)
    )


def create_literal_df(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from a few strings. Unlike ``createDataFrame``, it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(name)
    )
