"""Exact column statistics for profiling incoming data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_count, top_value
from skyledger.operators.projections import create_literal_df
from skyledger.operators.quantiles import value_counts


def profile_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, distinct count, min, max and most frequent value.

    Values are compared in their native type before being cast to string. Each column is read once.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in records.select(*columns).dtypes:
        columns_by_type[data_type].append(name)
    return reduce(
        DataFrame.unionByName,
        (
            _profile_same_type_columns(records, names)
            for names in columns_by_type.values()
        ),
    )


def _profile_same_type_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    counts = value_counts(
        records.unpivot([], columns, "column_name", "value"), ["column_name"], "value"
    )
    # Add a zero count per column so that every column gets a row even when the input is empty.
    zero_counts = create_literal_df(
        records.sparkSession, "column_name", columns
    ).withColumn("n", F.lit(0))
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            top_value("value", "n").cast("string").alias("top_value"),
            top_count("value", "n").alias("top_count"),
        )
    )
