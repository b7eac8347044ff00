"""Deduplicate versioned records, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, preserving its nulls. A single order column must not be null.

    Uses an aggregation rather than a window, so each task deduplicates its keys before the shuffle.
    ``aggregates`` are computed over all of a key's rows, and replace columns of the same name.
    """
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by, *aggregates}),
    ]
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, NumericType) for name in value_cols
    ):
        # Numeric columns allow hash aggregation, whereas structs and strings force a sort-based aggregation.
        latest_sql = f"struct({', '.join(f'max_by({name}, {order_by[0]}) AS {name}' for name in value_cols)})"
    else:
        latest_sql = f"max(struct({', '.join(value_cols)}))"
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"{latest_sql} AS _winner"), *agg_exprs)
        .selectExpr(*keys, "_winner.*", *aggregates)
    )


def filter_latest_batch(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows with the highest ``batch_no`` for their key. The keys must not be null.

    ``changes`` holds the rows after the first batch. Only these are aggregated, to one batch number per changed key.
    """
    latest_batches = changes.groupBy(*keys).agg(F.max("batch_no").alias("_newest"))
    return (
        df.join(latest_batches, list(keys), "left")
        .filter("_newest IS NULL OR batch_no = _newest")
        .drop("_newest")
    )
