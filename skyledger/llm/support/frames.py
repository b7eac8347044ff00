"""DataFrame helpers for checkpointing, passthrough columns, deduplication and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.scratch import new_scratch_path
from skyledger.session import ScopedSessionConf

_STEP_SETTINGS = ScopedSessionConf(
    {
        # Shuffle files are no longer needed once a step is checkpointed.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Let AQE skip sorting with a shuffled hash join when every partition on one side is within this size.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    }
)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet in shared storage and read it back, so executor loss recomputes only one step."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with _STEP_SETTINGS.to(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack_passthrough_columns(df: DataFrame, *output_cols: str) -> Column:
    """Pack all columns except ``output_cols`` into a ``row`` struct to avoid collisions with intermediate names."""
    names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in output_cols
    ]
    return F.struct(*(f"`{name}`" for name in names)).alias("row")


def first_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Return the first row for each key. Each task deduplicates before the shuffle, so hot keys do not cause skew.

    The result stays partitioned and sorted by ``key``, which a downstream join on that key can reuse.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


def bounded_sample(df: DataFrame, max_rows: int, hash_col: Column) -> DataFrame:
    """Sample about ``max_rows`` rows based on ``hash_col``, never exceeding that limit."""
    fraction = max_rows / max(df.count(), 1)
    return (
        df.filter(F.pmod(hash_col, F.lit(1 << 40)) < fraction * (1 << 40))
        .orderBy(hash_col)
        .limit(max_rows)
    )
