"""Helpers for writing streams to warehouse tables and replaying archived records as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot
from skyledger.scratch import new_scratch_path
from skyledger.sources.folders import create_file_stream_reader
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]
BatchWriter = Callable[[DataFrame, Batch, Warehouse], None]

COMPACTION_INTERVAL_SETTING = "spark.skyledger.batchesPerFold"
_DEFAULT_COMPACTION_INTERVAL = 100


def with_compaction(
    append: BatchWriter, compact: Callable[[Warehouse], None]
) -> BatchWriter:
    """Wrap ``append`` to run ``compact`` every ``spark.skyledger.batchesPerFold`` batches (0 disables compaction)."""

    def write_batch(batch_df: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
        append(batch_df, batch, warehouse)
        interval = int(
            warehouse.spark.conf.get(
                COMPACTION_INTERVAL_SETTING, str(_DEFAULT_COMPACTION_INTERVAL)
            )
        )
        if interval and (batch.number + 1) % interval == 0:
            compact(warehouse)

    return write_batch


def foreach_batch(
    stream: DataFrame, job_name: str, warehouse: Warehouse, write_batch: BatchWriter
) -> DataStreamWriter:
    """Call ``write_batch`` on each micro-batch, with a batch identifier that lets tables detect retries.

    A restarted job resumes from its checkpoint. The checkpoint is stored in the warehouse because its batch numbers
    must stay consistent with the tables.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job_name}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, Batch(f"stream {job_name}", batch_id), warehouse
        )
    )


def foreach_deduplicated_batch(
    stream: DataFrame,
    key: str,
    job_name: str,
    warehouse: Warehouse,
    write_batch: BatchWriter,
) -> DataStreamWriter:
    """Like ``foreach_batch``, but deduplicate redelivered rows by the numeric ``key``, however late they arrive.

    Previously seen keys are stored in a state table. Each batch reads only the range between its min and max key.
    """

    def write_new_rows(batch_df: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
        state_table = warehouse.table(f"{job_name}_keys")
        batch_snapshot = snapshot(batch_df.distinct(), low=F.min(key), high=F.max(key))
        new_rows = batch_snapshot.rows
        if state_table.exists():
            in_range = F.col(key).between(
                batch_snapshot.metrics["low"], batch_snapshot.metrics["high"]
            )
            seen_keys = state_table.read().filter(
                in_range & (F.col("batch_no") < batch.number)
            )
            duplicate_keys = lookup_join(
                seen_keys, batch_snapshot.part(new_rows.select(key)), [key], "left_semi"
            )
            new_rows = snapshot(new_rows.join(duplicate_keys, key, "left_anti")).rows
        state_table.append(
            new_rows.select(key, F.lit(batch.number).cast("bigint").alias("batch_no")),
            batch,
        )
        write_batch(new_rows, batch, warehouse)

    return foreach_batch(stream, job_name, warehouse, write_new_rows)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming job from its last checkpoint until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_archive(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Read a Parquet table as a stream of about ``n_batches`` micro-batches, for a backfill.

    The table is read in place unless it has too few files to distribute across batches and cores. In that case its
    rows are first copied, unchanged, into smaller files.
    """
    archive = spark.read.schema(schema).parquet(path)
    n_rows, n_files = (
        archive.select("_metadata.file_path")
        .agg(F.count("*"), F.count_distinct("file_path"))
        .first()
    )
    min_files = n_batches * spark.sparkContext.defaultParallelism
    if n_files < min_files:
        path = new_scratch_path(spark, "archive")
        archive.write.option("maxRecordsPerFile", n_rows // min_files + 1).parquet(path)
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("maxFilesPerTrigger", math.ceil(n_files / n_batches))
        .parquet(path)
    )
