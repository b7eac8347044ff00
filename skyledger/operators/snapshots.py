"""Materialized intermediate results that are computed once, survive executor loss and carry size metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skyledger.scratch import new_scratch_path, get_shared_dir

BROADCAST_BYTES_CONF = "spark.skyledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in the shared directory, with the metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the snapshot's size is at most ``spark.skyledger.broadcastBytes``."""
        return self.n_bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
            )
        )

    def part(self, rows: DataFrame) -> Snapshot:
        """Wrap a filter, projection or aggregate of this snapshot, remeasuring only if this one is too large to broadcast."""
        return replace(self, rows=rows) if self.fits_broadcast else snapshot(rows)

    def renamed(self, **renames: str) -> Snapshot:
        """Return a snapshot with columns renamed, given as ``old_name="new_name"``."""
        return replace(
            self,
            rows=self.rows.toDF(
                *(renames.get(name, name) for name in self.rows.columns)
            ),
        )


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint ``rows``, computing their size and the aggregates in ``metrics`` in the same job."""
    get_shared_dir(rows.sparkSession)
    return _materialize_with_metrics(
        rows,
        metrics,
        lambda observed_df: _drop_size_estimates(observed_df.checkpoint()),
    )


def spill(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``rows`` as Parquet: slower to set up than ``snapshot``, but much smaller for input-sized results."""

    def materialize_as_parquet(observed_df: DataFrame) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "spill")
        observed_df.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize_with_metrics(rows, metrics, materialize_as_parquet)


def _drop_size_estimates(checkpointed_df: DataFrame) -> DataFrame:
    """Rebuild a checkpointed DataFrame without the size estimate inherited from its query plan.

    Joins multiply estimates, so in a loop the number itself would soon take megabytes and stall query planning.
    """
    spark = checkpointed_df.sparkSession
    rows = checkpointed_df._jdf
    rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
        rows.queryExecution().toRdd(), rows.schema(), False
    )
    return DataFrame(rebuilt_jdf, spark)


def _materialize_with_metrics(
    rows: DataFrame,
    metrics: dict[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    row_bytes = " + ".join([f"{_BYTES_PER_ROW}L", *_field_size_exprs(rows.schema, "")])
    size_metrics = [
        F.expr("count(1) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *size_metrics,
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    metric_values = observation.get
    return Snapshot(
        materialized_df,
        metric_values["n_rows"],
        metric_values["n_bytes"],
        {name: metric_values[name] for name in metrics},
    )


def _field_size_exprs(schema: StructType, prefix: str) -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        yield str(_BYTES_PER_FIELD)
        if isinstance(field.dataType, StructType):
            yield from _field_size_exprs(field.dataType, f"{name}.")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield f"coalesce(octet_length({name}), 0)"
        elif isinstance(field.dataType, (ArrayType, MapType)):
            yield f"coalesce(octet_length(to_json({name})) + {_BYTES_PER_FIELD}L * size({name}), 0)"
