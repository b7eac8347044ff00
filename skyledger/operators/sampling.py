"""Bounded sampling to detect hot keys that are too large for one task. It affects partitioning, never results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.operators.snapshots import Snapshot

MIN_ROWS_TO_SPLIT_CONF = "spark.skyledger.minRowsToSplit"
_DEFAULT_MIN_ROWS_TO_SPLIT = 25_000

SAMPLES_PER_SLICE = 8
_SLICES_PER_PARTITION = 16
# A key is hot when it would fill half a shuffle partition alone.
HOT_KEY_SAMPLE_THRESHOLD = SAMPLES_PER_SLICE * _SLICES_PER_PARTITION // 2

_MAX_SLICES = 32768
_SEED = 1


def sample_for_slicing(
    source: DataFrame | Snapshot, columns: Sequence[str]
) -> DataFrame:
    """Sample so that ``SAMPLES_PER_SLICE`` rows represent one slice, a sixteenth of a shuffle partition.

    The sample is capped at about 260,000 rows regardless of input size. It is empty if the row count is below
    ``spark.skyledger.minRowsToSplit``, since a single task can process such an input.
    """
    source, n_rows = (
        (source.rows, source.n_rows)
        if isinstance(source, Snapshot)
        else (source, source.count())
    )
    conf = source.sparkSession.conf
    if n_rows < int(conf.get(MIN_ROWS_TO_SPLIT_CONF, str(_DEFAULT_MIN_ROWS_TO_SPLIT))):
        return source.select(*columns).limit(0)
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sample_size = SAMPLES_PER_SLICE * min(
        _SLICES_PER_PARTITION * n_partitions, _MAX_SLICES
    )
    return source.select(*columns).sample(
        fraction=min(1.0, sample_size / max(n_rows, 1)), seed=_SEED
    )
