"""NumPy and Arrow helpers for processing data within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def list_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values = lists.values.to_numpy()
    bounds = lists.offsets.to_numpy().tolist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return one or more row slices of about ``max_bytes`` to bound task memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets(sizes)[:-1] // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_slices(batch["text"]))


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column and any other arguments.

    Spark's default 64 MB batches are held in several off-heap copies, so this also lowers the session's batch size
    unless it was set explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "8m")

    def apply_in_slices(texts, *args):
        results = [
            func(texts[rows], *(arg[rows] for arg in args))
            for rows in iter_slices(texts, max_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not inline the UDF into filters on its result and evaluate it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
