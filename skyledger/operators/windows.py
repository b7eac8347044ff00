"""Ordered window functions that handle skewed partition keys.

A Spark window sorts each group in one task. ``SplitWindow`` splits large groups into slices of consecutive
rows and runs the window on each slice. State that crosses slice boundaries, such as the number of preceding
rows, is aggregated separately, one row per slice, and joined back. The results match a standard window's.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

from skyledger.operators.sampling import (
    HOT_KEY_SAMPLE_THRESHOLD,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
)
from skyledger.operators.snapshots import Snapshot

_window_id_counter = count()


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_offset(own: Column, offset: Column) -> Column:
    return own + F.coalesce(offset, F.lit(0))


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(amount: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null ``amount``, including the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(amount).over(_cumulative_frame(window)),
        slice_summary=lambda sort_key: F.sum(amount),
        across_slices=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=_add_offset,
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_sum(F.lit(1))


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill ``value`` with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        slice_summary=lambda sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        across_slices=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before(window)
        ),
        combine=F.coalesce,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Get ``columns`` from the previous row as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within_slice=lambda window: F.lag(row).over(window),
        slice_summary=lambda sort_key: F.max_by(row, sort_key),
        across_slices=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Get ``columns`` from the next row as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within_slice=lambda window: F.lead(row).over(window),
        slice_summary=lambda sort_key: F.min_by(row, sort_key),
        across_slices=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


class SplitWindow:
    """A window partitioned by ``keys`` and sorted in ascending order by ``order_by``.

    With no keys it spans the whole table. Split points come from a bounded sample of ``like``, which only needs a
    distribution similar to the rows processed later, so raw records can replace the output of an expensive step.
    Slice assignment depends only on a row's values, so task retries are safe.
    """

    def __init__(
        self, like: DataFrame | Snapshot, keys: Sequence[str], order_by: Sequence[str]
    ):
        self.slice_column = f"_slice_{next(_window_id_counter)}"
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = F.xxhash64(*keys) if keys else F.lit(0)
        sample = sample_for_slicing(like, [*keys, *order_by])
        self._cut_type = sample.schema
        self._large_groups, self._cuts = _choose_split_points(sample, self._group)
        self._parts = [*keys, self.slice_column] if self._cuts else self._keys
        self._window = Window.partitionBy(*self._parts).orderBy(*order_by)

    def apply(
        self,
        rows: DataFrame,
        summarized: DataFrame | None = None,
        **functions: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per function. The result may retain ``slice_column`` so later calls can reuse the shuffle.

        Slice summaries require a second pass. ``summarized`` can supply a cheaper version of the rows for that pass.
        """
        local_exprs = {
            name: function.within_slice(self._window)
            for name, function in functions.items()
        }
        if not self._cuts:
            return rows.withColumns(local_exprs)
        sliced = self._sliced(rows)
        summary_input = sliced if summarized is None else self._sliced(summarized)
        joined = self._with_carried(
            sliced.withColumns(local_exprs), summary_input, functions
        )
        combined = {
            name: f.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, f in functions.items()
        }
        return joined.withColumns(combined).drop("_carried")

    def apply_sorted(
        self, rows: DataFrame, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Like ``apply``, but sort the result by the key and order columns. The window reuses that shuffle and sort."""
        sliced = self._sliced(rows) if self._cuts else rows
        partitioned = sliced.repartitionByRange(*self._parts) if self._parts else sliced
        return self.apply(partitioned, sliced, **functions).sortWithinPartitions(
            *self._parts, *self._order
        )

    def first_rows(self, rows: DataFrame, n_rows: int, rank_col: str) -> DataFrame:
        """Return the first ``n_rows`` of each group, numbered in ``rank_col``. Later slices are never shuffled."""
        row_number_fn = row_number()
        rank = row_number_fn.within_slice(self._window)
        if self._cuts:
            sliced = self._sliced(rows)
            offset = F.coalesce(f"_carried.{rank_col}", F.lit(0))
            rows = self._with_carried(sliced, sliced, {rank_col: row_number_fn}).filter(
                offset < n_rows
            )
            rank += offset
        return (
            rows.withColumn(rank_col, rank)
            .filter(F.col(rank_col) <= n_rows)
            .drop(self.slice_column, "_carried")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the count of split points at or below each row, by binary search with one compiled projection per level."""
        slice_col = self.slice_column
        if slice_col in rows.columns:
            return rows
        rows = rows.withColumns(
            {"_value": F.struct(*self._cut_type.names), slice_col: F.lit(0)}
        )
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = json.dumps(
                self._cuts[2**level - 1 :: 2 ** (level + 1)], default=str
            )
            pivot = F.get(
                F.from_json(F.lit(pivots), ArrayType(self._cut_type)), slice_col
            )
            rows = rows.withColumn(
                slice_col,
                F.col(slice_col) * 2 + F.when(pivot <= F.col("_value"), 1).otherwise(0),
            )
        return rows.drop("_value")

    def _with_carried(
        self,
        rows: DataFrame,
        sliced: DataFrame,
        functions: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = (
            sliced.filter(self._group.isin(self._large_groups))
            .groupBy(self.slice_column, *self._keys)
            .agg(
                *(
                    function.slice_summary(sort_key).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(self.slice_column)
        carried = F.struct(
            *(
                f.across_slices(F.col(name), slice_window).alias(name)
                for name, f in functions.items()
            )
        )
        # A struct makes the join null-safe, matching how a window groups null keys.
        join_key = F.struct(self.slice_column, *self._keys)
        # Safe to broadcast: one row per slice of a large group, and the sample size bounds the number of both.
        per_slice = F.broadcast(
            summaries.select(join_key.alias("_place"), carried.alias("_carried"))
        )
        return (
            rows.withColumn("_place", join_key)
            .join(per_slice, "_place", "left")
            .drop("_place")
        )


def _choose_split_points(
    sample: DataFrame, hash_expr: Column
) -> tuple[list[int], list[dict]]:
    """Return the hashes of groups that span several slices, and evenly spaced split points within those groups."""
    by_group = defaultdict(list)
    for group_hash, *values in sample.select(hash_expr, *sample.columns).collect():
        by_group[group_hash].append(values)
    hot_groups = [
        group_hash
        for group_hash, samples in by_group.items()
        if len(samples) >= HOT_KEY_SAMPLE_THRESHOLD
    ]
    ordered = sorted(
        (values for group_hash in hot_groups for values in by_group[group_hash]),
        key=_nulls_first_sort_key,
    )
    return hot_groups, [
        dict(zip(sample.columns, values))
        for values in ordered[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _nulls_first_sort_key(values: list) -> list[tuple]:
    return [(value is not None, value) for value in values]
