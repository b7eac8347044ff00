"""Tiling of pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_HOTSPOT = -1


def split_into_parts(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Hash-partition each ``group`` into numbered parts with a total integer node ``weight`` of about ``capacity``.

    Members of the same hotspot (the ``crowd`` column) need not be compared with each other and get dedicated parts.
    Members outside any hotspot have the value ``NO_HOTSPOT``. Groups with no pairs to compare are dropped.
    """
    group_window = Window.partitionBy("group")
    layout = (
        members.groupBy("group", "crowd")
        .agg(
            F.count("*").alias("n_members"),
            F.least(F.ceil(F.sum(weight) / capacity), F.count("*")).alias("own_parts"),
        )
        .withColumns(
            {
                "first_part": F.sum("own_parts").over(group_window.orderBy("crowd"))
                - F.col("own_parts"),
                "skipped_parts": F.expr(f"IF(crowd = {NO_HOTSPOT}, 0, own_parts)"),
                "all_parts": F.sum("own_parts").over(group_window),
                "n_members": F.sum("n_members").over(group_window),
            }
        )
        .filter("n_members > 1 AND all_parts > skipped_parts")
    )
    part = F.expr("first_part + pmod(xxhash64(node), own_parts)")
    return (
        members.join(layout, ["group", "crowd"])
        .withColumn("part", part)
        .drop("own_parts", "n_members")
    )


def for_each_tile(
    parts: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on every pair of parts in a group, skipping pairs from the same hotspot.

    A ``NO_HOTSPOT`` part is also compared with itself, in which case both arguments are the same object. Each part is
    shuffled as a single row, which keeps the overhead of small tiles low.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                [pa.RecordBatch.from_struct_array(side.values) for side in tile.values]
                for tile in batch["sides"]
            )
            yield pa.concat_batches([compare(sides[0], sides[-1]) for sides in tiles])

    layout_cols = ["group", "part", "first_part", "skipped_parts", "all_parts"]
    member = F.struct("node", *parts.drop("node", *layout_cols).columns)
    packed = parts.groupBy(*layout_cols).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    partner_ids = "transform(sequence(0, all_parts - skipped_parts - 1), n -> IF(n < first_part, n, n + skipped_parts))"
    part_pairs = packed.selectExpr(
        "group", "part", "members", f"explode({partner_ids}) AS partner"
    )
    tiles = part_pairs.groupBy(
        "group", F.least("part", "partner"), F.greatest("part", "partner")
    )
    sides = tiles.agg(F.sort_array(F.collect_list("members")).alias("sides")).select(
        "sides"
    )
    return sides.mapInArrow(compare_tiles, schema)
