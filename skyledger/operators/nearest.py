"""An exact geospatial nearest-neighbour join that avoids all-pairs comparisons in dense areas.

Space is partitioned into a 3D grid, and each query point searches the cells within its search radius. While any cell
is over capacity, the grid is subdivided and cells that cannot contain a point's nearest site are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import cartesian_miles, chord_miles, great_circle_miles
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot

_COORDINATE_COLUMNS = ["lat", "long"]
_AXES = ["x", "y", "z"]

_MAX_SITES_PER_CELL = 64
_SUBDIVISIONS_PER_AXIS = 4
# In miles: well above coordinate rounding error, and far below any meaningful distance.
_DISTANCE_TOLERANCE = 1e-6


def find_nearest_sites(
    points_df: DataFrame, sites_df: DataFrame, name_col: str, within_miles: float
) -> DataFrame:
    """Add the nearest site's ``name_col`` as ``site``, and its distance as ``miles``, to each row of ``points_df``.

    Both inputs need ``lat`` and ``long`` in degrees. Ties go to the smallest name, and both columns are null if no
    site is within ``within_miles``. Duplicate coordinates are searched only once.
    """
    if within_miles < 0:
        raise ValueError(f"The reach cannot be negative: {within_miles}")
    radius = chord_miles(within_miles) + _DISTANCE_TOLERANCE
    cell_size = 2 * radius
    cartesian_cols = cartesian_miles(F.col("lat"), F.col("long"))
    targets = snapshot(
        sites_df.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(name_col).alias("site"))
        .withColumns(cartesian_cols)
    )

    corner_cells = F.array(
        *(
            _grid_cell(cell_size, offsets)
            for offsets in product((-radius, radius), repeat=len(_AXES))
        )
    )
    search_cells_df = (
        points_df.select(*_COORDINATE_COLUMNS)
        .distinct()
        .withColumns(cartesian_cols)
        .withColumn("cube", F.explode(corner_cells))
    )
    while cell_size > _DISTANCE_TOLERANCE and _exceeds_cell_capacity(
        targets.rows, cell_size
    ):
        search_cells_df = _refine_search_cells(
            search_cells_df, targets.rows, cell_size, radius
        )
        cell_size /= _SUBDIVISIONS_PER_AXIS

    targets_by_cell_df = targets.rows.select(
        _grid_cell(cell_size).alias("cube"),
        F.struct("site", *_COORDINATE_COLUMNS, *_AXES).alias("target"),
    )
    pairs_df = lookup_join(
        search_cells_df, targets.part(targets_by_cell_df), ["cube"], "inner"
    )
    chord = _euclidean_norm([f"{axis} - target.{axis}" for axis in _AXES])
    miles = great_circle_miles(
        *map(F.col, ["lat", "long", "target.lat", "target.long"])
    ).alias("miles")
    nearest_df = (
        pairs_df.filter(chord <= radius)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(F.struct(miles, "target.site")).alias("closest"))
    )
    in_range_df = nearest_df.select(
        *_COORDINATE_COLUMNS, "closest.site", "closest.miles"
    ).filter(F.col("miles") <= within_miles)
    return lookup_join(points_df, in_range_df, _COORDINATE_COLUMNS)


def _grid_cell(cell_size: float, offsets: Sequence[float] = (0, 0, 0)) -> Column:
    """Return the grid cell containing a point, optionally shifted by ``offsets``."""
    return F.struct(
        *(
            F.floor((F.col(axis) + offset) / cell_size).alias(axis)
            for axis, offset in zip(_AXES, offsets)
        )
    )


def _exceeds_cell_capacity(targets_df: DataFrame, cell_size: float) -> bool:
    max_count = (
        targets_df.groupBy(_grid_cell(cell_size)).count().agg(F.max("count")).first()[0]
    )
    return (max_count or 0) > _MAX_SITES_PER_CELL


def _refine_search_cells(
    search_cells_df: DataFrame, targets_df: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Subdivide the search cells, pruning subcells whose minimum distance exceeds another's maximum or ``radius``."""
    extent_aggs = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    by_subcell = targets_df.groupBy(
        _grid_cell(cell_size).alias("cube"),
        _grid_cell(cell_size / _SUBDIVISIONS_PER_AXIS).alias("part"),
    )
    bounding_boxes = snapshot(by_subcell.agg(*extent_aggs))
    min_distance = _euclidean_norm(
        [f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in _AXES]
    )
    max_distance = _euclidean_norm(
        [f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES]
    )

    upper_bounds_df = (
        lookup_join(search_cells_df, bounding_boxes, ["cube"], "inner")
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(max_distance).alias("bound"))
    )
    subcells_df = lookup_join(
        lookup_join(search_cells_df, upper_bounds_df, _COORDINATE_COLUMNS, "inner"),
        bounding_boxes,
        ["cube"],
        "inner",
        like=search_cells_df,
    )
    candidates_df = subcells_df.filter(
        min_distance <= F.least(F.col("bound") + _DISTANCE_TOLERANCE, F.lit(radius))
    )
    return snapshot(
        candidates_df.select(*_COORDINATE_COLUMNS, *_AXES, F.col("part").alias("cube"))
    ).rows


def _euclidean_norm(components: Sequence[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
