"""Hot keys and split points for a store keyed by route. Both are computed exactly in one pass over the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import route_key
from skyledger.operators.snapshots import snapshot
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.records import count_route_records, filter_route_records
from skyledger.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY


def find_hot_routes(legs: DataFrame, one_in: int) -> DataFrame:
    """Return routes that hold at least ``1 / one_in`` of all route records, with their count and the overall total."""
    counts = snapshot(count_route_records(legs), total=F.sum("n_records"))
    total = F.lit(counts.metrics["total"]).cast("bigint")
    hot_routes = counts.rows.filter(F.col("n_records") * one_in >= total)
    return hot_routes.select(*ROUTE_KEY, "n_records", total.alias("total_flights"))


def compute_split_points(legs: DataFrame, n_ranges: int) -> DataFrame:
    """Return row keys that split the route table's carrier cells evenly into ``n_ranges``. Wide rows may repeat."""
    if n_ranges < 1:
        raise ValueError(f"There must be at least one range, not {n_ranges}")
    route_carriers = (
        filter_route_records(legs, "carrier").select(*ROUTE_CARRIER_KEY).distinct()
    )
    cells = snapshot(route_carriers.select(route_key().alias("split_key"), "carrier"))
    numbered = SplitWindow(cells, [], ["split_key", "carrier"]).apply(
        cells.rows, place=row_number()
    )
    # Split point k is the first cell whose cumulative share of all cells is at least k / n_ranges.
    spans = numbered.selectExpr(
        "split_key",
        f"(place - 1) * {n_ranges} DIV {cells.n_rows} + 1 AS first",
        f"least(place * {n_ranges} DIV {cells.n_rows}, {n_ranges - 1}) AS last",
    )
    return spans.filter("first <= last").selectExpr(
        "explode(sequence(INT(first), INT(last))) AS split_no", "split_key"
    )
