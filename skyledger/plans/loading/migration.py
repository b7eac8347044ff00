"""Migrate the legacy wide-column flight store to the ``flights`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import to_year_month, parse_day_key
from skyledger.operators.snapshots import spill
from skyledger.plans.loading.flights import to_flight_rows, overwrite_flights
from skyledger.schemas import CELL_KEY
from skyledger.sources.legacy_cells import decode_cells, get_latest_cells
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def migrate_cells(cells: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the flights table with the latest version of each cell.

    Cells have no carrier field, so it is derived by stripping the flight number and airports from the qualifier. If the
    latest version cannot be decoded, it goes to ``flight_cell_quarantine``, with no fallback to an older version.
    """
    flight_date = parse_day_key(F.col("row_key"))
    suffix = F.expr(
        "concat(CAST(record.flight_num AS STRING), record.origin, record.dest)"
    )
    carrier = F.when(
        F.endswith("qualifier", suffix),
        F.left("qualifier", F.length("qualifier") - F.length(suffix)),
    )
    reason = (
        F.when(flight_date.isNull(), "bad_date")
        .when(F.col("record").isNull(), "unreadable_value")
        .when(F.coalesce(carrier, F.lit("")) == "", "qualifier_mismatch")
    )
    decoded = decode_cells(get_latest_cells(cells)).withColumns(
        {"ym": to_year_month(flight_date), "carrier": carrier, "reason": reason}
    )
    validated = spill(
        decoded.withColumn("cell_value", F.expr("IF(reason IS NULL, NULL, cell_value)"))
    ).rows

    rejected = validated.filter("reason IS NOT NULL").select(
        *CELL_KEY, "write_seq", "reason", "cell_value"
    )
    warehouse.table("flight_cell_quarantine").replace(rejected.hint("rebalance"))

    accepted = validated.filter("reason IS NULL").selectExpr(
        "row_key AS day_key",
        "ym",
        "carrier",
        "record.*",
        "CAST(NULL AS STRING) AS file_name",
        "write_seq AS position",
    )
    return overwrite_flights(to_flight_rows(accepted), warehouse)
