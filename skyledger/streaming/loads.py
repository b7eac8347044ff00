"""Streaming counterparts of the batch load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.versions import get_latest_records
from skyledger.plans.loading.flights import (
    get_accepted_lines,
    append_records,
    check_lines,
    fold_flights,
    get_rejected_lines,
)
from skyledger.plans.loading.routes import add_to_routes, fold_routes
from skyledger.schemas import AIRPORT_CELL_KEY, PUT_ORDER
from skyledger.sources.quoting import Quoting
from skyledger.sources.source_files import NamedFiles
from skyledger.sources.tables import Batch
from skyledger.sources.text_files import watch_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import (
    foreach_batch,
    foreach_deduplicated_batch,
    with_compaction,
)


def maintain_flights(legs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert flight records into ``flights``, keeping the highest ``seq`` regardless of arrival order."""
    return foreach_batch(
        legs, "flights", warehouse, with_compaction(append_records, fold_flights)
    )


def maintain_routes(legs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate flight records into the ranked ``routes`` table."""
    return foreach_batch(
        legs, "routes", warehouse, with_compaction(add_to_routes, fold_routes)
    )


def maintain_airport_cells(puts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each cell's latest write and version count in ``airport_cells``, deduplicating redelivered writes."""
    return foreach_deduplicated_batch(
        puts,
        "put_seq",
        "airport_cells",
        warehouse,
        with_compaction(_append_cells, fold_airport_cells),
    )


def airport_cells(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each airport cell, with its version count."""
    return _merge_cell_versions(warehouse.table("airport_cells").read())


def fold_airport_cells(warehouse: Warehouse) -> None:
    """Compact the table to one row per cell, rebucketing it for its current size."""
    table = warehouse.table("airport_cells")
    if table.partitions(min_writes=2):
        warehouse.table("airport_cells", table.read().count()).replace_partitions(
            airport_cells(warehouse), None
        )


def append_flight_files(
    folder: str,
    warehouse: Warehouse,
    pattern: str = "*.csv",
    quoting: Quoting = Quoting.NONE,
) -> DataStreamWriter:
    """Append valid records from the files that land anywhere under ``folder`` to ``flight_records``.

    Invalid records go to ``landed_line_quarantine``, and files without a flight header are listed in
    ``landed_other_files``. The stream contains only file names, which Spark lists for each batch anyway. Lines are
    numbered and parsed directly from the source files, as in a bulk load, so a file must not change once it has landed.
    """

    def write_batch(new_files: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
        file_names = [row.file_name for row in new_files.collect()]
        _append_files(
            NamedFiles(warehouse.spark, folder, file_names, quoting), batch, warehouse
        )

    return foreach_batch(
        watch_files(warehouse.spark, folder, pattern),
        "flight_files",
        warehouse,
        write_batch,
    )


def _append_cells(puts: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    warehouse.table("airport_cells").append(
        _merge_cell_versions(puts.selectExpr("*", "1L AS n_versions")), batch
    )


def _merge_cell_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(
        versions, AIRPORT_CELL_KEY, PUT_ORDER, n_versions=F.sum("n_versions")
    )


def _append_files(files: NamedFiles, batch: Batch, warehouse: Warehouse) -> None:
    validated_lines = files.parsed(files.names("flights"), check_lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("landed_other_files").append(
            files.listing().filter("kind <> 'flights'"), batch
        ),
        lambda: warehouse.table("landed_line_quarantine").append(
            get_rejected_lines(validated_lines), batch
        ),
        lambda: warehouse.table("flight_records").append(
            get_accepted_lines(validated_lines), batch
        ),
    )
