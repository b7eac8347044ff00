"""Load a delivery of mixed source files and report row counts for each file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.loading.airports import load_airport_files
from skyledger.plans.loading.flights import check_lines
from skyledger.plans.loading.ledger import FileLedger
from skyledger.plans.loading.reconcile import load_all_from_staged
from skyledger.plans.loading.registers import (
    REGISTER_COLUMNS,
    quarantine_table_name,
    load_register_files,
    write_named_routes,
)
from skyledger.plans.loading.resumable import ResumableFlightLoad
from skyledger.sources.source_files import UNCLASSIFIED, SourceFiles
from skyledger.sources.warehouse import Warehouse


def load_delivery(
    files: SourceFiles, fixes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite airports, flights, routes and any reference tables with files, then write and return ``source_files``.

    The report has one row per file with its kind and its counts of data lines, rejected lines and stored rows.
    The last two counts are null for unclassified files.
    """
    reference_tables = [name for name in REGISTER_COLUMNS if files.names(name)]
    for name in reference_tables:
        load_register_files(name, files.lines(name), warehouse)
    parsed = files.parsed(files.names("flights"), check_lines)
    staged = FileLedger(warehouse).begin(
        parsed, files.listing().filter("kind = 'flights'")
    )
    load_all_from_staged(files.lines("airports"), fixes, staged, warehouse)
    # Once named_routes exists, every routes load refreshes it.
    if reference_tables and not warehouse.table("named_routes").exists():
        write_named_routes(warehouse)

    loaded_kinds = ["airports", "flights", *reference_tables]
    quarantines = [
        warehouse.table(quarantine_table_name(kind)).read() for kind in loaded_kinds
    ]
    raw_line_counts = _count_rows_per_file(
        [files.lines(kind) for kind in ("airports", *reference_tables, UNCLASSIFIED)],
        "n_lines",
    )
    data_line_counts = _count_rows_per_file([staged], "n_lines").union(
        raw_line_counts.selectExpr("file_name", "n_lines - 1")
    )
    file_counts = (
        files.listing()
        .join(data_line_counts, "file_name", "left")
        .join(_count_rows_per_file(quarantines, "n_rejected"), "file_name", "left")
        .join(
            _count_rows_per_file(
                [warehouse.table(kind).read() for kind in loaded_kinds], "n_stored"
            ),
            "file_name",
            "left",
        )
    )
    count_exprs = [
        f"IF(kind = '{UNCLASSIFIED}', NULL, zeroifnull({name})) AS {name}"
        for name in ("n_rejected", "n_stored")
    ]
    report = warehouse.table("source_files")
    report.replace(
        file_counts.selectExpr(
            "file_name AS file_path",
            "kind",
            "zeroifnull(n_lines) AS n_lines",
            *count_exprs,
        )
    )
    return report.read()


def update_from_delivery(
    files: SourceFiles, fixes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally load new flight files into flights and routes, and report on all loaded flight files.

    Airports and reference tables are loaded only if they do not exist yet, since loading fully overwrites them.
    """
    missing_tables = [
        kind
        for kind in ("airports", *REGISTER_COLUMNS)
        if files.names(kind) and not warehouse.table(kind).exists()
    ]
    for kind in missing_tables:
        if kind in REGISTER_COLUMNS:
            load_register_files(kind, files.lines(kind), warehouse)
        else:
            load_airport_files(files.lines(kind), fixes, warehouse)
    load = ResumableFlightLoad(warehouse)
    load.run(files)
    needs_named_routes = (
        REGISTER_COLUMNS.keys() & missing_tables
        or not warehouse.table("named_routes").exists()
    )
    if needs_named_routes and any(
        warehouse.table(name).exists() for name in REGISTER_COLUMNS
    ):
        write_named_routes(warehouse)
    return load.report()


def _count_rows_per_file(tables: list[DataFrame], count_column: str) -> DataFrame:
    rows = reduce(DataFrame.union, (table.select("file_name") for table in tables))
    return rows.groupBy("file_name").agg(F.count("*").alias(count_column))
