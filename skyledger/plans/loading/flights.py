"""Load the ``flights`` table: the latest record for each flight, partitioned by month and sorted by day.

Three lineage columns determine record precedence: ``load_no``, then ``file_name`` and ``position``. All files share
load 0, so their arrival order does not matter. Batches of typed records take precedence over files, and ``load_no``
increases whenever the source changes. A typed record has no file name and uses its ``seq`` as its position.

Bulk jobs rewrite the affected month partitions. Streaming jobs only append, so a partition may contain multiple
versions of a flight until it is compacted; ``read_current_flights`` returns the latest.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import with_date_keys
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.projections import create_literal_df
from skyledger.operators.snapshots import snapshot, spill
from skyledger.operators.versions import get_latest_records
from skyledger.operators.windows import SplitWindow
from skyledger.plans.loading.ledger import FileLedger, is_trial_only
from skyledger.plans.records import key_rejection_reason, filter_valid_keys
from skyledger.schemas import FLIGHT_DETAILS, FLIGHT_KEY
from skyledger.sources.flight_csv import parse_flight_lines
from skyledger.sources.lines import head_lines
from skyledger.sources.tables import Batch, Table
from skyledger.sources.warehouse import Warehouse

PRECEDENCE_COLUMNS = ["load_no", "file_name", "position"]


def check_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse flight lines and add a rejection ``reason`` (null if valid). Only rejected lines keep their raw text."""
    reason = F.when(~F.col("well_formed"), "field_count").otherwise(
        key_rejection_reason()
    )
    validated = parse_flight_lines(lines, headers=headers).withColumn("reason", reason)
    return validated.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of ``check_lines``, rebalanced to avoid small files."""
    return (
        validated.filter("reason IS NOT NULL")
        .select("file_name", "position", "reason", "line")
        .hint("rebalance")
    )


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``check_lines``, with date keys added."""
    return with_date_keys(
        validated.filter("reason IS NULL").drop("reason", "line", "well_formed")
    )


def load_flight_files(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table with the flights in ``lines``, starting a new ledger generation with their files."""
    return write_staged_lines(
        FileLedger(warehouse).begin(check_lines(lines), lines), warehouse
    )


def write_staged_lines(staged: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table from a generation's initial staged lines. Rejected lines go to ``flight_line_quarantine``."""
    position = FileLedger(warehouse).position()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("flights").replace(
            build_flights_table(get_accepted_lines(staged)), position
        ),
        lambda: warehouse.table("flight_line_quarantine").replace(
            get_rejected_lines(staged), position
        ),
    )
    return warehouse.table("flights")


def trial_load_flight_files(
    lines: DataFrame, records_per_file: int, warehouse: Warehouse, replace: bool = False
) -> Table:
    """Run a trial load on the first lines of each file. The stored positions are line numbers.

    An earlier trial is always overwritten, but overwriting any other flights requires ``replace``. The next load of
    complete files discards all trial data.
    """
    flights = warehouse.table("flights")
    if flights.exists() and not is_trial_only(flights) and not replace:
        raise ValueError(
            f"{flights.path} holds more than a trial; use another warehouse, or ask to replace it"
        )
    first_lines = snapshot(
        head_lines(lines, records_per_file).selectExpr(
            "file_name", "line_no AS position", "line"
        )
    ).rows
    return write_staged_lines(
        FileLedger(warehouse).begin(check_lines(first_lines), first_lines, trial=True),
        warehouse,
    )


def write_flights(legs: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table with flights built from typed records."""
    return overwrite_flights(
        build_flights_table(_to_positioned_records(legs)), warehouse
    )


def overwrite_flights(rows: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table with ``to_flight_rows`` output from a non-file source; clear the ledger and line quarantine."""
    flights = warehouse.table("flights")
    quarantine = warehouse.table("flight_line_quarantine")
    ledger = FileLedger(warehouse)
    if ledger.position():
        # Materialize first so that any data errors surface before the ledger is reset.
        rows = spill(rows).rows
        ledger.forget()
    flights.replace(rows)
    if quarantine.exists():
        quarantine.replace(quarantine.read().limit(0))
    return flights


def read_current_flights(
    flights: Table, months: Collection[int] | None = None
) -> DataFrame:
    """Read the latest row per flight in ``months`` (default: all). Only months with appends are deduplicated."""
    months = set(flights.partitions() if months is None else months)
    if appended_months := months.intersection(flights.partitions(min_writes=2)):
        return flights.read(months - appended_months).unionByName(
            deduplicate_flight_rows(flights.read(appended_months))
        )
    return flights.read(months)


def fold_flights(warehouse: Warehouse) -> None:
    """Compact month partitions with appended records so that reads no longer need to deduplicate them."""
    flights = warehouse.table("flights")
    if months := flights.partitions(min_writes=2):
        flights.replace_partitions(read_current_flights(flights, months), months)


def take_first_records_per_year(legs: DataFrame, n_records: int) -> DataFrame:
    """Return each year's first ``n_records`` typed records by load order, for a trial load."""
    return (
        SplitWindow(legs, ["year"], ["seq"])
        .first_rows(legs, n_records, "place")
        .drop("place")
    )


def merge_records(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    """Upsert a large batch of typed records by rewriting the affected month partitions. Idempotent per ``batch``."""

    def merge(rows: DataFrame, flights: Table) -> None:
        months = flights.partitions_of(rows) if flights.exists() else []
        combined = rows.unionByName(flights.read(months)) if months else rows
        flights.replace_partitions(deduplicate_flight_rows(combined), months, batch)

    _validate_and_write(legs, batch, warehouse, merge)


def append_records(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    """Upsert a small batch of typed records by appending its flights. Idempotent per ``batch``."""
    _validate_and_write(
        legs,
        batch,
        warehouse,
        lambda rows, flights: flights.append(deduplicate_flight_rows(rows), batch),
    )


def get_merge_outcomes(source: str, warehouse: Warehouse) -> DataFrame:
    """Return the stored flights with the ``outcome`` of the last merge from ``source``: kept, inserted or updated."""
    load_no = warehouse.table("flight_loads").progress()[source]
    outcome = F.when(F.col("load_no") != load_no, "kept").when(
        F.col("first_load_no") == load_no, "inserted"
    )
    return read_current_flights(warehouse.table("flights")).withColumn(
        "outcome", outcome.otherwise("updated")
    )


def to_flight_rows(records: DataFrame, load_no: int = 0) -> DataFrame:
    """Project records onto the table schema. The records must have date keys, a file name and a position."""
    load_no_exprs = [f"{load_no} AS load_no", f"{load_no} AS first_load_no"]
    return records.selectExpr(
        "ym", *FLIGHT_KEY, *FLIGHT_DETAILS, "file_name", "position", *load_no_exprs
    )


def deduplicate_flight_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate ``to_flight_rows`` output, keeping the latest row for each flight."""
    return get_latest_records(
        rows,
        [*FLIGHT_KEY, "ym"],
        PRECEDENCE_COLUMNS,
        first_load_no=F.min("first_load_no"),
    )


def build_flights_table(records: DataFrame) -> DataFrame:
    """Build the deduplicated rows for a full load of ``records``."""
    return deduplicate_flight_rows(to_flight_rows(records))


def _validate_and_write(
    legs: DataFrame,
    batch: Batch,
    warehouse: Warehouse,
    write: Callable[[DataFrame, Table], None],
) -> None:
    """Pass records with a valid key to ``write`` as table rows, and append the rest to ``flight_record_quarantine``."""

    def write_once() -> None:
        flights = warehouse.table("flights")
        if not flights.has_taken(batch):
            write(
                to_flight_rows(
                    _to_positioned_records(legs),
                    _assign_load_no(batch.source, warehouse),
                ),
                flights,
            )

    rejected = (
        legs.withColumn("reason", key_rejection_reason())
        .filter("reason IS NOT NULL")
        .hint("rebalance")
    )
    run_concurrently(
        warehouse.spark,
        write_once,
        lambda: warehouse.table("flight_record_quarantine").append(rejected, batch),
    )


def _assign_load_no(source: str, warehouse: Warehouse) -> int:
    """Return the current load number for ``source``, appending a row to ``flight_loads`` if the source has changed."""
    loads = warehouse.table("flight_loads")
    if loads.progress().get(source) != loads.version():
        load = Batch(source, loads.version() + 1)
        loads.append(
            create_literal_df(warehouse.spark, "source", [source]).withColumn(
                "load_no", F.lit(load.number)
            ),
            load,
        )
    return loads.version()


def _to_positioned_records(legs: DataFrame) -> DataFrame:
    return filter_valid_keys(legs).selectExpr(
        "*", "CAST(NULL AS STRING) AS file_name", "seq AS position"
    )
