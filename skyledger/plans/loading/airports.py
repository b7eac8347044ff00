"""Load the ``airports`` table: one row per IATA code, with six string attributes, source line and ``repaired`` flag.

After an attribute-level update (a put), the row also stores its originally loaded values and the latest write to each
attribute, so late-arriving older writes are ignored. All writes since the last load are logged in ``airport_writes``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_whitespace
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.operators.versions import get_latest_records
from skyledger.plans.records import (
    get_latest_airports,
    resolve_airport_attributes,
    strip_attributes,
)
from skyledger.schemas import (
    AIRPORT_ATTRIBUTES,
    AIRPORT_CELL_KEY,
    AIRPORT_COLUMNS,
    PUT_ORDER,
)
from skyledger.sources.airport_csv import parse_airport_lines
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

LINE_KEY = ["file_name", "line_no"]


def line_rejection_reason() -> Column:
    """Return the rejection reason for a parsed airport line, or null if it is valid."""
    return F.expr(
        "CASE WHEN NOT well_formed THEN 'field_count' WHEN coalesce(iata, '') = '' THEN 'missing_key' END"
    )


def apply_line_fixes(parsed: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace whole records with the latest fix for their line, and flag them as ``repaired`` and well formed."""
    latest_fixes = get_latest_records(fixes, LINE_KEY, ["fix_id"]).select(
        *LINE_KEY, F.struct(*AIRPORT_COLUMNS).alias("fix")
    )
    return parsed.join(latest_fixes, LINE_KEY, "left").selectExpr(
        *LINE_KEY,
        "line",
        *(f"IF(fix IS NULL, {name}, fix.{name}) AS {name}" for name in AIRPORT_COLUMNS),
        "fix IS NOT NULL AS repaired",
        "fix IS NOT NULL OR well_formed AS well_formed",
    )


def validate_airport_lines(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Parse airport lines, apply fixes and add a rejection ``reason``, which is null for valid lines."""
    return apply_line_fixes(parse_airport_lines(lines), fixes).withColumn(
        "reason", line_rejection_reason()
    )


def build_airports_table(validated: DataFrame) -> DataFrame:
    """Build the rows for a full load from the output of ``validate_airport_lines``."""
    accepted = validated.filter("reason IS NULL").select(
        *LINE_KEY, *AIRPORT_COLUMNS, "repaired"
    )
    return strip_attributes(get_latest_records(accepted, ["iata"], LINE_KEY)).select(
        *AIRPORT_COLUMNS, "repaired", *LINE_KEY
    )


def load_airport_files(
    lines: DataFrame, fixes: DataFrame, warehouse: Warehouse
) -> Table:
    """Overwrite the table with the latest valid record for each IATA code.

    Invalid lines without a fix go to ``airport_line_quarantine``; the loader never guesses where a delimiter belongs.
    """
    validated = snapshot(validate_airport_lines(lines, fixes))
    rejected = validated.rows.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("airport_line_quarantine").replace(
            rejected.hint("rebalance")
        ),
        lambda: _overwrite_airports(
            build_airports_table(validated.rows), validated.n_rows, warehouse
        ),
    )
    return warehouse.table("airports")


def write_airports(records: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table from already parsed records, keeping the latest for each IATA code."""
    lineage_defaults = [
        "FALSE AS repaired",
        "STRING(NULL) AS file_name",
        "BIGINT(NULL) AS line_no",
    ]
    _overwrite_airports(
        get_latest_airports(records).selectExpr("*", *lineage_defaults),
        records.count(),
        warehouse,
    )
    return warehouse.table("airports")


def put_attribute(
    warehouse: Warehouse,
    code: str,
    attribute: str,
    value: str | None,
    timestamp: datetime | None = None,
) -> None:
    """Write one attribute as of ``timestamp`` (default: now in UTC). On a timestamp tie, it supersedes earlier puts."""
    resolve_airport_attributes([attribute])
    if not code:
        raise ValueError("An airport needs a code")
    write_log = warehouse.by_footers().table("airport_writes")
    last_seq = (
        write_log.read().agg(F.max("put_seq")).first()[0]
        if write_log.exists()
        else None
    )
    timestamp = timestamp or datetime.now(timezone.utc).replace(tzinfo=None)
    put = warehouse.spark.range(1, numPartitions=1).select(
        F.lit((last_seq or 0) + 1).cast("bigint").alias("put_seq"),
        F.lit(timestamp.isoformat()).cast("timestamp_ntz").alias("put_at"),
        F.lit(code).alias("iata"),
        F.lit(attribute).alias("qualifier"),
        F.lit(value).cast("string").alias("cell_value"),
    )
    apply_puts(put, warehouse)


def apply_puts(puts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert individual airport attributes, leaving other attributes unchanged.

    The latest put for an attribute wins, even if its value is null and regardless of which batch it arrived in. An
    unknown code inserts a new airport. Puts are shuffled to the affected buckets; stored rows are not shuffled. Returns
    the resulting airports with ``n_written`` (the number of attributes with a put in this batch) and ``is_new``.
    """
    airports = warehouse.table("airports")
    before = airports.read()
    valid_puts = puts.filter(
        F.col("qualifier").isin(AIRPORT_ATTRIBUTES) & (F.col("iata") != "")
    )
    stripped = valid_puts.select(
        *AIRPORT_CELL_KEY,
        *PUT_ORDER,
        strip_whitespace("cell_value").alias("cell_value"),
    )
    put_batch = snapshot(
        stripped.distinct(), low=F.min("put_seq"), high=F.max("put_seq")
    )
    latest_puts = _get_latest_puts(put_batch.rows)

    def upsert() -> None:
        affected_buckets = airports.partitions_of(put_batch.rows)
        with airports.bucketed(affected_buckets) as stored:
            airports.replace_partitions(
                _merge_attribute_writes(stored, latest_puts),
                affected_buckets,
                shuffle=False,
            )

    run_concurrently(
        warehouse.spark, upsert, lambda: _log_new_puts(put_batch, warehouse)
    )

    n_written = " + ".join(
        f"INT({name}_put IS NOT NULL)" for name in AIRPORT_ATTRIBUTES
    )
    upsert_stats = latest_puts.join(
        before.selectExpr("iata", "TRUE AS was_stored"), "iata", "left"
    ).selectExpr("iata", f"{n_written} AS n_written", "was_stored IS NULL AS is_new")
    current = airports.read().select(*AIRPORT_COLUMNS)
    return current.join(upsert_stats, "iata", "left").fillna(
        {"n_written": 0, "is_new": False}
    )


def with_history_columns(airports: DataFrame) -> DataFrame:
    """Ensure each row has ``first_put_at`` and ``loaded``, its original attributes (null if a put inserted the row)."""
    attributes = F.struct(*AIRPORT_ATTRIBUTES)
    if "loaded" not in airports.columns:
        return airports.withColumns(
            {"loaded": attributes, "first_put_at": F.lit(None).cast("timestamp_ntz")}
        )
    return airports.withColumn(
        "loaded",
        F.when(F.isnull("first_put_at"), attributes).otherwise(F.col("loaded")),
    )


def _overwrite_airports(rows: DataFrame, n_records: int, warehouse: Warehouse) -> None:
    warehouse.table("airports", n_records).replace(rows)
    write_log = warehouse.table("airport_writes")
    if write_log.exists():
        write_log.replace(write_log.read([]))


def _merge_attribute_writes(stored: DataFrame, latest_puts: DataFrame) -> DataFrame:
    write_columns = {
        f"{name}_write": F.col(f"{name}_put") for name in AIRPORT_ATTRIBUTES
    }
    write_columns |= {
        name: F.greatest(put, name)
        for name, put in write_columns.items()
        if name in stored.columns
    }
    merged = (
        with_history_columns(stored)
        .join(latest_puts, "iata", "full")
        .withColumns(write_columns)
    )
    return merged.selectExpr(
        "iata",
        *(
            f"IF({name}_write IS NULL, {name}, {name}_write.cell_value) AS {name}"
            for name in AIRPORT_ATTRIBUTES
        ),
        "coalesce(repaired, FALSE) AS repaired",
        *LINE_KEY,
        *write_columns,
        "loaded",
        "least(first_put_at, earliest) AS first_put_at",
    )


def _get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return one row per code with its ``earliest`` put time and each attribute's latest put as ``<attribute>_put``.

    The result is materialized so that a join repartitions it to match the buckets instead of shuffling the buckets.
    """
    latest_put_aggregates = [
        F.expr(
            f"max(IF(qualifier = '{name}', struct(put_at, put_seq, cell_value), NULL)) AS {name}_put"
        )
        for name in AIRPORT_ATTRIBUTES
    ]
    return snapshot(
        puts.groupBy("iata").agg(
            *latest_put_aggregates, F.min("put_at").alias("earliest")
        )
    ).rows


def _log_new_puts(put_batch: Snapshot, warehouse: Warehouse) -> None:
    """Append puts that are not yet logged, scanning only the batch's ``put_seq`` range of the log."""
    write_log = warehouse.table("airport_writes", put_batch.n_rows)
    if write_log.exists():
        logged = write_log.read().filter(
            F.col("put_seq").between(
                put_batch.metrics["low"], put_batch.metrics["high"]
            )
        )
        put_batch = snapshot(
            put_batch.rows.join(logged, [*AIRPORT_CELL_KEY, *PUT_ORDER], "left_anti")
        )
    if put_batch.n_rows:
        write_log.append(put_batch.rows)
