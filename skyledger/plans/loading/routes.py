"""The ``routes`` table and the ``route_totals`` aggregates used to refresh it without rereading old records.

Totals are additive, so changes are appended as deltas. A small incremental batch also appends its routes, re-ranked
and tagged with a ``batch_no``; the rows with a route's highest ``batch_no`` are its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.operators.versions import filter_latest_batch
from skyledger.plans.loading.ledger import UNTRACKED_FILES_BATCH, FileLedger
from skyledger.plans.loading.registers import (
    write_named_routes,
    enrich_routes_from_warehouse,
)
from skyledger.plans.routes.summary import (
    SOURCE_COLUMNS,
    net_totals,
    route_totals,
    summarize_totals,
)
from skyledger.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY
from skyledger.sources.flight_csv import parse_flight_lines, filter_well_formed_records
from skyledger.sources.tables import Batch, Table
from skyledger.sources.warehouse import Warehouse


def load_route_files(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the routes from the well-formed flight lines. The next update rebuilds them from the ledger's files."""
    records = filter_well_formed_records(parse_flight_lines(lines, SOURCE_COLUMNS))
    return _overwrite_routes(records, lines.count(), UNTRACKED_FILES_BATCH, warehouse)


def write_routes(legs: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite all routes and ranks from ``legs``, which is assumed to cover every file loaded so far."""
    return _overwrite_routes(
        legs, legs.count(), FileLedger(warehouse).position(), warehouse
    )


def add_to_routes(legs: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    """Aggregate new records, appending only their totals and the affected routes. Idempotent per ``batch``."""
    if warehouse.table("routes").has_taken(batch):
        return
    delta = snapshot(route_totals(legs))
    warehouse.table("route_totals", delta.n_rows).append(delta.rows, batch)
    for table, ranked in _rerank_routes(_get_distinct_routes(delta), warehouse):
        table.append(ranked.withColumn("batch_no", F.lit(table.version() + 1)), batch)


def rewrite_changed_routes(delta: Snapshot, batch: Batch, warehouse: Warehouse) -> None:
    """Rewrite the route buckets affected by a ``delta`` to the totals, dropping routes with no remaining records."""
    changed_routes = _get_distinct_routes(delta)
    for table, ranked in _rerank_routes(changed_routes, warehouse):
        affected_buckets = table.partitions_of(changed_routes.rows)
        unchanged = lookup_join(
            table.read(affected_buckets), changed_routes, ROUTE_KEY, "left_anti"
        )
        table.replace_partitions(
            unchanged.unionByName(ranked, allowMissingColumns=True),
            affected_buckets,
            batch,
        )


def newest_routes(rows: DataFrame) -> DataFrame:
    """Return the rows from each route's latest batch. ``rows`` must include all stored rows of the routes it covers."""
    if "batch_no" not in rows.columns:
        return rows
    return filter_latest_batch(
        rows, rows.filter("batch_no IS NOT NULL"), ROUTE_KEY
    ).drop("batch_no")


def fold_routes(warehouse: Warehouse) -> None:
    """Compact the totals and routes tables: merge deltas, drop superseded rows and rebucket for the current size."""
    for name, compact in {
        "route_totals": net_totals,
        "named_routes": newest_routes,
        "routes": newest_routes,
    }.items():
        if warehouse.table(name).partitions(min_writes=2):
            rows = warehouse.table(name).read()
            warehouse.table(name, rows.count()).replace_partitions(compact(rows), None)


def with_previous_rank(routes: DataFrame, previous_routes: DataFrame) -> DataFrame:
    """Add each carrier's rank from an earlier version of the table, or null if the carrier is new to the route."""
    ranks = previous_routes.select(
        *ROUTE_CARRIER_KEY, F.col("carrier_rank").alias("previous_rank")
    )
    return routes.join(ranks, ROUTE_CARRIER_KEY, "left")


def _overwrite_routes(
    legs: DataFrame, n_records: int, batch: Batch | None, warehouse: Warehouse
) -> Table:
    totals = warehouse.table("route_totals", n_records)
    write_metrics = Observation()
    totals.replace(
        route_totals(legs).observe(write_metrics, F.count("*").alias("n_rows")), batch
    )
    routes = warehouse.table(
        "routes", write_metrics.get["n_rows"] if totals.partitions() else 0
    )
    if warehouse.table("named_routes").exists():
        write_named_routes(warehouse)
    routes.replace(summarize_totals(totals.read()), batch)
    return routes


def _get_distinct_routes(totals: Snapshot) -> Snapshot:
    return totals.part(totals.rows.select(*ROUTE_KEY).distinct())


def _rerank_routes(
    route_keys: Snapshot, warehouse: Warehouse
) -> list[tuple[Table, DataFrame]]:
    """Return (table, re-ranked rows) pairs for ``route_keys``. ``routes`` is last, as it marks a batch as complete."""
    totals = warehouse.table("route_totals")
    named_routes = warehouse.table("named_routes")
    current_totals = net_totals(
        lookup_join(
            totals.read(totals.partitions_of(route_keys.rows)),
            route_keys,
            ROUTE_KEY,
            "left_semi",
        )
    )
    enriched_updates = (
        [(named_routes, enrich_routes_from_warehouse(current_totals, warehouse))]
        if named_routes.exists()
        else []
    )
    return [
        *enriched_updates,
        (
            warehouse.table("routes", route_keys.n_rows),
            summarize_totals(current_totals),
        ),
    ]
