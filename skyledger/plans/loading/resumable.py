"""Incremental loading and withdrawal of flight files, resumable after an interruption at any point.

A run first updates the ledger, then syncs the flights, quarantine and routes tables with it. Each table applies its
pending changes in one write, so a month partition is rewritten once per run rather than once per step. The result
matches a full load of the files in the ledger, regardless of the order in which files were added or withdrawn.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.projections import create_literal_df
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.plans.loading import flights, routes
from skyledger.plans.loading.ledger import (
    PendingFileChanges,
    LedgerEntry,
    FileLedger,
    LedgerState,
)
from skyledger.plans.routes.summary import negate_totals, route_totals
from skyledger.sources.flight_csv import filter_well_formed_records
from skyledger.sources.source_files import SourceFiles
from skyledger.sources.warehouse import Warehouse

FILES_PER_STEP = 500


class ResumableFlightLoad:
    """Loads each file exactly once across runs, skipping files already ingested by a full load."""

    def __init__(self, warehouse: Warehouse, files_per_step: int = FILES_PER_STEP):
        if files_per_step < 1:
            raise ValueError(f"A step needs at least one file, not {files_per_step}")
        self._warehouse = warehouse
        self._files_per_step = files_per_step
        self._ledger = FileLedger(warehouse)

    def run(self, source: SourceFiles | DataFrame) -> None:
        """Stage the unprocessed files in ``source`` (flight files or a line table), then publish pending changes."""
        self.stage(source)
        self.publish()

    def withdraw(self, file_names: list[str]) -> None:
        """Roll back loaded files: delete their flights and restore the records they overwrote.

        The file names no longer count as processed, so the next run loads any files it finds with those names.
        """
        self._ledger.withdraw(file_names)
        self.publish()

    def finished_files(self) -> list[str]:
        """Return the names of the processed files, which do not need to be read again."""
        return (
            sorted(entry.file_name for entry in self._ledger.state().live())
            if self._ledger.is_open()
            else []
        )

    def stage(
        self, source: SourceFiles | DataFrame, max_steps: int | None = None
    ) -> None:
        """Parse and stage unprocessed files in name order, stopping after ``max_steps`` if given."""
        files = (
            source
            if isinstance(source, SourceFiles)
            else SourceFiles(source, "flights")
        )
        pending = sorted(set(files.names("flights")) - set(self.finished_files()))
        steps = [
            pending[i : i + self._files_per_step]
            for i in range(0, len(pending), self._files_per_step)
        ]
        # Run the first step even with no files, so that all tables get created.
        if not steps and not self._ledger.is_open():
            steps = [[]]
        for file_names in steps[:max_steps]:
            file_names_df = create_literal_df(
                self._warehouse.spark, "file_name", file_names
            )
            self._ledger.add(
                files.parsed(file_names, flights.check_lines), file_names_df
            )

    def publish(self) -> None:
        """Sync the tables to the last completed step, skipping those that are already up to date."""
        state = self._ledger.state()
        updates = {
            "flight_line_quarantine": self._quarantine,
            "flights": self._flights,
            "routes": self._routes,
        }
        pending = [
            update
            for name, update in updates.items()
            if not self._warehouse.table(name).has_taken(state.position)
        ]
        if pending:
            run_concurrently(
                self._warehouse.spark, *(partial(update, state) for update in pending)
            )

    def report(self) -> DataFrame:
        """Return the counts of rejected, stored and overwritten data lines for each processed file."""
        by_file = flights.read_current_flights(
            self._warehouse.table("flights")
        ).groupBy("file_name")
        counts = self._ledger.counts().join(
            by_file.agg(F.count("*").alias("n_stored")), "file_name", "left"
        )
        return counts.fillna({"n_stored": 0}).withColumn(
            "n_overwritten", F.expr("n_lines - n_rejected - n_stored")
        )

    def _quarantine(self, state: LedgerState) -> None:
        table = self._warehouse.table("flight_line_quarantine")
        changes = state.changes_for(table)
        rejected = flights.get_rejected_lines(
            self._ledger.lines(changes.added if changes else state.live(), state)
        )
        if changes is None:
            table.replace(rejected, state.position)
        elif changes.removed:
            retained = table.read().filter(
                ~F.col("file_name").isin([entry.file_name for entry in changes.removed])
            )
            table.replace_partitions(
                retained.unionByName(rejected), None, state.position
            )
        else:
            table.append(rejected, state.position)

    def _flights(self, state: LedgerState) -> None:
        def read_rows(entries: list[LedgerEntry]) -> DataFrame:
            return flights.to_flight_rows(
                flights.get_accepted_lines(self._ledger.lines(entries, state))
            )

        table = self._warehouse.table("flights")
        changes = state.changes_for(table)
        if changes is None:
            table.replace(
                flights.deduplicate_flight_rows(read_rows(state.live())), state.position
            )
            return
        upsert_months, rebuild_months = (
            {month for entry in entries for month in entry.months}
            for entries in changes
        )
        needs_rebuild = F.col("ym").isin(rebuild_months)
        df = table.read(upsert_months - rebuild_months).unionByName(
            read_rows(changes.added).filter(~needs_rebuild)
        )
        if rebuild_months:
            # Rebuild months affected by a withdrawal from the remaining files and the records with no source file.
            candidates = read_rows(
                [
                    entry
                    for entry in state.live()
                    if rebuild_months.intersection(entry.months)
                ]
            ).filter(needs_rebuild)
            df = df.unionByName(candidates).unionByName(
                table.read(rebuild_months).filter("file_name IS NULL")
            )
        table.replace_partitions(
            flights.deduplicate_flight_rows(df),
            upsert_months | rebuild_months,
            state.position,
        )

    def _routes(self, state: LedgerState) -> None:
        def read_records(entries: list[LedgerEntry]) -> DataFrame:
            return filter_well_formed_records(self._ledger.lines(entries, state))

        def compute_delta(changes: PendingFileChanges) -> Snapshot:
            added_totals, removed_totals = (
                route_totals(read_records(entries)) for entries in changes
            )
            return snapshot(added_totals.unionByName(negate_totals(removed_totals)))

        totals = self._warehouse.table("route_totals")
        totals_changes = state.changes_for(totals)
        routes_changes = state.changes_for(self._warehouse.table("routes"))
        if totals_changes is None or routes_changes is None:
            routes.write_routes(read_records(state.live()), self._warehouse)
            return
        # The pending changes differ if an earlier run was interrupted between the two table writes.
        delta = compute_delta(routes_changes)
        totals.append(
            (
                delta
                if totals_changes == routes_changes
                else compute_delta(totals_changes)
            ).rows,
            state.position,
        )
        routes.rewrite_changed_routes(delta, state.position, self._warehouse)
