"""Track which flight files are loaded in a warehouse, and stage their parsed lines.

Files are parsed into ``staged_flight_lines`` in steps. A step is committed once its files are recorded in
``loaded_files``; an interrupted step is overwritten by the next. Withdrawing files is also a step. Staged lines are
retained because they are the only source for restoring an overwritten record.

Overwriting the flights table starts a new *generation* and invalidates all earlier ones. Each table derived from the
files checkpoints the generation and step it has processed, so its pending changes can always be determined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import Batch, Table
from skyledger.sources.warehouse import Warehouse

_GENERATION, _TRIAL = "generation", "trial"
# Marks a table built from files that the ledger does not track. Such a table cannot be updated incrementally.
UNTRACKED_FILES_BATCH = Batch(f"{_GENERATION} 0")


class LedgerEntry(NamedTuple):
    """A file with its load step, its withdrawal step (if any) and the months in which it has flights."""

    file_name: str
    step: int
    withdrawn_step: int | None
    months: Sequence[int]

    def counts_after(self, step: int) -> bool:
        """Return whether this file was loaded and not withdrawn once ``step`` had completed."""
        return self.step <= step and (
            self.withdrawn_step is None or step < self.withdrawn_step
        )


class PendingFileChanges(NamedTuple):
    """File additions and removals that have not yet been applied to a table."""

    added: list[LedgerEntry]
    removed: list[LedgerEntry]


class LedgerState(NamedTuple):
    """A snapshot of the ledger at ``position``. With one entry per file, it is comparable to a scan's file listing."""

    position: Batch
    entries: list[LedgerEntry]

    def live(self) -> list[LedgerEntry]:
        """Return the entries for files that have not been withdrawn."""
        return [entry for entry in self.entries if entry.withdrawn_step is None]

    def changes_for(self, table: Table) -> PendingFileChanges | None:
        """Return the pending changes for ``table``, or None if it needs a rebuild (missing or from another generation)."""
        progress = table.progress()
        if not table.exists() or any(
            _parse_source_kind(source) and source != self.position.source
            for source in progress
        ):
            return None
        applied_step = progress.get(self.position.source, 0)
        latest_step = self.position.number
        changed = [
            entry
            for entry in self.entries
            if entry.counts_after(applied_step) != entry.counts_after(latest_step)
        ]
        return PendingFileChanges(
            *(
                [entry for entry in changed if entry.counts_after(step)]
                for step in (latest_step, applied_step)
            )
        )


class FileLedger:
    """Tracks the flight files loaded into a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._staged = warehouse.table("staged_flight_lines")
        self._files = warehouse.table("loaded_files")

    def position(self) -> Batch | None:
        """Return the current generation and its latest step, or None if no generation has started."""
        return next(
            (Batch(*checkpoint) for checkpoint in self._files.progress().items()), None
        )

    def is_open(self) -> bool:
        """Whether files can be added. That takes a generation, and one that is more than a trial."""
        position = self.position()
        return (
            position is not None and _parse_source_kind(position.source) == _GENERATION
        )

    def state(self) -> LedgerState:
        """Return the current position and entries. The ledger must be open."""
        if not self.is_open():
            raise FileNotFoundError(
                f"No flight file has been loaded in full, according to {self._files.path}"
            )
        entries = self._files.read().select(*LedgerEntry._fields).collect()
        return LedgerState(self.position(), [LedgerEntry(*entry) for entry in entries])

    def counts(self) -> DataFrame:
        """Return ``n_lines`` and ``n_rejected`` for each file that has not been withdrawn."""
        return (
            self._files.read()
            .filter("withdrawn_step IS NULL")
            .select("file_name", "n_lines", "n_rejected")
        )

    def begin(
        self, validated: DataFrame, files: DataFrame, trial: bool = False
    ) -> DataFrame:
        """Start a generation with the ``validated`` lines of each ``file_name`` in ``files``; return the staged lines."""
        step = self._files.version() + 1
        position = Batch(f"{_TRIAL if trial else _GENERATION} {step}", step)
        staged = self._stage(validated, position)
        self._files.replace(_build_ledger_entries(staged, files, position), position)
        self._drop_steps_before(step)
        return staged

    def add(self, validated: DataFrame, files: DataFrame) -> None:
        """Add files as the next step of the open generation, or start a new generation if none is open."""
        if not self.is_open():
            self.begin(validated, files)
            return
        position = self._next_position()
        self._files.append(
            _build_ledger_entries(self._stage(validated, position), files, position),
            position,
        )

    def withdraw(self, file_names: Collection[str]) -> None:
        """Mark files as withdrawn, skipping any that already are. Raise ``FileNotFoundError`` if one was never loaded."""
        state = self.state()
        if unknown_files := set(file_names) - {
            entry.file_name for entry in state.entries
        }:
            raise FileNotFoundError(
                f"These files have not been loaded: {', '.join(sorted(unknown_files))}"
            )
        if any(entry.file_name in file_names for entry in state.live()):
            position = self._next_position()
            step = F.coalesce(
                "withdrawn_step",
                F.when(F.col("file_name").isin(list(file_names)), position.number),
            )
            self._files.replace_partitions(
                self._files.read().withColumn("withdrawn_step", step), None, position
            )

    def forget(self) -> None:
        """Reset the ledger to an empty generation before the flights are overwritten from a non-file source."""
        step = self._files.version() + 1
        self._files.replace(
            self._files.read().limit(0), Batch(f"{_GENERATION} {step}", step)
        )
        self._drop_steps_before(step)

    def lines(
        self, selected_entries: Iterable[LedgerEntry], state: LedgerState
    ) -> DataFrame:
        """Return the staged lines for the selected entries, reading only their step partitions."""
        files_by_step = defaultdict(set)
        for entry in selected_entries:
            files_by_step[entry.step].add(entry.file_name)
        rows = self._staged.read(files_by_step).filter(
            F.col("generation") == _parse_generation(state.position)
        )
        for step in {
            entry.step
            for entry in state.entries
            if entry.file_name not in files_by_step.get(entry.step, ())
        }:
            if step in files_by_step:
                rows = rows.filter(
                    (F.col("step") != step)
                    | F.col("file_name").isin(files_by_step[step])
                )
        return rows.drop("generation", "step")

    def _next_position(self) -> Batch:
        return Batch(self.position().source, self._files.version() + 1)

    def _stage(self, validated: DataFrame, position: Batch) -> DataFrame:
        metadata_columns = {
            "generation": F.lit(_parse_generation(position)),
            "step": F.lit(position.number),
        }
        self._staged.replace_partitions(
            validated.withColumns(metadata_columns), [position.number]
        )
        return self._staged.read([position.number]).drop(*metadata_columns)

    def _drop_steps_before(self, min_step: int) -> None:
        if stale_steps := [
            step for step in self._staged.partitions() if step < min_step
        ]:
            self._staged.replace_partitions(self._staged.read([]), stale_steps)


def is_trial_only(table: Table) -> bool:
    """Return whether the table was written by a trial load and nothing has been added since."""
    return list(map(_parse_source_kind, table.progress())) == [_TRIAL]


def _build_ledger_entries(
    staged: DataFrame, files: DataFrame, position: Batch
) -> DataFrame:
    """Build one ledger row per file, including files with no data lines."""
    lines = staged.selectExpr(
        "file_name",
        "position",
        "reason",
        "IF(reason IS NULL, year * 100 + month, NULL) AS ym",
    )
    by_file = lines.unionByName(
        files.select("file_name"), allowMissingColumns=True
    ).groupBy("file_name")
    return by_file.agg(
        F.count("position").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        F.collect_set("ym").alias("months"),
        F.lit(_parse_generation(position)).alias("generation"),
        F.lit(position.number).alias("step"),
        F.lit(None).cast("int").alias("withdrawn_step"),
    )


def _parse_source_kind(source: str) -> str | None:
    kind, _, number = source.partition(" ")
    return kind if kind in (_GENERATION, _TRIAL) and number.isdigit() else None


def _parse_generation(position: Batch) -> int:
    return int(position.source.partition(" ")[2])
