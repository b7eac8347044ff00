"""Versioned Parquet tables. Each commit writes new data folders, then publishes a manifest of the active ones.

Overwriting Parquet in place loses data if a job fails mid-write, and a job cannot read the path it overwrites. With
manifests, a failed job leaves the previous version intact, and a DataFrame that was read earlier stays valid::

    <table>/data/write=v<version>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/0000000001.json

Reads are plain scans of the listed folders; any merge logic is up to the jobs. Concurrent writers are not supported.
This module never deletes files: a retention job may remove the ``stale_folders`` and all manifests but the latest.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.projections import create_empty_df
from skyledger.scratch import NO_SUCCESS_FILE_OPTIONS
from skyledger.sources.folders import Folder


class Batch(NamedTuple):
    """Identifies an input batch for idempotent writes. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """The manifest of a table after ``number`` commits."""

    number: int = 0
    buckets: int | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table, optionally partitioned by the integer column ``partition_by``.

    Partitions can be read and overwritten independently. Files are sorted by ``sort_by``, so that Parquet statistics
    let a lookup skip most of a partition. With ``spread_by``, files are also range-partitioned on ``sort_by``, and the
    ``spread_by`` columns split any skewed key that is too large for one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partitioning = [partition_by] if partition_by else []
        self._sort_by = list(sort_by)
        self._spread_by = list(spread_by)
        self._versions = Folder(spark, f"{self.path}/versions")

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def progress(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        return self._current().progress

    def has_taken(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self.progress().get(batch.source, -1) >= batch.number

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        schema, folders = self._contents(self._current(), partitions)
        return self._scan(schema, folders)

    def partitions(self, min_writes: int = 1) -> list[int]:
        """List the partitions that contain data from at least ``min_writes`` separate writes."""
        write_counts = Counter(map(partition_of, self._current().folders))
        return sorted(
            partition
            for partition in write_counts
            if write_counts[partition] >= min_writes
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """List the target partitions of ``rows``. The result size is bounded by the date range or the bucket count."""
        partitioned_df, _ = self._placed(rows, self._current())
        return sorted(
            row[0]
            for row in partitioned_df.select(*self._partitioning).distinct().collect()
        )

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``, discarding all existing partitions and batch progress."""
        self._publish(rows, Version(self.version()), batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows``, unless ``batch`` has already been committed."""
        self.replace_partitions(rows, [], batch)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None,
        batch: Batch | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Drop the given partitions (all if None) and append ``rows``, unless ``batch`` has already been committed.

        Pass ``shuffle=False`` if ``rows`` is already partitioned to match the output file layout.
        """
        if batch and self.has_taken(batch):
            return
        base = self._current()
        if partitions is None:
            base = Version(base.number, progress=base.progress)
        elif partitions:
            base = replace(
                base,
                folders=[
                    name
                    for name in base.folders
                    if partition_of(name) not in partitions
                ],
            )
        self._publish(rows, base, batch, shuffle)

    def stale_folders(self) -> list[str]:
        """List data folders not referenced by the current version. Call only while no job is writing to the table."""
        all_folders = [
            folder
            for write_dir in Folder(self.spark, f"{self.path}/data").names()
            for folder in self._list(write_dir)
        ]
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(set(all_folders) - set(self._current().folders))
        ]

    def _current(self) -> Version:
        manifest_name = self._versions.last_name("[0-9]*.json")
        if not manifest_name:
            return Version()
        manifest = json.loads(self._versions.read_text(manifest_name))
        return Version(
            *(manifest[version_field.name] for version_field in fields(Version))
        )

    def _contents(
        self, version: Version, partitions: Collection[int] | None
    ) -> tuple[StructType, list[str]]:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        folders = [
            name
            for name in version.folders
            if partitions is None or partition_of(name) in partitions
        ]
        return StructType.fromJson(version.schema), folders

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{name}" for name in folders)
        ).selectExpr(*schema.names)

    def _publish(
        self, rows: DataFrame, base: Version, batch: Batch | None, shuffle: bool = True
    ) -> None:
        partitioned_df, base = self._placed(rows, base)
        sort_cols = [*self._partitioning, *self._sort_by]
        if shuffle and self._spread_by:
            partitioned_df = partitioned_df.repartitionByRange(
                *sort_cols, *self._spread_by
            )
        elif shuffle and self._sort_by:
            # Rebalance to split large partitions across tasks and coalesce small ones into full-size files.
            partitioned_df = partitioned_df.hint("rebalance", *self._partitioning)
        write_dir = f"write=v{base.number + 1}-{uuid.uuid4().hex}"
        self._write(
            (
                partitioned_df.sortWithinPartitions(*sort_cols)
                if self._sort_by
                else partitioned_df
            ),
            f"{self.path}/data/{write_dir}",
            base,
        )
        version = replace(
            base,
            number=base.number + 1,
            schema=rows.schema.jsonValue(),
            folders=base.folders + self._list(write_dir),
            progress=base.progress | ({batch.source: batch.number} if batch else {}),
        )
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _placed(self, rows: DataFrame, version: Version) -> tuple[DataFrame, Version]:
        """Return ``rows`` with its partition columns, and the version that records how they were derived."""
        return rows, version

    def _write(self, rows: DataFrame, path: str, version: Version) -> None:
        rows.write.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(
            self._partitioning
        ).parquet(path)

    def _list(self, write_dir: str) -> list[str]:
        if not self._partitioning:
            return [write_dir]
        partition_dirs = Folder(self.spark, f"{self.path}/data/{write_dir}").names(
            f"{self._partitioning[0]}=*"
        )
        return [f"{write_dir}/{name}" for name in partition_dirs]


def partition_of(folder: str) -> int:
    """Parse the partition value from the end of a partition folder's name."""
    return int(folder.rpartition("=")[2])
