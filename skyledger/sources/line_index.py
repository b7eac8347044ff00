"""A sparse index of text files that stores the line count and first line number of each input split.

Generated row IDs are consecutive within a split, so a per-split offset converts them to line numbers. This only holds
if later scans produce the same splits. The index therefore pins the settings that control split boundaries, and
validates every line against its split's row ID range. The text itself is never copied.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import bind_to_session
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.session import clone_session
from skyledger.sources.folders import Folder
from skyledger.sources.text_files import file_name, scan_files

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SETTINGS = [
    f"spark.sql.files.{name}" for name in ("maxPartitionBytes", "openCostInBytes")
]
_LAYOUT_FILE = "_layout.json"
_SPLIT_KEY = ["url", "split"]
_FILE_CHANGED_MESSAGE = "has changed since its lines were counted"
# The low bits of monotonically_increasing_id() hold the row index in a partition. The rest hold the partition ID.
_ROW_BITS = 33


@dataclass(frozen=True)
class _ScanLayout:
    """The files and settings needed to repeat a scan with identical partitioning."""

    folder: str
    names: Sequence[str]
    line_end: str | None
    settings: dict[str, str | None]

    def scan(self, spark: SparkSession) -> DataFrame:
        return scan_files(
            clone_session(spark, self.settings), self.folder, self.names, self.line_end
        ).selectExpr(
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split",
            "_metadata.file_size AS n_bytes",
            "unix_millis(_metadata.file_modification_time) AS modified",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )


class LineIndex:
    """An index for numbering the lines of text files and looking up lines by number."""

    def __init__(self, layout: _ScanLayout, text: DataFrame, splits: Snapshot):
        self._layout = layout
        self._text = text
        self._splits = splits
        self._spark = splits.rows.sparkSession

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        folder: str,
        names: Collection[str],
        line_sep: str | None = None,
    ) -> LineIndex:
        """Build the index by counting lines in a single scan that shuffles one row per split."""
        settings = {key: spark.conf.get(key) for key in _SPLIT_SETTINGS} | {
            "spark.sql.files.maxPartitionNum": None
        }
        settings[_MIN_PARTITIONS_SETTING] = spark.conf.get(
            _MIN_PARTITIONS_SETTING, None
        ) or str(spark.sparkContext.defaultParallelism)
        layout = _ScanLayout(
            Folder(spark, folder).url(), sorted(names), line_sep, settings
        )
        text_df = layout.scan(spark)

        counts_df = text_df.groupBy(*_SPLIT_KEY, "n_bytes", "modified").agg(
            F.count("*").alias("n_lines"), F.min("row_id").alias("first_id")
        )
        last_line = (
            F.sum("n_lines")
            .over(Window.partitionBy("url").orderBy("split"))
            .alias("last_line")
        )
        splits_df = counts_df.select("*", file_name(spark, folder, "url"), last_line)
        return cls(
            layout,
            text_df,
            snapshot(
                splits_df.withColumn("first_line", F.expr("last_line - n_lines + 1"))
            ),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self._splits.rows.hint("rebalance").write.parquet(path)
        Folder(self._spark, path).publish_text(
            _LAYOUT_FILE, json.dumps(asdict(self._layout))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, folder: str) -> LineIndex:
        """Load a saved index, checking that it was built for ``folder``."""
        layout = _ScanLayout(**json.loads(Folder(spark, path).read_text(_LAYOUT_FILE)))
        if layout.folder != Folder(spark, folder).url():
            raise ValueError(f"{path} is an index of {layout.folder}")
        return cls(layout, layout.scan(spark), snapshot(spark.read.parquet(path)))

    def files(self) -> DataFrame:
        """Return the line count and split count of each non-empty file."""
        by_file = self._splits.rows.groupBy("file_name")
        return by_file.agg(
            F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_splits")
        )

    def lines(self) -> DataFrame:
        """Return all lines as ``(file_name, position, line)``. Each action re-reads the source files."""
        splits = self._splits.part(
            self._splits.rows.select(
                *_SPLIT_KEY, "file_name", "first_id", "first_line", "n_lines"
            )
        )
        offset = F.col("row_id") - F.col("first_id")
        position = F.when(
            (offset >= 0) & (offset < F.col("n_lines")), F.col("first_line") + offset
        )
        validated_position = position.otherwise(
            F.raise_error(F.concat("url", F.lit(f" {_FILE_CHANGED_MESSAGE}")))
        )
        joined_df = lookup_join(
            bind_to_session(
                self._spark, self._text.select(*_SPLIT_KEY, "row_id", "line")
            ),
            splits,
            _SPLIT_KEY,
        )
        return joined_df.select(
            "file_name", validated_position.alias("position"), "line"
        )

    def fetch(self, name: str, line_numbers: Collection[int]) -> DataFrame:
        """Return ``line_no`` and ``line`` for the requested lines that exist, scanning only their partitions."""
        if name not in self._layout.names:
            raise FileNotFoundError(f"{name} is not in the index")
        splits_df = self._splits.rows.filter(F.col("file_name") == name)
        n_bytes, modified_ms = Folder(self._spark, self._layout.folder).stamp(name)
        if (
            n_bytes
            and splits_df.filter(
                (splits_df.n_bytes == n_bytes) & (splits_df.modified == modified_ms)
            ).isEmpty()
        ):
            raise ValueError(f"{name} {_FILE_CHANGED_MESSAGE}")

        requested_df = splits_df.withColumn(
            "line_no", F.explode(F.lit(list(set(line_numbers))).cast("array<bigint>"))
        )
        matched_df = requested_df.filter("line_no BETWEEN first_line AND last_line")
        line_no_by_key = dict(
            matched_df.selectExpr(
                "(url, split, first_id + line_no - first_line AS row_id)", "line_no"
            ).collect()
        )
        text_by_key = self._read_rows([key.row_id for key in line_no_by_key])
        if text_by_key.keys() != line_no_by_key.keys():
            raise ValueError(f"One of the indexed files {_FILE_CHANGED_MESSAGE}")
        return self._spark.createDataFrame(
            [(line_no_by_key[key], text_by_key[key]) for key in line_no_by_key],
            "line_no bigint, line string",
        )

    def _read_rows(self, row_ids: list[int]) -> dict[tuple, str]:
        rdd = (
            self._text.filter(F.col("row_id").isin(row_ids))
            .select(F.struct(*_SPLIT_KEY, "row_id"), "line")
            .rdd
        )
        partition_ids = sorted(
            {row_id >> _ROW_BITS for row_id in row_ids}
            & set(range(rdd.getNumPartitions()))
        )
        # Use runJob because a DataFrame action would scan every partition.
        return (
            dict(self._spark.sparkContext.runJob(rdd, iter, partition_ids))
            if partition_ids
            else {}
        )
