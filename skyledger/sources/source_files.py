"""Batches of mixed CSV source files, classified by header rather than by file name."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.projections import create_literal_df
from skyledger.schemas import (
    AIRPORT_COLUMNS,
    CARRIER_COLUMNS,
    HEADER_NAMES,
    PLANE_COLUMNS,
    RAW_FLIGHT_KEY,
)
from skyledger.sources.flight_csv import flight_fields
from skyledger.sources.lines import get_file_headers, read_files, read_file_heads
from skyledger.sources.quoting import Quoting, unquoted_fields
from skyledger.sources.text_files import list_hidden_csv_files, list_files

UNCLASSIFIED = "unclaimed"


class SourceFiles:
    """Classifies a line table's files as ``airports``, ``flights``, ``carriers``, ``planes`` or ``UNCLASSIFIED``.

    If ``kind`` is given, it applies to every file and headers are not inspected. The driver holds one entry per file,
    no more than the file listing Spark holds for any scan.
    """

    def __init__(self, lines: DataFrame, kind: str | None = None):
        self._spark = lines.sparkSession
        self._given = lines
        if kind:
            self._kinds = dict(
                lines.select("file_name", F.lit(kind)).distinct().collect()
            )
        else:
            self._kinds = dict(
                get_file_headers(lines)
                .select("file_name", _infer_file_kind(lines))
                .collect()
            )

    def names(self, kind: str) -> list[str]:
        """Return the names of all files of the given kind, in load order."""
        return sorted(
            name for name, file_kind in self._kinds.items() if file_kind == kind
        )

    def require(self, *kinds: str) -> SourceFiles:
        """Raise if any of ``kinds`` has no files, so a wrong input path cannot overwrite a table with empty data."""
        for kind in kinds:
            if not self.names(kind):
                raise FileNotFoundError(f"No file has the header of {kind}")
        return self

    def lines(self, kind: str) -> DataFrame:
        """Return the lines of all files of the given kind."""
        return self._given.filter(F.col("file_name").isin(self.names(kind)))

    def parsed(
        self, names: Collection[str], parser: Callable[..., DataFrame]
    ) -> DataFrame:
        """Parse the given files with ``parser``, which may receive their ``headers`` as a separate argument."""
        return parser(self._given.filter(F.col("file_name").isin(list(names))))

    def listing(self) -> DataFrame:
        """Return each ``file_name`` with its ``kind``."""
        entries_df = create_literal_df(
            self._spark,
            "entry",
            (f"{kind} {name}" for name, kind in self._kinds.items()),
        )
        return entries_df.selectExpr(
            "split(entry, ' ', 2)[1] AS file_name", "split(entry, ' ', 2)[0] AS kind"
        )


class NamedFiles(SourceFiles):
    """An explicit list of files in a directory. Only headers are read eagerly; the data is read in place on demand."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Collection[str],
        quoting: Quoting = Quoting.NONE,
    ):
        self._headers = read_file_heads(spark, folder, names, 1, quoting)
        super().__init__(self._headers)
        # Empty files have no header, so they default to unclassified.
        self._kinds = dict.fromkeys(names, UNCLASSIFIED) | self._kinds
        self._folder = folder
        self._quoting = quoting
        self._read: dict[str, DataFrame] = {}

    def lines(self, kind: str) -> DataFrame:
        if kind not in self._read:
            self._read[kind] = read_files(
                self._spark, self._folder, self.names(kind), self._quoting
            )
        return self._read[kind]

    def parsed(
        self, names: Collection[str], parser: Callable[..., DataFrame]
    ) -> DataFrame:
        lines = read_files(self._spark, self._folder, names, self._quoting)
        return parser(lines.filter("position > 1"), headers=self._headers)


class SourceFolder(NamedFiles):
    """The matching files in a directory and its subdirectories, except those listed in ``exclude``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = "*",
        exclude: Collection[str] = (),
        quoting: Quoting = Quoting.NONE,
    ):
        super().__init__(
            spark,
            folder,
            sorted(set(list_files(spark, folder, pattern)) - set(exclude)),
            quoting,
        )
        # Spark does not read hidden files, so list them as unclassified.
        self._kinds = (
            dict.fromkeys(list_hidden_csv_files(spark, folder), UNCLASSIFIED)
            | self._kinds
        )


def _infer_file_kind(lines: DataFrame) -> Column:
    def has_columns(header_fields: Column, required_columns: list[str]) -> Column:
        return F.size(F.array_except(F.lit(required_columns), header_fields)) == 0

    header = unquoted_fields()
    return (
        F.when(
            has_columns(header, AIRPORT_COLUMNS)
            & (F.size(header) == len(AIRPORT_COLUMNS)),
            "airports",
        )
        .when(
            has_columns(
                flight_fields(lines),
                [HEADER_NAMES[column] for column in RAW_FLIGHT_KEY],
            ),
            "flights",
        )
        .when(has_columns(header, CARRIER_COLUMNS), "carriers")
        .when(has_columns(header, PLANE_COLUMNS), "planes")
        .otherwise(UNCLASSIFIED)
    )
