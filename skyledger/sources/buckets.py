"""Tables optimized for key lookups and joins using Spark bucketing and Parquet Bloom filters."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.scratch import NO_SUCCESS_FILE_OPTIONS
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Table, Version, partition_of

_BUCKET, _KEY_HASH = "bucket", "key_hash"

# Parquet Bloom filters are per column, so composite keys are filtered by their hash. Each row group uses the
# smallest sufficient filter out of eight candidate sizes.
_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_KEY_HASH}": "true",
    f"parquet.bloom.filter.candidates.number#{_KEY_HASH}": "8",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
}


class BucketedTable(Table):
    """A table hash-partitioned on ``bucket_by``. ``buckets`` takes effect when it is created or fully overwritten.

    With ``for_joins``, it is written as a Spark bucketed table. This registers it as an external table in the
    session catalog, only for the duration of a write or join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        bucket_by: Sequence[str],
        buckets: int = 1,
        then_by: Sequence[str] = (),
        for_joins: bool = False,
    ):
        super().__init__(
            spark, path, partition_by=_BUCKET, sort_by=[*bucket_by, *then_by]
        )
        self._bucket_by = list(bucket_by)
        self._buckets = buckets
        self._for_joins = for_joins

    def buckets(self) -> int:
        """Return the current bucket count, or the configured count if the table has not been written yet."""
        return self._current().buckets or self._buckets

    def get(self, **key: str) -> DataFrame:
        """Look up rows by key, reading only the row groups in its bucket that pass the Bloom filter."""
        version = self._current()
        hash_columns = _build_hash_columns(
            [F.lit(key[name]) for name in self._bucket_by], version.buckets or 1
        )
        # The inputs are literals, so Spark evaluates this without launching a job.
        bucket, key_hash = (
            self.spark.sql("VALUES (0)").select(*hash_columns.values()).first()
        )
        schema, folders = self._contents(version, [bucket])
        df = self._scan(schema.add(_KEY_HASH, LongType()), folders)
        for name, value in (key | {_KEY_HASH: key_hash}).items():
            df = df.filter(F.col(name) == value)
        return df.drop(_KEY_HASH)

    @contextmanager
    def bucketed(self, partitions: Collection[int]) -> Iterator[DataFrame]:
        """Yield the given buckets as a DataFrame that joins on the bucket key without a shuffle inside the block."""
        if not self._for_joins:
            raise ValueError(f"{self.path} is not laid out for joins")
        version = self._current()
        schema, folders = self._contents(version, partitions)
        data_url = Folder(self.spark, f"{self.path}/data").url()
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, {_BUCKET} INT) USING parquet"
                f" PARTITIONED BY ({_BUCKET}) CLUSTERED BY ({', '.join(self._bucket_by)})"
                f" INTO {version.buckets} BUCKETS {_location_clause(data_url)}"
            )
            if specs := [
                f"PARTITION ({_BUCKET} = {partition_of(folder)}) {_location_clause(f'{data_url}/{folder}')}"
                for folder in folders
            ]:
                self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(specs)}")
            yield self.spark.table(table_name).drop(_BUCKET)

    def _placed(self, df: DataFrame, version: Version) -> tuple[DataFrame, Version]:
        n_buckets = version.buckets or self._buckets
        return df.withColumns(_build_hash_columns(self._bucket_by, n_buckets)), replace(
            version, buckets=n_buckets
        )

    def _write(self, df: DataFrame, path: str, version: Version) -> None:
        writer = df.write.format("parquet").options(
            path=Folder(self.spark, path).url(), **_BLOOM_FILTER_OPTIONS
        )
        writer = writer.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(_BUCKET)
        if not self._for_joins:
            writer.save()
            return
        with _temp_table_name(df.sparkSession) as table_name:
            writer.bucketBy(version.buckets, *self._bucket_by).sortBy(
                *self._sort_by
            ).saveAsTable(table_name)


def _build_hash_columns(key: Sequence[Column | str], buckets: int) -> dict[str, Column]:
    """Build the bucket ID and Bloom filter hash columns for a key. The ID uses Spark's own bucketing formula."""
    return {_BUCKET: F.pmod(F.hash(*key), F.lit(buckets)), _KEY_HASH: F.xxhash64(*key)}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its data files intact."""
    table_name = f"skyledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _location_clause(path: str) -> str:
    return "LOCATION '{}'".format(re.sub(r"['\\]", r"\\\g<0>", path))
