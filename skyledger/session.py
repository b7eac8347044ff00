"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise."""
    conf = dict(_DEFAULT_SPARK_CONF)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
            # Skip the default checksum files, since Hadoop spawns a process for every local file it creates.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone only. A value of None resets a setting to its default."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # The session conf may include application-level settings, which cannot be changed at runtime.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    _apply_settings(cloned_session, settings)
    return cloned_session


class ScopedSessionConf:
    """Temporary config overrides for DataFrames that are already bound to a session.

    Scopes are reference-counted and may overlap across threads: the last to exit restores the original config.
    Concurrent queries in the same session also see the overrides, so they must not affect query results.
    """

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = Lock()
        self._open: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}

    @contextmanager
    def to(self, spark: SparkSession) -> Iterator[None]:
        """Apply the overrides to ``spark`` for the duration of a ``with`` block."""
        with self._lock:
            n_scopes, saved = self._open.get(spark) or (
                0,
                {key: spark.conf.get(key, None) for key in self._settings},
            )
            _apply_settings(spark, self._settings)
            self._open[spark] = n_scopes + 1, saved
        try:
            yield
        finally:
            with self._lock:
                n_scopes, saved = self._open.pop(spark)
                if n_scopes > 1:
                    self._open[spark] = n_scopes - 1, saved
                else:
                    _apply_settings(spark, saved)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
