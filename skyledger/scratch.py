"""Shared storage for checkpoints and intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Writer options that skip the _SUCCESS marker, for directories that are only read after the write completes.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory. Only a local session
    may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = _create_temp_dir()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under a per-application directory, which can be deleted once the application ends."""
    return f"{get_shared_dir(spark)}/skyledger-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
