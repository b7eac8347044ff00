import os
from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.operators.sampling import MIN_ROWS_TO_SPLIT_CONF
from skyledger.operators.snapshots import BROADCAST_BYTES_CONF
from skyledger.scratch import CHECKPOINT_DIR_CONF
from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that splits hot keys regardless of row count, so small inputs exercise skew handling."""
    settings = {
        MIN_ROWS_TO_SPLIT_CONF: "0",
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_cluster(spark):
    """Create a session with broadcast joins and partition coalescing disabled, plus other non-default settings."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shown(spark, capsys):
    """Return a helper that runs a CLI command and parses the printed table into rows of cell values."""

    def run_cli(*args):
        capsys.readouterr()
        main([str(arg) for arg in args], spark)
        rows = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in row.strip("|").split("|")] for row in rows[1:]
        ]

    return run_cli


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
