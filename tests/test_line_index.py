import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyledger.scratch import get_shared_dir
from skyledger.session import clone_session
from skyledger.sources.line_index import LineIndex
from tests.support import get_query_plan, collect_sorted_rows, write_files

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
FILES = {
    "a.csv": [f"line {n} " * (n % 40) for n in range(1, 5001)],
    "sub/b.csv": ["b1"],
    "empty.csv": [],
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "csv", FILES)


@pytest.fixture
def small_splits(spark):
    return clone_session(spark, {SPLIT_SETTING: "50000"})


def test_lines_are_numbered_without_shuffle_or_copy_even_if_split_size_changes(
    small_splits, folder
):
    def list_scratch_files():
        return {
            path
            for path in Path(get_shared_dir(small_splits)).rglob("*")
            if path.is_file()
        }

    files_before = list_scratch_files()
    index = LineIndex.build(small_splits, str(folder), FILES)
    small_splits.conf.set(SPLIT_SETTING, "7777")
    lines = index.lines()
    assert collect_sorted_rows(lines) == [
        (name, *line) for name in sorted(FILES) for line in enumerate(FILES[name], 1)
    ]
    assert collect_sorted_rows(lines.filter("file_name = 'sub/b.csv'"), "line") == [
        ("b1",)
    ]
    assert "Scan text" in get_query_plan(lines) and ") Exchange" not in get_query_plan(
        lines
    )
    assert (
        sum(path.stat().st_size for path in list_scratch_files() - files_before)
        < (folder / "a.csv").stat().st_size / 100
    )


def test_saved_index_reads_only_splits_containing_requested_lines(
    spark, small_splits, folder, tmp_path, monkeypatch
):
    LineIndex.build(small_splits, str(folder), FILES).save(str(tmp_path / "index"))
    index = LineIndex.load(spark, str(tmp_path / "index"), str(folder))
    run_job = spark.sparkContext.runJob
    scanned_partitions = []
    monkeypatch.setattr(
        spark.sparkContext,
        "runJob",
        lambda *args: scanned_partitions.extend(args[2]) or run_job(*args),
    )
    assert collect_sorted_rows(index.fetch("a.csv", [0, 1, 2, 2, 5000, 5001])) == [
        (n, FILES["a.csv"][n - 1]) for n in (1, 2, 5000)
    ]
    assert collect_sorted_rows(index.fetch("empty.csv", [1])) == []
    assert len(scanned_partitions) == 2 and collect_sorted_rows(index.files()) == [
        ("a.csv", 5000, 20),
        ("sub/b.csv", 1, 1),
    ]


def test_stale_index_raises_for_modified_files(small_splits, folder):
    index = LineIndex.build(small_splits, str(folder), FILES)
    write_files(folder, {"a.csv": ["x"] * 600_000})
    os.utime(folder / "sub/b.csv", (0, 0))
    for name in ("a.csv", "sub/b.csv"):
        with pytest.raises(ValueError, match="has changed"):
            index.fetch(name, [1])
    with pytest.raises(PySparkException, match="has changed"):
        index.lines().collect()


def test_index_and_lines_commands(shown, folder, tmp_path):
    assert [row[:2] for row in shown("index", folder, tmp_path / "index")] == [
        ["a.csv", "5000"],
        ["sub/b.csv", "1"],
    ]
    assert shown("lines", folder, "a.csv", 4001, "--index", tmp_path / "index") == [
        ["4001", "line 4001"]
    ]
    for source, name in [(tmp_path, "a.csv"), (folder, "other.csv")]:
        with pytest.raises(SystemExit):
            shown("lines", source, name, 1, "--index", tmp_path / "index")
