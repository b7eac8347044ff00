import pytest
from pyspark.errors import PySparkException

from skyledger.sources.folders import Folder
from skyledger.sources.tables import Batch, Table
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key string, seq int, ym int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by="ym", sort_by=["key"])
    table.replace(make_df(spark, SCHEMA, [("a", 1, 200701), ("b", 2, 200702)]))
    return table


def test_read_before_first_write_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        Table(spark, str(tmp_path / "absent")).read()


def test_replace_drops_all_partitions_but_keeps_previous_snapshot_readable(
    spark, table
):
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [("c", 3, 200703)]))
    assert collect_sorted_rows(table.read()) == [("c", 3, 200703)]
    assert snapshot_df.count() == 2
    assert [folder.rpartition("/")[2] for folder in table.stale_folders()] == [
        "ym=200701",
        "ym=200702",
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    files_before = table.read([200702]).inputFiles()
    table.replace_partitions(
        make_df(spark, SCHEMA, [("a", 5, 200701), ("c", 6, 200703)]),
        [200701],
        Batch("delivery"),
    )
    assert collect_sorted_rows(table.read(), "key", "seq") == [
        ("a", 5),
        ("b", 2),
        ("c", 6),
    ]
    assert table.read([200702]).inputFiles() == files_before


def test_append_is_idempotent_per_batch(spark, table):
    for batch in [
        Batch("feed", 0),
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 0),
        Batch("other", 0),
    ]:
        table.append(make_df(spark, SCHEMA, [("x", 0, 200701)]), batch)
    assert table.read().filter("key = 'x'").count() == 3
    assert table.progress() == {"feed": 1, "other": 0}


def test_rewrite_compacts_files_and_preserves_rows_and_committed_batches(spark, table):
    table.append(make_df(spark, SCHEMA, [("c", 3, 200701)]), Batch("feed"))
    before_df = table.read()
    assert table.partitions(min_writes=2) == [200701]
    table.replace_partitions(before_df, None)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(before_df)
    assert (len(before_df.inputFiles()), len(table.read().inputFiles())) == (3, 2)
    assert table.has_taken(Batch("feed"))


def test_failed_write_leaves_table_unchanged(spark, table):
    key_expr = "IF(id = 8, raise_error('executor lost'), 'a') AS key"
    failing_df = spark.range(9).selectExpr(key_expr, "9 AS seq", "200701 AS ym")
    with pytest.raises(PySparkException, match="executor lost"):
        table.replace_partitions(failing_df, [200701], Batch("delivery"))
    assert collect_sorted_rows(table.read()) == [("a", 1, 200701), ("b", 2, 200702)]
    assert not table.has_taken(Batch("delivery"))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "fïrst")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "fïrst"
