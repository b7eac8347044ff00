from pyspark.sql import functions as F

from skyledger.plans.audit.verification import compare_tables
from tests.support import make_df, get_query_plan, collect_sorted_rows

SCHEMA = "day int, number int, first int, second int, mean double"
KEY = ["day", "number"]
EXPECTED = {(day, number): (5, None, 0.3) for day in range(50) for number in range(4)}


def compare_with_expected(spark, tmp_path, actual_rows):
    def round_trip_parquet(name, rows):
        make_df(spark, SCHEMA, rows).repartition(3).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    expected_rows = [(*key, *values) for key, values in EXPECTED.items()]
    return compare_tables(
        round_trip_parquet("expected", expected_rows),
        round_trip_parquet("stored", actual_rows),
        KEY,
        F.col("day"),
    )


def test_equal_tables_skip_join_regardless_of_row_order(spark, tmp_path):
    result = compare_with_expected(
        spark, tmp_path, [(*key, *values) for key, values in reversed(EXPECTED.items())]
    )
    assert result[:3] == (200, 200, []) and "Join" not in get_query_plan(
        result.differences
    )


def test_only_days_with_mismatched_checksums_are_joined(spark, tmp_path):
    actual = EXPECTED | {
        (1, 0): (None, 5, 0.3),
        (2, 9): (5, None, 0.3),
        (3, 0): (5, None, 0.1 + 0.2),
        (77, 0): (),
    }
    result = compare_with_expected(
        spark,
        tmp_path,
        [(*key, *values) for key, values in actual.items() if key != (2, 0)],
    )
    assert result[:3] == (200, 201, [1, 2, 3, 77])
    assert (
        get_query_plan(result.differences).count("PushedFilters: [In(day, [1,2,3,77])]")
        == 2
    )
    assert collect_sorted_rows(result.differences, "key", "status") == [
        ('{"day":1,"number":0}', "different"),
        ('{"day":2,"number":0}', "missing"),
        ('{"day":2,"number":9}', "extra"),
        ('{"day":77,"number":0}', "extra"),
    ]
