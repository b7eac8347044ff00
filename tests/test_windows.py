from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.sampling import MIN_ROWS_TO_SPLIT_CONF
from skyledger.operators.windows import (
    SplitWindow,
    last_non_null,
    lead_row,
    lag_row,
    row_number,
    running_sum,
)
from skyledger.session import clone_session
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key string, label string, id int, amount int, note string"
ORDER = ["label", "id"]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(3)
    keys = [*["hot"] * 10, *[None] * 6, *"abcdefghijklmn"]
    labels = [None, "", 'a"b', "Z", "Ａ", "\U0001f6eb"]
    rows = [
        (
            rng.choice(keys),
            rng.choice(labels),
            i,
            i % 11 - 5,
            None if i % 90 else str(i),
        )
        for i in range(3000)
    ]
    return make_df(spark, SCHEMA, rows)


def apply_split_window(window, df):
    return window.apply(
        df,
        number=row_number(),
        total=running_sum(F.col("amount")),
        known=last_non_null(F.col("note")),
        before=lag_row("id", "note"),
        after=lead_row("id", "note"),
    ).select("id", "number", "total", "known", "before", "after")


def apply_native_window(keys, df):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    row_struct = F.struct("id", "note")
    window_exprs = [
        F.row_number(),
        F.sum("amount"),
        F.last("note", True),
        F.lag(row_struct),
        F.lead(row_struct),
    ]
    return df.select("id", *(expr.over(window) for expr in window_exprs))


@pytest.mark.parametrize("keys", [["key"], [], ["key", "amount"]])
def test_split_window_matches_native_window(skewed, keys):
    assert collect_sorted_rows(
        apply_split_window(SplitWindow(skewed, keys, ORDER), skewed)
    ) == collect_sorted_rows(apply_native_window(keys, skewed))


@pytest.mark.parametrize("unlike", ["id < 400 AND key = 'hot'", "label = 'Z'", "FALSE"])
def test_unrepresentative_sample_does_not_affect_results(skewed, unlike):
    window = SplitWindow(skewed.filter(unlike), ["key"], ORDER)
    assert collect_sorted_rows(
        apply_split_window(window, skewed)
    ) == collect_sorted_rows(apply_native_window(["key"], skewed))


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_rows_to_split", ["0", "5000"])
def test_apply_sorted_orders_rows_across_partitions(
    spark, skewed, keys, min_rows_to_split
):
    settings = {
        MIN_ROWS_TO_SPLIT_CONF: min_rows_to_split,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = clone_session(spark, settings).createDataFrame(skewed.toArrow())
    actual_df = SplitWindow(df, keys, ORDER).apply_sorted(df, number=row_number())
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*ORDER))
    )
    assert (
        actual_df.select("id", "number").collect()
        == expected_df.orderBy(*keys, *ORDER).select("id", "number").collect()
    )


def test_windows_with_different_orderings_can_be_chained(skewed):
    by_label_df = SplitWindow(skewed, ["key"], ORDER).apply(
        skewed, in_group=row_number()
    )
    by_id_df = SplitWindow(skewed, [], ["id"]).apply(by_label_df, overall=row_number())
    assert by_id_df.filter("overall <> id + 1").isEmpty()


def test_hot_key_is_split_across_slices(skewed):
    window = SplitWindow(skewed, ["key"], ORDER)
    sliced_df = window.apply(skewed, number=row_number())
    max_slice_size = (
        sliced_df.groupBy("key", window.slice_column)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < skewed.filter("key = 'hot'").count() / 5


@pytest.mark.parametrize("n_rows, is_split", [(999, False), (1000, True)])
def test_table_below_row_threshold_is_not_split(spark, n_rows, is_split):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_TO_SPLIT_CONF, "1000")
    df = session.range(n_rows)
    window = SplitWindow(df, [], ["id"])
    numbered_df = window.apply(df, number=row_number())
    assert (window.slice_column in numbered_df.columns) == is_split
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (i, i + 1) for i in range(n_rows)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 150, 5000])
def test_first_rows_returns_top_n_per_group(skewed, n_rows):
    numbered_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*ORDER))
    )
    actual_df = SplitWindow(skewed, ["key"], ORDER).first_rows(skewed, n_rows, "n")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        numbered_df.filter(F.col("n") <= n_rows)
    )
