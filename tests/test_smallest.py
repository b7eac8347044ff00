import pytest

from skyledger.operators.smallest import min_per_hash_bucket, collect_smallest_distinct
from skyledger.session import clone_session
from tests.support import make_df


@pytest.mark.parametrize("limit", [0, 1, 3, 25, 999])
def test_returns_smallest_distinct_values_in_byte_order(spark, limit):
    values = [
        *(str(i * 7919 % 300) for i in range(900)),
        "",
        "Ａ",
        "\U0001f6eb",
        *["0"] * 400,
    ]
    df = make_df(spark, "key string", [(value,) for value in [*values, None]])
    assert (
        collect_smallest_distinct(df, "key", limit)
        == sorted(set(values), key=str.encode)[:limit]
    )


def test_shuffle_records_per_task_do_not_exceed_limit(spark):
    keys = clone_session(spark, {"spark.sql.adaptive.enabled": "false"}).range(
        50_000, numPartitions=5
    )
    minima = min_per_hash_bucket(keys.selectExpr("STRING(id) AS key"), "key", 3)
    minima.collect()
    plan_node = minima._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 5 * 3
