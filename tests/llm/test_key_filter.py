import pytest

from skyledger.llm.support.key_filter import BloomFilter
from tests.support import make_df, get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "max_bytes, most_admitted", [(1 << 20, 11_800), (4000, 99_000), (0, 100_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    large_cluster, max_bytes, most_admitted
):
    df = large_cluster.range(-50_000, 50_000)
    bloom = BloomFilter.of(df.filter("id % 10 = 0"), "id", max_bytes)
    accepted, rejected = (
        filter_fn(df, "id").toArrow()["id"].to_pylist()
        for filter_fn in (bloom.admitted, bloom.refused)
    )
    assert sorted(accepted + rejected) == list(range(-50_000, 50_000))
    assert all(key % 10 for key in rejected) and len(accepted) <= most_admitted
    assert bloom.blocks.count() <= max(max_bytes // 128, 1)


def test_handles_edge_case_keys_and_conflicting_columns(spark):
    bloom = BloomFilter.of(
        make_df(spark, "key int", [(None,), (-(2**31),), (7,), (7,)]), "key"
    )
    df = make_df(
        spark,
        "block long, words string",
        [(None, "a"), (-(2**31), "b"), (7, "c"), (7, "c"), (8, "d")],
    )
    assert collect_sorted_rows(bloom.admitted(df, "block")) == [
        (-(2**31), "b"),
        (7, "c"),
        (7, "c"),
    ]
    assert collect_sorted_rows(bloom.refused(df, "block"), "words") == [("a",), ("d",)]


def test_empty_filter_rejects_all_rows_without_shuffle(large_cluster):
    rejected_df = BloomFilter.of(
        large_cluster.range(9).filter("id % 2 = 2"), "id"
    ).refused(large_cluster.range(5), "id")
    assert ") Exchange" not in get_query_plan(rejected_df) and rejected_df.count() == 5
