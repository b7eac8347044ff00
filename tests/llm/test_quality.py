import numpy as np

from skyledger.llm import queries
from skyledger.llm.quality import QualityRule, greedy_order, judge_quality, order_rules
from tests.llm import plain
from tests.support import make_df, get_query_plan, collect_sorted_rows

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROSE = [f"word{i}" for i in range(60)]


def test_sample_signals_match_reference_and_verdicts_match_labels(spark, sample_dir):
    actual_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    for doc_id, text in plain.read_sample_texts(sample_dir):
        n_words, *_, n_repeated = signals = plain.quality_signals(text)
        assert actual_by_id[doc_id][1:7] == (
            *signals,
            n_words < 50 or 2 * n_repeated > n_words,
        )
    for label in plain.read_table_rows(sample_dir, "labels"):
        row = actual_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_signals_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a a",
        "a b c",
        "a b c",
        "x\n\nx\n x\nx\r\n\n\xa0\n\xa0",
        "é😀 <|>\x1cb\vc",
    ]
    texts += ["y" * 2_000_000, " ".join(str(i % 150_000) for i in range(200_000))]
    result_df = judge_quality(
        make_df(spark, plain.DOCS_SCHEMA, enumerate(texts)), report=SIGNALS
    )
    assert collect_sorted_rows(result_df, "doc_id", *SIGNALS) == [
        (i, *plain.quality_signals(text)) for i, text in enumerate(texts)
    ]
    assert result_df.filter("kept").count() == 0


def test_each_rule_rejects_matching_low_quality_text(spark):
    cases = {
        None: " ".join(PROSE[:50]),
        "too_short": " ".join(PROSE[:49]),
        "repeated_phrases": " ".join(PROSE + PROSE[:21]),
        "repeated_lines": "\n".join(f"{word}\nleft\nright" for word in PROSE),
        "many_symbols": "# ".join(PROSE),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": " ".join(PROSE).upper(),
        "short_words": " ".join(map(chr, range(0x4E00, 0x4E40))),
        "long_words": " ".join(word * 4 for word in PROSE),
    }
    result_df = judge_quality(
        make_df(spark, "expected string, text string", cases.items())
    )
    assert all(
        (row.rejected_by, row.kept) == (row.expected, not row.expected)
        for row in result_df.collect()
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # Rule 1 rejects many rows, but all of them are already rejected by the cheaper rule 0.
    assert greedy_order({0b011: 50, 0b001: 5, 0b100: 10, 0: 35}, [1.0, 2.0, 4.0]) == [
        0,
        2,
        1,
    ]
    assert greedy_order({}, [3.0, 1.0, 2.0]) == [1, 2, 0]


def test_slow_rule_runs_last_and_skips_rejected_rows(spark):
    n_evaluated = spark.sparkContext.accumulator(0)

    def slow_predicate(counts):
        n_evaluated.add(len(counts["n_words"]))
        np.sort(np.random.default_rng(0).random(2_000_000))
        return counts["n_words"] == 1

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda counts: counts["n_words"] == 2),
    ]
    docs_df = make_df(spark, "text string", [("a",), ("a b",), ("a b c",)] * 10)
    assert [rule.name for rule in order_rules(docs_df, rules)] == ["quick", "slow"]
    result_df = judge_quality(docs_df, rules)
    n_sampled = n_evaluated.value
    assert collect_sorted_rows(result_df.filter("kept"), "text") == [("a b c",)] * 10
    assert n_evaluated.value - n_sampled == 20


def test_filtering_uses_one_udf_call_and_no_shuffle(spark, sample_dir):
    plan = get_query_plan(
        judge_quality(queries.read_table(spark, sample_dir, "documents")).filter("kept")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
