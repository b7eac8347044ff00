import random

import pytest

from skyledger.llm import queries
from skyledger.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm import plain
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def assert_matches_reference(spark, docs, window):
    deduplicated_df = remove_repeated_spans(
        make_df(spark, plain.DOCS_SCHEMA, docs), window=window
    )
    assert_same_rows(
        deduplicated_df.drop("text").collect(), plain.without_repeats(docs, window)
    )


def test_substring_dedup_matches_reference_on_sample(spark, sample_dir):
    expected = [
        (*counts, plain.sha256(text))
        for *counts, text in plain.without_repeats(
            plain.read_sample_texts(sample_dir), 50
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(queries.substring_dedup(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize(
    "session, window", [("spark", 1), ("spark", 8), ("large_cluster", 5)]
)
def test_handles_graph_branches_cycles_and_edge_case_rows(request, session, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(40))) for _ in range(80)
    ]
    texts += [
        None,
        "",
        " \n",
        "x " * 30,
        "x\t" * 12,
        "p q r " * 9,
        "q r p " * 4,
        "A B " * 9,
        *texts[:5],
    ]
    docs = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    id_edge_cases = [
        (None, texts[0]),
        (docs[1][0], texts[2]),
        docs[3],
        (2**63 - 1, texts[4]),
        (-(2**63), texts[5]),
    ]
    assert_matches_reference(
        request.getfixturevalue(session), docs + id_edge_cases, window
    )


def test_deduplicates_passage_across_many_documents_and_at_end_of_long_document(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = [(doc_id, f"own{doc_id} {passage} end{doc_id}") for doc_id in range(300)]
    docs += [
        (400, " ".join(map(str, range(200_000))) + " " + passage),
        (401, passage.removesuffix("9")),
    ]
    assert_matches_reference(spark, docs, 50)


def test_spans_split_at_branches_and_reference_source_document(spark):
    docs_df = make_df(
        spark,
        plain.DOCS_SCHEMA,
        [(1, "a b c d e f g"), (2, "x a b c d e f g y"), (3, "d e f g")],
    )
    assert collect_sorted_rows(find_repeated_spans(docs_df, window=3)) == [
        (2, 1, 5, 1),
        (2, 4, 4, 1),
        (3, 0, 4, 1),
    ]
