"""Tests for the corpus pipeline. The documents and email address defined here are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.support.frames import stored
from tests.llm import plain
from tests.support import make_arrow_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int"


def run_pipeline(spark, data_dir, rows):
    pq.write_table(make_arrow_table(SCHEMA, rows), data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert set(filtered) < set(raw) and all(
        len(plain.words(row.text)) >= 50 for row in filtered
    )
    retained_ids = {
        doc_id
        for doc_id, *_, kept in plain.near_duplicates([row[:2] for row in filtered], 5)
        if kept
    }
    assert (
        sorted(deduplicated)
        == sorted(row for row in filtered if row.doc_id in retained_ids)
        != sorted(filtered)
    )

    assert sorted(row.doc_id for row in redacted) == sorted(retained_ids)
    assert any(plain.find_strict_spans(row.text) for row in deduplicated)
    assert all(
        not plain.find_strict_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )

    counts_before, counts_after = (
        Counter(row.source for row in rows for _ in plain.words(row.text)).values()
        for rows in (redacted, mixed)
    )
    assert set(mixed) <= set(redacted) and max(counts_after) / min(counts_after) < max(
        counts_before
    ) / min(counts_before)
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    text, long_text = (
        " ".join(f"{prefix}word{i}" for i in range(n_words))
        for prefix, n_words in (("a", 60), ("b", 90_000))
    )
    duplicate = {
        "doc_id": 1,
        "text": f"{text} kim@example.org",
        "kept": "no",
        "spans": 3,
    }
    rows = [
        duplicate,
        duplicate,
        {"doc_id": 2, "text": text},
        {"doc_id": 3},
        {"doc_id": 4, "text": ""},
        {"text": long_text},
    ]
    tokens = queries.multilingual_vocabulary().tokens.to_pylist()
    decoded = [
        (row.doc_id, b"".join(tokens[i] for i in row.token_ids).decode())
        for row in run_pipeline(spark, tmp_path, rows)
    ]
    assert Counter(decoded) == {(1, f"{text} [EMAIL]"): 1, (None, long_text): 1}


def test_downstream_stages_accept_null_and_empty_texts(spark, sample_dir):
    docs_df = spark.createDataFrame(
        make_arrow_table(
            SCHEMA, [{"doc_id": 1}, {"doc_id": 2, "text": ""}, {"text": "word"}]
        )
    )
    assert [
        stage(spark, docs_df, sample_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 3, 3, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
