"""Contract tests for all operators: empty tables, duplicate rows and column name conflicts. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm import bpe
from skyledger.llm.chat import format_conversations
from skyledger.llm.embeddings.dedup import similar_vector_groups
from skyledger.llm.licenses.scan import scan_licenses
from skyledger.llm.manifest import build_manifest
from skyledger.llm.minhash.dedup import near_duplicate_groups
from skyledger.llm.mixing import mix_sources
from skyledger.llm.pii.detect import find_personal_data
from skyledger.llm.quality import judge_quality
from skyledger.llm.substrings import remove_repeated_spans
from skyledger.llm.urls.templates import fit_template_tree
from skyledger.llm.urls.verdicts import classify_urls
from skyledger.llm.vector_codes import encode_vectors, fit_codebooks
from skyledger.llm.webpages.extract import extract_main_text
from tests.support import make_df

SCHEMA = "doc_id long, vec_id long, conv_id long, turn long, role string, source string, text string, embedding array<float>"
ROW = (1, 1, 1, 0, "assistant", "web", "Mail kim@example.org today.", [1.0, 2.0])
CONFLICTING_COLUMNS = (
    "row key node doc version spans kept KEPT_TEXT n_words n_tokens epoch weight position license notices c f chosen"
    " values group vector id number system draw cut verdict component_id n_links a.b"
    " host path rule rules shapes best tree digest leaf code error result"
).split()


def judged_urls(rows):
    rules_df = make_df(
        rows.sparkSession, "host string, path string, verdict string", []
    )
    return classify_urls(
        rows, fit_template_tree(rows, url="text", good="turn"), rules_df, url="text"
    )


# Name -> (operator, output row count for a duplicated row plus an all-null row, expected values for the duplicate).
OPERATORS = {
    "pii": (find_personal_data, 3, {"redacted_text": "Mail [EMAIL] today."}),
    "bpe": (
        lambda rows: rows.withColumn(
            "n_tokens",
            F.size(
                bpe.encode("text", bpe.Vocabulary([bytes([n]) for n in range(256)]))
            ),
        ),
        3,
        {"n_tokens": 27},
    ),
    "substrings": (
        lambda rows: remove_repeated_spans(rows, window=2),
        3,
        {"n_words": 3, "n_removed": 0},
    ),
    "embeddings": (similar_vector_groups, 1, {"n_links": 0, "kept": True}),
    "mixing": (
        lambda rows: mix_sources(rows).documents,
        2,
        {"n_tokens": 3, "epoch": 0, "weight": 1.0},
    ),
    "chat": (format_conversations, 2, {"n_turns": 2}),
    "quality": (judge_quality, 3, {"rejected_by": "too_short", "kept": False}),
    "webpages": (
        lambda rows: rows.withColumn("text", extract_main_text("text")),
        3,
        {"text": ROW[6]},
    ),
    "minhash": (near_duplicate_groups, 1, {"component_id": 1, "kept": True}),
    "licenses": (scan_licenses, 3, {"license": "none", "notices": []}),
    "urls": (judged_urls, 3, {"host": "", "rule": None, "verdict": "allow"}),
    "manifest": (
        lambda rows: build_manifest(rows, columns=["text"]).proofs(),
        3,
        {"key": 1},
    ),
    "vector_codes": (
        lambda rows: encode_vectors(rows, fit_codebooks(rows)),
        2,
        {"code": bytes(16), "error": 0},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, _, expected = OPERATORS[name]
    assert operator(make_df(spark, SCHEMA, [])).select(*expected).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_duplicate_rows_null_rows_and_conflicting_columns(spark, name):
    operator, n_rows, expected = OPERATORS[name]
    input_df = make_df(spark, SCHEMA, [ROW, ROW, {}]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    result_df = operator(input_df)
    records = [row.asDict() for row in result_df.collect()]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert len(records) == n_rows and any(
        record.items() >= expected.items() for record in records
    )
    assert all(
        record.get(column, "mine") == "mine"
        for record in records
        for column in ("row", "node", "a.b")
    )


@pytest.mark.parametrize(
    "name, result",
    {
        "pii": {"redacted_text": "caf\ufffd \ufffd [EMAIL] today"},
        "bpe": {"n_tokens": 32},
        "substrings": {"n_words": 4},
        "quality": {"rejected_by": "too_short"},
        "webpages": {"text": "caf\ufffd \ufffd kim@example.org today"},
        "licenses": {"license": "none"},
    }.items(),
)
def test_handles_invalid_utf8(spark, name, result):
    # Deliberately malformed UTF-8.
    text = F.lit(b"caf\xe9 \xff kim@example.org today").cast("string")
    result_df = OPERATORS[name][0](
        make_df(spark, SCHEMA, [ROW]).withColumn("text", text)
    )
    assert [row.asDict() for row in result_df.select(*result).collect()] == [result]
