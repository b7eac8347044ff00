"""Tests for the Merkle tree manifest. All edits are synthetic."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.manifest import (
    LEAF_COLUMNS,
    Manifest,
    TreeShape,
    build_manifest,
    folded_root,
)
from tests.llm import plain
from tests.support import assert_same_rows, make_df, get_query_plan, collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDITS_SCHEMA = "leaf string, new_leaf string"


def make_corpus(source_sizes):
    ids = iter(random.Random(0).sample(range(-2000, 2000), sum(source_sizes.values())))
    return [
        (next(ids), source, "en", 3, f"{n}\né")
        for source, size in source_sizes.items()
        for n in range(size)
    ]


def test_sample_audit_matches_reference_without_python_workers(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    audit_df = queries.manifest_audit(
        docs_df,
        docs_df.filter("doc_id % 3 = 0").selectExpr("*", "text || '!' AS new_text"),
    )
    rows = [
        tuple(row[name] for name in LEAF_COLUMNS)
        for row in plain.read_table_rows(sample_dir, "documents")
    ]
    expected = plain.manifest_audit(
        rows, lambda row: row if row[0] % 3 else (*row[:4], row[4] + "!")
    )
    assert_same_rows(audit_df.collect(), expected)
    assert not any(
        keyword in get_query_plan(audit_df)
        for keyword in ("Python", "Arrow", "Broadcast", "SinglePartition")
    )


@pytest.mark.parametrize(
    "session, shape", [("spark", TreeShape(3, 2)), ("large_cluster", TreeShape(2, 3))]
)
def test_proofs_match_reference_across_block_sizes_nulls_ties_and_source_skew(
    request, session, shape
):
    # U+FF21 sorts after U+1F6EB (the aeroplane emoji) in UTF-16, but before it in UTF-8.
    source_sizes = {
        f"s{size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82)
    } | {"hot": 700}
    docs = make_corpus(
        source_sizes | {None: 5, "": 1, "top": 2, "-": 1, "Ａ": 1, "\U0001f6eb": 1}
    )
    docs += [
        docs[5],
        docs[5],
        (docs[5][0], docs[5][1], None, None, ""),
        (None,) * 5,
        (None, "s9", "", -1, "x" * 10**6),
    ]
    manifest = build_manifest(
        make_df(request.getfixturevalue(session), SCHEMA, docs), shape
    )
    root, proofs = plain.manifest(docs, shape.fanout)
    result_df = manifest.proofs().select("*", folded_root("leaf", "path"))
    assert manifest.root == root
    assert_same_rows(
        result_df.collect(), [(row[0], *proof, root) for row, *proof in proofs]
    )


def test_version_of_saved_manifest_uses_path_copying_and_matches_full_rebuild(
    spark, tmp_path
):
    docs = make_corpus({"a": 40, "b": 1, None: 10, "d": 3})
    build_manifest(make_df(spark, SCHEMA, docs), TreeShape(3, 2)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    new_texts = [(0, "new"), (0, None), (39, ""), (40, "x"), (45, "y")]
    changes = [(docs[i], (*docs[i][:4], text)) for i, text in new_texts]
    edits = [(plain.leaf(old), plain.leaf(new)) for old, new in changes]
    ignored_edits = [edits[0], ("unknown", "0"), (plain.leaf(docs[1]), None)]
    versions = {
        row.new_leaf: row
        for row in manifest.versions(
            make_df(spark, EDITS_SCHEMA, edits + ignored_edits)
        ).collect()
    }
    base_nodes = dict(manifest.nodes().collect())

    def get_leaves(digest, nodes):
        if digest not in nodes:
            return [digest]
        children = [
            nodes[digest][offset : offset + 64]
            for offset in range(0, len(nodes[digest]), 64)
        ]
        return [leaf for child in children for leaf in get_leaves(child, nodes)]

    assert len(versions) == len(changes)
    assert get_leaves(manifest.root, base_nodes) == [
        proof[1] for proof in plain.manifest(docs)[1]
    ]
    for old, new in changes:
        version = versions[plain.leaf(new)]
        root, proofs = plain.manifest([new if row == old else row for row in docs])
        copied_nodes = dict(version.copies)
        assert (
            version.version_root == root
            and len(copied_nodes) == len(version.path)
            and not copied_nodes.keys() & base_nodes.keys()
        )
        assert get_leaves(root, base_nodes | copied_nodes) == [
            proof[1] for proof in proofs
        ]


@pytest.mark.parametrize("docs", [[], [(1, "a", "en", 1, "x")]])
def test_handles_empty_and_single_document_inputs_with_conflicting_columns(spark, docs):
    df = make_df(spark, SCHEMA, docs).selectExpr(
        "*", *(f"0 AS {name}" for name in ("tree", "key", "digest", "leaf"))
    )
    audit_df = queries.manifest_audit(df, df.selectExpr("*", "text AS new_text"))
    assert collect_sorted_rows(audit_df) == [
        (1, *[plain.leaf(row)] * 3, plain.sha256(""), plain.leaf(row), True)
        for row in docs
    ]
