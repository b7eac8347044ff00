import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.vector_codes import (
    QuantizationSettings,
    decode_vector,
    encode_vectors,
    fit_codebooks,
)
from tests.llm import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_sorted_rows,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_reference_codes(rows):
    """Compute product quantization codes by brute force, using Python integers for exact distances."""

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    rows.sort(key=lambda row: row["vec_id"])
    vectors = [[math.floor(256 * x) for x in row["embedding"]] for row in rows]
    codebook_values = []
    subspace_matches = []
    width = len(vectors[0]) // 16
    for start in range(0, 16 * width, width):
        subvectors = [vector[start : start + width] for vector in vectors]
        codebook = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, code in zip(subvectors, assignments)
                    if code == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebook_values += [str(x) for centroid in codebook for x in centroid]
        subspace_matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    encoded = [
        (bytes(code for _, code in matches).hex(), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]
    error_by_label = Counter()
    for row, (_, error) in zip(rows, encoded):
        error_by_label[row["label"]] += error
    digest = plain.sha256(",".join(codebook_values))
    return [
        (row["vec_id"], *result, error_by_label[row["label"]], digest)
        for row, result in zip(rows, encoded)
    ]


def test_vector_codes_match_reference_on_sample(spark, sample_dir):
    expected = compute_reference_codes(plain.read_table_rows(sample_dir, "embeddings"))
    assert_same_rows(queries.vector_codes(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("session, n_rows", [("spark", 10), ("large_cluster", 300)])
def test_ties_duplicates_outliers_null_labels_and_invalid_vectors_match_reference(
    request, tmp_path, session, n_rows
):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-4, 4, (n_rows, 32)) / 512).tolist()
    edge_cases = [
        None,
        [None] * 32,
        [math.nan] * 32,
        [1.0] * 31 + [-math.inf],
        [-1e-30] * 32,
        *[vectors[0]] * 3,
    ]
    rows = [
        (vec_id, vector, [None, 1, 1, 2][vec_id % 4])
        for vec_id, vector in enumerate([*edge_cases, *vectors, [1e5] * 32], -9)
    ]
    table = make_arrow_table(SCHEMA, rows[::-1])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.vector_codes(request.getfixturevalue(session), str(tmp_path))
    assert_same_rows(result_df.collect(), compute_reference_codes(table.to_pylist()))


def test_refinement_is_partition_invariant_and_reduces_reconstruction_error(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (9000, 10)).astype(np.float32)
    vectors_df = make_df(
        spark,
        SCHEMA,
        [(vec_id, vector) for vec_id, vector in enumerate(vectors.tolist())],
    )
    unrefined, refined = (
        fit_codebooks(
            vectors_df, QuantizationSettings(n_parts=4, n_entries=200, n_passes=n)
        )
        for n in (0, 2)
    )
    assert (
        fit_codebooks(
            vectors_df.repartition(7), QuantizationSettings(n_parts=4, n_entries=200)
        ).sha256()
        == refined.sha256()
    )

    encoded_df = encode_vectors(vectors_df, refined)
    _, errors, decoded = map(
        np.array,
        zip(
            *collect_sorted_rows(
                encoded_df, "vec_id", "error", decode_vector("code", refined)
            )
        ),
    )
    assert (
        errors == ((np.floor(256 * vectors) - np.floor(256 * decoded)) ** 2).sum(axis=1)
    ).all()
    assert (
        errors.sum()
        < 0.8 * encode_vectors(vectors_df, unrefined).groupBy().sum("error").first()[0]
    )
    assert "Exchange" not in get_query_plan(encoded_df)


def test_drops_mismatched_dimensions_and_returns_null_error_on_int64_overflow(spark):
    vectors = [[1.0], [], [-3e38] * 2, [3e38] * 2, [-3e38] * 2, [1.0] * 50_000]
    vectors_df = make_df(spark, SCHEMA, [*enumerate(vectors), (None, [-1e30] * 2)])
    codebooks = fit_codebooks(
        vectors_df, QuantizationSettings(n_parts=2, n_entries=1, n_passes=0)
    )
    assert collect_sorted_rows(
        encode_vectors(vectors_df, codebooks), "vec_id", "error"
    ) == [(None, 0), (2, 0), (3, None), (4, 0)]


def test_codebook_index_must_fit_in_one_byte():
    with pytest.raises(ValueError, match="256 entries"):
        QuantizationSettings(n_entries=257)
