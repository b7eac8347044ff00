import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.embeddings import dedup
from skyledger.llm.embeddings.cells import ResidualQuantizer
from skyledger.llm.embeddings.dedup import (
    GraphSettings,
    _sample_ground_truth,
    similar_vector_groups,
)
from skyledger.llm.embeddings.graph import NeighbourGraph, build_pruned_neighbours
from skyledger.llm.embeddings.vectors import normalize_vectors
from skyledger.llm.support.tiles import NO_HOTSPOT
from tests.llm import plain
from tests.support import make_arrow_table, make_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def perturb_vectors(rng, centres, noise):
    return normalize_vectors(
        centres + noise * rng.normal(size=centres.shape) / np.sqrt(centres.shape[1])
    )


def make_clustered_vectors(n_background, cluster_size):
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster with outliers, and duplicates."""
    rng = np.random.default_rng(0)
    background = normalize_vectors(rng.normal(size=(n_background, 32)))
    neighbours = perturb_vectors(rng, background[: n_background // 4], 0.45)
    cluster, outliers = (
        perturb_vectors(rng, background[[0] * size], noise)
        for size, noise in ((cluster_size, 0.1), (40, 0.45))
    )
    return np.vstack(
        [background, neighbours, cluster, outliers, neighbours[:20], cluster[:5]]
    ).astype(float)


def measure_recall(result_df, vectors):
    """Check for false positives against a brute-force search and return the mean per-vector edge recall."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    true_components = plain.find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    ids, n_links, components, kept = map(
        np.array,
        zip(
            *collect_sorted_rows(result_df, "vec_id", "n_links", "component_id", "kept")
        ),
    )
    n_true = adjacency.sum(axis=1) - 1
    assert (
        (ids == np.arange(len(unit_vectors))).all()
        and (n_links <= n_true).all()
        and (kept == (ids == components)).all()
    )
    assert all(
        true_components[component_id] == true_components[node]
        for node, component_id in enumerate(components)
    )
    assert np.mean(components == list(true_components.values())) > 0.98
    return np.mean(n_links[n_true > 0] / n_true[n_true > 0])


@pytest.mark.parametrize(
    "session, shard_size", [("spark", 2048), ("large_cluster", 256)]
)
def test_recall_with_one_third_of_rows_in_dense_cluster(request, session, shard_size):
    vectors = make_clustered_vectors(1600, 1000)
    df = make_df(request.getfixturevalue(session), SCHEMA, enumerate(vectors.tolist()))
    assert (
        measure_recall(
            similar_vector_groups(df, GraphSettings(shard_size=shard_size)), vectors
        )
        > 0.99
    )


def test_query_meets_recall_target_with_loose_cluster(spark, tmp_path):
    vectors = make_similar_pairs(3000, 30, 1500, noise=0.33)
    pq.write_table(
        make_arrow_table(SCHEMA, enumerate(vectors.tolist())),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert (
        measure_recall(result_df, vectors) >= 0.95
        and result_df.first().audited_recall >= 0.95
    )


def test_dense_cluster_edges_are_recounted_without_widening_search(spark, monkeypatch):
    vectors = make_similar_pairs(200, 0, 1200, noise=0.33)
    search_calls = []
    vectors = np.vstack(
        [vectors, perturb_vectors(np.random.default_rng(1), vectors[[199] * 400], 0.05)]
    )
    monkeypatch.setattr(
        dedup,
        "_search",
        lambda *args, search=dedup._search: search_calls.append(1) or search(*args),
    )
    monkeypatch.setattr(ResidualQuantizer, "needed_overlap", lambda *args: args[-1])
    result_df = similar_vector_groups(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())),
        GraphSettings(shard_size=256),
    )
    assert measure_recall(result_df, vectors) > 0.999 and len(search_calls) == 1


@pytest.mark.parametrize("settings", [{"exact": True}, {"beam": 301}])
def test_exact_search_has_full_recall_when_requested_or_beam_exceeds_max(
    spark, settings
):
    vectors = make_clustered_vectors(600, 200)
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert (
        measure_recall(
            similar_vector_groups(df, GraphSettings(shard_size=300, **settings)),
            vectors,
        )
        == 1
    )


def test_audit_widens_search_when_recall_is_low(spark):
    vectors = make_clustered_vectors(1200, 5)
    narrow_settings = {"overlap": 1, "shard_size": 128}
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    baseline_df = similar_vector_groups(
        df, GraphSettings(**narrow_settings, min_recall=0)
    )
    assert baseline_df.first().audited_recall < 0.9
    assert (
        measure_recall(
            similar_vector_groups(df, GraphSettings(**narrow_settings)), vectors
        )
        >= 0.95
    )


def make_similar_pairs(n_background, n_pairs, n_near_duplicates=0, noise=0.1):
    """Generate pairs with cosine similarity 0.91, followed by random vectors and one near-duplicate cluster."""
    rng = np.random.default_rng(0)
    background = normalize_vectors(rng.normal(size=(n_background, 64)))
    anchors = background[:n_pairs]
    orthogonal = rng.normal(size=(n_pairs, 64))
    orthogonal = normalize_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    near_duplicates = perturb_vectors(rng, background[[-1] * n_near_duplicates], noise)
    return np.vstack(
        [
            0.91 * anchors + np.sqrt(1 - 0.91**2) * orthogonal,
            background,
            near_duplicates,
        ]
    ).astype(float)


def measure_pair_recall(spark, vectors, n_pairs, **settings):
    result_df = similar_vector_groups(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())), GraphSettings(**settings)
    )
    return (
        result_df.filter(
            f"vec_id < {2 * n_pairs} AND component_id = vec_id - {n_pairs}"
        ).count()
        / n_pairs
    )


@pytest.fixture
def narrow_start(monkeypatch):
    """Return settings whose initial search misses many pairs, so only the recall audit can recover them."""
    monkeypatch.setattr(
        ResidualQuantizer, "needed_overlap", lambda *args: args[-1], raising=False
    )
    return {"overlap": 1, "shard_size": 512}


@pytest.mark.parametrize("noise", [0.1, 0.3])
def test_audit_detects_missed_pairs_despite_large_cluster(spark, narrow_start, noise):
    assert (
        measure_pair_recall(
            spark, make_similar_pairs(2000, 40, 1000, noise), 40, **narrow_start
        )
        >= 0.95
    )


def test_search_widens_when_too_few_probes_have_neighbours(spark, narrow_start):
    assert (
        measure_pair_recall(
            spark,
            make_similar_pairs(3000, 20),
            20,
            n_probes=8,
            sample_size=64,
            **narrow_start,
        )
        >= 0.95
    )


def test_audited_recall_is_null_when_sample_is_inconclusive(spark):
    df = make_df(spark, SCHEMA, enumerate(make_similar_pairs(200, 0).tolist()))
    assert (
        similar_vector_groups(df, GraphSettings(n_probes=8, sample_size=64))
        .first()
        .audited_recall
        is None
    )
    assert similar_vector_groups(df).first().audited_recall == 1


def test_probes_are_batched_and_match_sample_fraction_regardless_of_keys(spark):
    nodes_df = spark.range(1, 6000, 2).selectExpr(
        "id AS node", "array(DOUBLE(id), 0D) AS vector", "1L AS copies"
    )
    ground_truth = collect_sorted_rows(
        _sample_ground_truth(nodes_df, 3000, 0.1, GraphSettings(sample_size=100))
    )
    assert 250 < len(ground_truth) == len(dict(ground_truth)) < 350 and set(
        dict(ground_truth).values()
    ) == {2999}


@pytest.mark.parametrize("n_rows", [50_000, 1_000_000, 10_000_000])
def test_similar_pairs_share_a_cell_regardless_of_cell_count(n_rows):
    unit_vectors = normalize_vectors(make_similar_pairs(18_000, 2000))
    neighbours, anchors, sample = np.split(unit_vectors, [2000, 4000])
    quantizer = ResidualQuantizer(sample, n_rows // 256, 2048 / n_rows, 0.9)
    overlap = quantizer.needed_overlap(sample, 0.9, 0.99, 4)
    anchor_cells = quantizer.nearest(anchors, overlap)
    neighbour_cells = quantizer.nearest(neighbours, overlap)
    assert (anchor_cells[:, :, None] == neighbour_cells[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.98


def test_loose_cluster_does_not_increase_overlap():
    unit_vectors = normalize_vectors(make_similar_pairs(10_000, 0, 5000, noise=0.33))
    assert (
        ResidualQuantizer(unit_vectors, 100, 0.1, 0.9).needed_overlap(
            unit_vectors, 0.9, 0.99, 4
        )
        <= 5
    )


def test_invalid_vectors_are_isolated_and_threshold_is_exact(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [np.inf, 1.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(isolated), (None, [1.0, 1.0])]
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1.0, 1.0]),
        (22, [1e300, 1e300]),
        (23, [1e-300, 1e-300]),
    ]
    rows += [(30, [3.0, 1.0, 0.0]), (31, [3.0, 0.0, 1.0]), (32, [3.0, 0.0, -1.000001])]
    expected = [(vec_id, 0, vec_id) for vec_id in range(len(isolated))] + [
        (vec_id, 3, 20) for vec_id in range(20, 24)
    ]
    result_df = similar_vector_groups(make_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        *expected,
        (30, 1, 30),
        (31, 1, 30),
        (32, 0, 32),
    ]


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0.0, 0.1, 0.11, 0.12, -0.2, -0.21])
    neighbours = build_pruned_neighbours(
        normalize_vectors(np.column_stack([np.cos(angles), np.sin(angles)])), 4, 1.2
    )
    assert neighbours[0].tolist() == [1, 4, -1, -1]


def test_beam_search_from_medoid_finds_neighbours_of_unindexed_queries():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(rng.normal(size=(1000, 32)))
    neighbours = build_pruned_neighbours(unit_vectors, 12, 1.2)
    no_edges = np.zeros(0, int)
    graph = NeighbourGraph(
        unit_vectors, np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
    )
    matches = graph.within_range(
        NeighbourGraph(perturb_vectors(rng, unit_vectors, 0.2), no_edges, no_edges),
        0.9,
        beam=8,
    )
    assert (
        matches.diagonal().mean() > 0.95 and matches.sum() == matches.diagonal().sum()
    )


def test_quantizer_builds_many_cells_from_small_sample_and_flags_only_true_hotspots():
    unit_vectors = normalize_vectors(make_clustered_vectors(3000, 1000))
    quantizer = ResidualQuantizer(
        unit_vectors, n_cells=40_000, crowd_share=0.1, threshold=0.9
    )
    assert len(np.unique(quantizer.nearest(unit_vectors, 4))) > 8_000
    assert set(np.flatnonzero(quantizer.crowd(unit_vectors) != NO_HOTSPOT)) == {
        0,
        *range(3750, 4750),
        *range(len(unit_vectors) - 5, len(unit_vectors)),
    }
