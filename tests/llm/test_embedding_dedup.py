import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally.llm import embedding_dedup
from celltally.llm.embedding_dedup import group_similar_vectors
from celltally.llm.vector_blocks import NNDescentConfig
from tests.llm.support import CONFLICTING_COLUMNS, connected_components, least_id
from tests.support.rows import collect_multiset, make_df

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(rows: list[tuple]):
    df = make_df("vec_id long, embedding array<double>, label int", rows)
    extra_columns = {*CONFLICTING_COLUMNS, "vector", "space"} - {"label"}
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def make_embedding_rows(vectors: np.ndarray) -> list[tuple]:
    return [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    vectors = np.array([vector for _, vector, _ in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & ~np.eye(len(rows), dtype=bool)
    component_ids = [
        least_id(rows, component)
        for component in connected_components(len(rows), np.argwhere(adjacency))
    ]
    return [
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(rows, adjacency.sum(1), component_ids)
    ]


def make_pairs_with_cosine(
    cosine: float, num_pairs: int, rng: np.random.Generator
) -> np.ndarray:
    bases = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2))).Q
    return np.vstack([bases @ [1, 0], bases @ [cosine, np.sqrt(1 - cosine**2)]])


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked():
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [1.0, None, 0.0],
    ]
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    singletons += [
        (23, [1.0, 0.0, 0.0], 1),
        (24, [0.929, 0.371], 1),
        (None, [0.0, 1.0], 1),
    ]
    duplicates = [
        *[(5, [1.0, 0.0], 1)] * 2,
        (None, [1e200, 0.0], 1),
        (7, [0.931, -0.365], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    expected += [(vec_id, 3, 5, vec_id == 5) for vec_id, *_ in duplicates]
    assert collect_multiset(
        group_similar_vectors(make_embeddings_df([*singletons, *duplicates])),
        *RESULT_COLUMNS
    ) == collect_multiset(expected)


def test_link_counts_are_exact_for_clusters_larger_than_neighbor_lists(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_VECTORS", 100)
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((400, 32))

    def sample_around(center: np.ndarray, count: int, noise_std: float) -> np.ndarray:
        return center + noise_std * rng.standard_normal((count, 32))

    vector_sets = [
        base_vectors,
        sample_around(base_vectors[:50], 50, 0.15),
        sample_around(base_vectors[60], 20, 0.1),
        sample_around(base_vectors[70], 600, 0.01),
        sample_around(sample_around(base_vectors[70], 1, 0.2), 90, 0.01),
        sample_around(base_vectors[80], 200, 0.27),
        sample_around(base_vectors[80], 150, 0.0),
    ]
    rows = make_embedding_rows(rng.permutation(np.vstack(vector_sets)))
    assert collect_multiset(
        group_similar_vectors(make_embeddings_df(rows)), *RESULT_COLUMNS
    ) == collect_multiset(brute_force_dedup(rows))


def test_links_saturated_clusters_with_no_shared_leaf(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_VECTORS", 12)
    rng = np.random.default_rng(2)
    vectors = make_pairs_with_cosine(0.94, 8, rng).repeat(
        40, axis=0
    ) + 1e-5 * rng.standard_normal((640, 64))
    rows = make_embedding_rows(np.vstack([vectors, vectors[::50]]))
    result_df = group_similar_vectors(
        make_embeddings_df(rows), descent=NNDescentConfig(trees=1, leaf_size=32)
    )
    assert collect_multiset(
        result_df, *RESULT_COLUMNS, "audited_recall"
    ) == collect_multiset((*row, 1.0) for row in brute_force_dedup(rows))


def test_large_cluster_does_not_stop_search_for_near_threshold_pairs():
    rng = np.random.default_rng(3)
    dense_cluster = rng.standard_normal(64) + 1e-4 * rng.standard_normal((2000, 64))
    rows = make_embedding_rows(
        np.vstack(
            [
                make_pairs_with_cosine(0.935, 30, rng),
                rng.standard_normal((3000, 64)),
                dense_cluster,
            ]
        )
    )
    expected = brute_force_dedup(rows[:3060]) + [
        (n, 1999, 3060, n == 3060) for n in range(3060, 5060)
    ]
    result_df = group_similar_vectors(
        make_embeddings_df(rows), descent=NNDescentConfig(trees=3, leaf_size=16)
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == collect_multiset(expected)


def test_nn_descent_recovers_from_poor_initialization_and_audit_estimates_recall():
    rows = make_embedding_rows(np.random.default_rng(1).standard_normal((1500, 6)))
    expected_links = sum(n_links for _, n_links, *_ in brute_force_dedup(rows))

    def measure_recall(**overrides) -> float:
        config = NNDescentConfig(
            trees=2, leaf_size=8, audit_size=300, tolerance=0.1, **overrides
        )
        result_df = group_similar_vectors(make_embeddings_df(rows), None, config)
        actual_links, audited_recall = result_df.agg(
            F.sum("n_links"), F.max("audited_recall")
        ).first()
        assert audited_recall == pytest.approx(actual_links / expected_links, abs=0.05)
        return actual_links / expected_links

    with pytest.warns(UserWarning, match="recall"):
        initial_recall = measure_recall(max_passes=0)
    recall_without_extra_trees = measure_recall(recall=0.0)
    assert initial_recall < 0.7 < 0.9 < recall_without_extra_trees
    assert measure_recall() > 0.97


def test_empty_input_returns_no_rows():
    assert group_similar_vectors(make_embeddings_df([])).isEmpty()
