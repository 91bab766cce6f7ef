from itertools import combinations

import numpy as np
import pytest

from celltally.llm import near_dedup
from celltally.llm.corpus import read_documents
from celltally.llm.near_dedup import near_duplicate_groups, find_near_duplicates
from celltally.llm.set_sketch import JointLikelihood, merge, sketch_sets
from celltally.session import session_settings
from tests.llm.support import (
    connected_components,
    run_reference_sql,
    document,
    documents,
    replace_words,
    least_id,
    make_document_rows,
    edge_case_rows,
    random_words,
)
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import collect_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    texts = [(row[1] or "").encode().lower().split() for row in rows]
    shingle_sets = [
        {tuple(t[i : i + 5]) for i in range(max(len(t) - 4, bool(t)))} for t in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    component_ids = [
        least_id(rows, group) for group in connected_components(len(rows), edges)
    ]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def sketch(*sets: np.ndarray) -> np.ndarray:
    return sketch_sets(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 256
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=300_000, dtype=np.uint64)
    for size, split in ((2, 1), (900, 30), (300_000, 100_000)):
        left, right, union = sketch(
            elements[:split], elements[split // 2 : size], elements[:size]
        )
        assert np.array_equal(merge(left, right), union)


@pytest.mark.parametrize(
    ("size", "shared", "other"), [(7, 6, 7), (300, 300, 400), (500, 200, 400)]
)
def test_jaccard_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    size, shared, other
):
    union_size = size + other - shared
    elements = np.random.default_rng(1).integers(
        2**64, size=(300, union_size), dtype=np.uint64
    )
    sketches = sketch(*elements[:, :size]), sketch(*elements[:, -other:])
    likelihood = JointLikelihood(*sketches, np.full(300, size), np.full(300, other))
    assert likelihood.estimate().mean() == pytest.approx(shared / union_size, abs=0.01)
    assert likelihood.estimate().std() < 0.035
    assert set(likelihood.allows(0.75, 1e-6)) == {shared / union_size >= 0.75}


def test_edge_cases_chains_and_threshold_pairs_match_brute_force():
    words = [f"w{n}" for n in range(400)]
    threshold_cases = [words[:34], words[:44], words[100:133], words[100:143]]
    chain = [words[200 + 8 * step : 280 + 8 * step] for step in range(12)]
    short_texts = ["A b", "a\nB", "a b c", "É", "é"]
    rows = [
        *edge_case_rows(),
        *make_document_rows([*threshold_cases, *chain, *short_texts]),
        document(None, "a b c"),
    ]
    assert collect_multiset(
        find_near_duplicates(documents(rows)), *RESULT_COLUMNS
    ) == collect_multiset(brute_force_dedup(rows))


def test_large_sparse_component_stays_connected_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_SHINGLES", 20_000)
    original = random_words(1, 150)
    variants = [replace_words(original, seed, seed % 9) for seed in range(300)]
    outlier_variants = [
        replace_words(variants[seed], 1000 + seed, 3) for seed in range(8, 300, 9)
    ]
    rows = make_document_rows(
        [*reversed(variants), *outlier_variants, *[original] * 100]
    )
    expected = brute_force_dedup(rows)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    with session_settings(spark, NO_BROADCASTS):
        assert collect_multiset(
            find_near_duplicates(documents(rows)), *RESULT_COLUMNS
        ) == collect_multiset(expected)


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    expected = run_reference_sql(
        near_duplicate_groups, read_documents(spark, corpus_dir)
    )
    assert collect_multiset(
        near_duplicate_groups(spark, corpus_dir)
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(documents([])).isEmpty()
