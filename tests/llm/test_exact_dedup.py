import pytest

from celltally.llm import sieve
from celltally.llm.corpus import read_documents
from celltally.llm.exact_dedup import exact_duplicate_groups, find_exact_duplicates
from celltally.session import session_settings
from tests.llm.support import (
    run_reference_sql,
    document,
    documents,
    make_document_rows,
    edge_case_rows,
    write_corpus,
)
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import collect_multiset


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id():
    rows = [
        *make_document_rows(["a b", "a\n b", " ab\t", "A b", "a b"]),
        document(None, "a  b"),
    ]
    assert collect_multiset(find_exact_duplicates(documents(rows))) == collect_multiset(
        [
            (0, 1, 4, False),
            (1, 1, 4, True),
            (2, 1, 4, False),
            (None, 1, 4, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ]
    )


def test_distinguishes_texts_with_same_length_and_prefix():
    rows = make_document_rows(["p" * 999 + suffix for suffix in "aba"])
    assert collect_multiset(
        find_exact_duplicates(documents(rows)), "keep_id"
    ) == collect_multiset([(0,), (1,), (0,)])


@pytest.mark.parametrize("large_scale", [False, True])
def test_edge_cases_and_hot_key_match_reference_sql(
    spark, tmp_path, monkeypatch, large_scale
):
    docs = documents(
        [
            *edge_case_rows(),
            *make_document_rows("hot" + " " * (n % 3) for n in range(300)),
        ]
    )
    if large_scale:
        monkeypatch.setattr(sieve, "_SLOTS", 1)
    with session_settings(spark, NO_BROADCASTS if large_scale else {}):
        actual = collect_multiset(
            exact_duplicate_groups(spark, write_corpus(tmp_path, documents=docs))
        )
    assert actual == collect_multiset(run_reference_sql(exact_duplicate_groups, docs))


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    expected = run_reference_sql(
        exact_duplicate_groups, read_documents(spark, corpus_dir)
    )
    assert collect_multiset(
        exact_duplicate_groups(spark, corpus_dir)
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows():
    assert find_exact_duplicates(documents([])).isEmpty()
