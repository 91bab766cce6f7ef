import random
from collections import defaultdict

import pytest

from celltally.llm.corpus import read_documents
from celltally.llm.passages import remove_repeated_passages, repeated_passages
from celltally.session import session_settings
from tests.llm.support import (
    document,
    documents,
    replace_words,
    make_document_rows,
    edge_case_rows,
    random_words,
)
from tests.support.rows import collect_multiset, collect_tuples


def brute_force_passage_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, word count, count of words in repeated windows, and retained words."""
    window_index = defaultdict(list)
    distinct_docs = {(doc_id, text or "") for doc_id, text, *_ in rows}
    for doc in sorted(distinct_docs, key=lambda doc: (doc[0] is None, doc)):
        words = doc[1].encode().split()
        for start in range(len(words) - window_size + 1):
            window_index[tuple(words[start : start + window_size])].append((doc, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        positions for positions in window_index.values() if len(positions) > 1
    ):
        for rank, (doc, start) in enumerate(occurrences):
            repeated[doc].update(range(start, start + window_size))
            removed[doc].update(range(start, start + window_size) if rank else ())
    result = []
    for doc in ((doc_id, text or "") for doc_id, text, *_ in rows):
        words = doc[1].encode().split()
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed[doc]
        )
        result.append((doc[0], len(words), len(repeated[doc]), retained_words))
    return result


def summary(result_df) -> list[tuple]:
    rows = collect_tuples(result_df, "doc_id", "n_words", "repeated_words", "text")
    return [(*counts, tuple(text.encode().split())) for *counts, text in rows]


def test_removes_later_occurrences_and_preserves_remaining_whitespace():
    texts = [
        "one two three four",
        " é\tone two\nthree  end\n",
        "two three",
        "x two three four",
    ]
    assert sorted(
        collect_tuples(
            remove_repeated_passages(documents(make_document_rows(texts)), 3)
        )
    ) == [
        (0, True, 4, 4, 0, [], "one two three four"),
        (1, True, 5, 3, 3, [{"start": 1, "end": 4}], " é\tend\n"),
        (2, False, 2, 0, 0, [], "two three"),
        (3, True, 4, 3, 3, [{"start": 1, "end": 4}], "x "),
    ]


@pytest.mark.parametrize(("length", "alphabet"), [(1, 300), (6, 5), (12, 2)])
def test_partially_overlapping_texts_match_brute_force_across_batches(
    spark, length, alphabet
):
    rng = random.Random(length)
    texts = [
        [str(rng.randrange(alphabet)) for _ in range(rng.randrange(70))]
        for _ in range(60)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        actual = summary(
            remove_repeated_passages(documents(make_document_rows(texts)), length)
        )
    assert collect_multiset(actual) == collect_multiset(
        brute_force_passage_dedup(make_document_rows(texts), length)
    )


def test_edge_cases_hot_passages_and_periodic_texts_match_brute_force():
    hot_passage = random_words(1, 60)
    short_passage = random_words(2, 49)
    texts = [
        *(
            [*random_words(10 + n, n % 40), *hot_passage, *random_words(200 + n, n % 7)]
            for n in range(120)
        ),
        *([f"before{n % 30}", *short_passage, f"after{n}"] for n in range(40)),
        *(replace_words(random_words(3, 400), seed, 4) for seed in range(10)),
        ["again"] * 700,
        ["tick", "tock", "again"] * 90,
    ]
    rows = [
        *make_document_rows(texts),
        *edge_case_rows(),
        document(None, hot_passage),
        *[document(9200, hot_passage)] * 2,
    ]
    assert collect_multiset(
        summary(remove_repeated_passages(documents(rows)))
    ) == collect_multiset(brute_force_passage_dedup(rows, 50))


def test_sample_corpus_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    expected = brute_force_passage_dedup(
        collect_tuples(read_documents(spark, corpus_dir)), 50
    )
    assert collect_multiset(
        summary(repeated_passages(spark, corpus_dir))
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(documents([])).isEmpty()
