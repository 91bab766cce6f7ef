from collections import Counter

import pytest

from celltally.llm.corpus import read_documents
from celltally.llm.sentence_pieces import decode_pieces, get_default_model_path
from celltally.storage.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    document,
    documents,
    replace_words,
    make_document_rows,
    edge_case_rows,
    random_words,
)
from tests.support.rows import collect_multiset, collect_tuples


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def run_stages_separately(spark, docs, corpus_dir) -> list:
    results = [docs]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(df.columns == docs.columns for df in results[:-1])
    return results


def test_each_stage_removes_only_expected_documents(spark, corpus):
    original = random_words(1, 200)
    # The obfuscated insult is synthetic test data.
    toxic_row = document(
        1, [*random_words(2, 300), "you", "1d10t", *random_words(3, 5)]
    )
    duplicate_rows = make_document_rows(
        [original, "\n".join(original), replace_words(original, 0, 2)], start=2
    )
    null_id_rows = [
        document(None, replace_words(random_words(4, 200), seed, 1))
        for seed in range(3)
    ]
    docs = documents([toxic_row, *duplicate_rows, *null_id_rows, *edge_case_rows()])
    *stage_dfs, encoded_df = run_stages_separately(spark, docs, corpus)
    input_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(doc_id for (doc_id,) in collect_tuples(df, "doc_id"))
        for df in stage_dfs
    )
    assert input_ids - non_toxic_ids == {1: 1}
    assert non_toxic_ids - exact_deduped_ids == {
        3: 1,
        9000: 1,
        9001: 1,
        None: 1,
        9100: 2,
    }
    assert exact_deduped_ids - near_deduped_ids == {4: 1, None: 2}
    assert mixed_ids.keys() <= near_deduped_ids.keys()
    assert max(collect_multiset(stage_dfs[-1]).values()) == 2
    assert collect_multiset(
        decode_pieces(encoded_df, get_default_model_path())
    ) == collect_multiset(stage_dfs[-1], "doc_id", "text")


def test_empty_input_returns_no_rows_at_every_stage(spark, corpus):
    assert all(
        df.isEmpty() for df in run_stages_separately(spark, documents([]), corpus)
    )


def test_sample_corpus_is_deduplicated_and_tokenized(spark, corpus):
    doc_counts = collect_multiset(
        decode_pieces(run(spark, corpus), get_default_model_path())
    )
    assert (
        doc_counts.keys()
        <= collect_multiset(read_documents(spark, corpus), "doc_id", "text").keys()
    )
    assert len({text for _, text in doc_counts}) == len(doc_counts) > 600
    assert set(doc_counts.values()) == {1, 2}
