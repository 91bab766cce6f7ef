"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from celltally.llm.deobfuscation import deobfuscate, fit_character_model
from celltally.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tests.llm.support import (
    documents,
    replace_words,
    make_document_rows,
    edge_case_rows,
    random_words,
    write_corpus,
)
from tests.support.rows import collect_multiset, make_df, collect_tuples

INSULTS = ["idiot", "worthless", "stupid", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!!": "idiot",
    "i d i o t.": "idiot",
    "i  d   i  o  t": "idiot",
    "l\no\r\ns\te\nr": "loser",
    "s-t-u-p-i-d": "stupid",
    "$ t u p 1 d": "stupid",
    "stuuuuupiiiid": "stupid",
    "st*pid": "stupid",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "l0​s3r": "loser",
    "idiot,loser": "idiot loser",
}


def labelled_texts() -> list[tuple[list[str], int]]:
    clean = [
        ([*replace_words(random_words(n, 60), n, 1), "looser", "well-known"], 0)
        for n in range(200)
    ]
    toxic = [
        ([*random_words(n, 30), INSULTS[n % 4], *random_words(1000 + n, 30)], 1)
        for n in range(200, 280)
    ]
    template = [*random_words(999, 60), "bystander", "said", "idiot"]
    return [
        *clean,
        *toxic,
        *((replace_words(template[:60], n, 1) + template[60:], 1) for n in range(20)),
    ]


def training_tables():
    texts, labels = zip(*labelled_texts())
    return documents(make_document_rows(texts)), make_df(
        "doc_id long, label int", enumerate(labels)
    )


@pytest.fixture(scope="module")
def model():
    return fit_toxicity(*training_tables())


def predictions(model, texts) -> list[int]:
    scores_df = score_toxicity(documents(make_document_rows(texts)), model)
    return [
        predicted
        for _, predicted in sorted(collect_tuples(scores_df, "doc_id", "predicted"))
    ]


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    cases = OBFUSCATIONS | {
        "Looser, well-known (2022)": "looser well known",
        "unheard": "unheard",
    }
    restored_rows = sorted(
        collect_tuples(
            deobfuscate(documents(make_document_rows(cases)), model.characters)
        )
    )
    assert [text for _, text in restored_rows] == list(cases.values())


def test_restores_rare_word_in_corpus_dominated_by_another_script():
    rng = Random(0)
    cjk_chars = [chr(0x4E00 + n) for n in range(500)]
    cjk_words = ["".join(rng.choices(cjk_chars, k=20)) for _ in range(4000)]
    docs = documents(make_document_rows([[*cjk_words, "idiot"]] * 5 + [cjk_words] * 6))
    restored_df = deobfuscate(
        documents(make_document_rows(["1d10t"])), fit_character_model(docs)
    )
    assert collect_tuples(restored_df, "text") == [("idiot",)]


def test_detects_all_digit_obfuscations_and_drops_plain_numbers():
    texts = ["7007", "7 0 0 7", "700007.", "2022 1234567890 ²٣"]
    corpus, labels = zip(*labelled_texts())
    corpus = [
        ["toot" if word == "loser" else word for word in words] for words in corpus
    ]
    labels = make_df("doc_id long, label int", enumerate(labels))
    model = fit_toxicity(documents(make_document_rows(corpus)), labels)
    restored_rows = sorted(
        collect_tuples(
            deobfuscate(documents(make_document_rows(texts)), model.characters)
        )
    )
    assert [text for _, text in restored_rows] == ["toot", "toot", "toot", ""]
    assert predictions(model, texts) == [1, 1, 1, 0]


def test_detects_single_obfuscated_insult_at_end_of_long_text(model):
    assert set(
        predictions(
            model, ([*random_words(5, 20_000), insult] for insult in OBFUSCATIONS)
        )
    ) == {1}


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(model):
    texts = [
        random_words(6, 20_000),
        [*random_words(999, 60), "bystander", "said"],
        "looser",
    ]
    assert predictions(model, texts) == [0, 0, 0]


def test_edge_case_rows_are_not_flagged_and_empty_texts_score_lowest(model):
    scored_rows = collect_tuples(score_toxicity(documents(edge_case_rows()), model))
    assert [(doc_id, predicted) for doc_id, _, predicted in scored_rows] == [
        (row[0], 0) for row in edge_case_rows()
    ]
    assert [score for _, score, _ in scored_rows[:3]] == pytest.approx([model.leak] * 3)
    assert max(score for _, score, _ in scored_rows) < 0.1


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()], ids=["no documents", "one class"]
)
def test_flags_nothing_when_training_data_is_missing_a_class(rows):
    labels = make_df(
        "doc_id long, label int", [(9100, 1), (9100, 0), (None, 0), (9003, None)]
    )
    scores_df = score_toxicity(documents(rows), fit_toxicity(documents(rows), labels))
    assert collect_tuples(scores_df, "predicted") == [(0,)] * len(rows)


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path):
    docs, labels = training_tables()
    held_out_ids = [n for n in range(300) if zlib.crc32(str(n).encode()) % 5 == 0]
    flipped_label = F.col("label").bitwiseXOR(
        F.col("doc_id").isin(held_out_ids).cast("int")
    )
    variants = {
        "a": (docs, F.col("label")),
        "b": (docs.drop("source", "lang"), flipped_label),
    }
    results = []
    for name, (variant_df, toxic_col) in variants.items():
        tables = {
            "documents": variant_df,
            "labels": labels.withColumn("toxic", toxic_col),
        }
        results.append(
            collect_multiset(
                toxicity_scores(spark, write_corpus(tmp_path / name, **tables))
            )
        )
    assert results[0] == results[1]
    assert (
        sorted(doc_id for doc_id, held_out, *_ in results[0] if held_out)
        == held_out_ids
    )


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scores_df = (
        toxicity_scores(spark, corpus_dir).filter("held_out").join(labels, "doc_id")
    )
    # Some low-quality documents are labelled toxic although no insult remains in their text.
    confusion_matrix = collect_multiset(
        scores_df.filter("toxic = 0 OR quality = 1"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
