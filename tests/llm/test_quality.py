import pytest

from celltally.llm.quality import CoTrainingConfig, quality_scores, score_quality
from tests.llm.support import document, documents, edge_case_rows, random_words
from tests.support.rows import collect_multiset, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"


def test_content_view_learns_unlabelled_spam_type_from_metadata_view():
    # Synthetic spam: the labelled type is uppercase with exclamation marks, while the
    # unlabelled type is only repetitive.
    clean = [document(n, random_words(n, 80), "journal") for n in range(400)]
    uppercase = [
        document(n, "!! ".join(random_words(n, 80)).upper(), "farm")
        for n in range(400, 600)
    ]
    repetitive = [
        document(n, sorted(random_words(n, 8) * 10), "farm") for n in range(600, 800)
    ]
    labels = make_df(LABEL_SCHEMA, [(n, int(n < 400)) for n in range(200, 600)])

    def count_flagged_by_content(exchanges: int) -> int:
        config = CoTrainingConfig(exchanges=exchanges, confidence=0.9)
        docs = documents([*clean, *uppercase, *repetitive])
        scores_df = score_quality(docs, labels, ["source"], [], config)
        assert scores_df.filter("doc_id < 400 AND predicted = 0").isEmpty()
        return scores_df.filter("doc_id >= 600 AND content_score < 0.5").count()

    assert count_flagged_by_content(0) < 50
    assert count_flagged_by_content(2) > 190


def test_assigns_probability_to_every_edge_case_row():
    labels = [
        (9000, 0),
        (9001, 0),
        (9100, 1),
        (9100, 0),
        (9101, 1),
        (None, 1),
        (-5, None),
        (1, 1),
    ]
    scores_df = score_quality(
        documents(edge_case_rows()), make_df(LABEL_SCHEMA, labels)
    )
    assert collect_multiset(scores_df, "doc_id") == collect_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 < score < 1 for (score,) in collect_tuples(scores_df, "score"))


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()], ids=["no documents", "odd documents"]
)
def test_scores_default_to_one_half_without_labels(rows):
    scores_df = score_quality(documents(rows), make_df(LABEL_SCHEMA, []))
    assert collect_tuples(scores_df, "score", "predicted") == [(0.5, 1)] * len(rows)


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    scores_df = (
        quality_scores(spark, str(data_dir / "sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_multiset(scores_df, "quality", "predicted")
    assert confusion_matrix[0, 0] > 0.95 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]
