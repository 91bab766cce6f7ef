"""Readers for corpus tables, and document column expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc_no", "text_hash")
_NULL_ID_SENTINEL = 2**63 - 1

_FOLDS = 5


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{corpus}/documents.parquet")


def read_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{corpus}/embeddings.parquet")


def read_training_labels(spark: SparkSession, corpus: str, label_col: str) -> DataFrame:
    """Read a 0/1 column of the labels table as `label`, excluding held-out documents."""
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def held_out() -> Column:
    """Flag documents in the 20% holdout set used to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def build_doc_key() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions, which sort by id with null ids last."""
    return [
        F.coalesce(doc_id(), F.lit(_NULL_ID_SENTINEL)).alias("doc_no"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sample_labelled_rows(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id` and `label` for a deterministic, uniform sample of at most `limit` rows.

    Labels other than 0 and 1 are ignored. Conflicting labels for the same id resolve to 1.
    """
    valid_labels = labels.filter(F.col("label").cast("int").isin(0, 1))
    return (
        valid_labels.groupBy(doc_id())
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .join(df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
