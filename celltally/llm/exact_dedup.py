"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.corpus import WHITE_SPACE, doc_id, read_documents, text_or_empty
from celltally.llm.sieve import BitmapFilter
from celltally.operators.joins import join_lookup, salted_join
from celltally.storage.workspace import materialize


def normalised_bytes() -> Column:
    """Return the document text as UTF-8 bytes with all ASCII whitespace removed."""
    text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text_or_empty()
    )
    return text.cast("binary")


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 256, carry: Sequence[Column] = ()
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII whitespace.

    Return one row per input row: `doc_id`, the `keep_id` of the retained document, `group_size`,
    `kept`, and the pass-through `carry` expressions. The document with the most code points is
    retained, with ties broken by smallest id (nulls last). Null, empty and blank texts form one
    group. Duplicate rows each count towards `group_size` and get the same result.

    The first scan computes each text's length and prefix hash. Only texts that match another on
    both are hashed in full, and the text itself is never shuffled.
    """
    content = F.col("content")
    normalised = docs.select(
        doc_id(),
        F.length(text_or_empty()).alias("code_points"),
        normalised_bytes().alias("content"),
        F.struct(doc_id(), *carry).alias("result"),
    )
    prefix_hash = F.xxhash64(F.substring(content, 1, prefix_bytes)).alias("prefix_hash")
    fingerprints = materialize(
        normalised.select(
            "doc_id", "result", F.length(content).alias("length"), prefix_hash
        )
    )
    same_length = _filter_duplicate_keys(fingerprints, "length")
    candidate_filter = BitmapFilter(
        materialize(_filter_duplicate_keys(same_length, "length", "prefix_hash")),
        ["doc_id"],
    )

    full_hash = F.unhex(F.sha2(content, 256)).alias("full_hash")
    hashed = materialize(
        candidate_filter.passed(normalised).select("*", full_hash).drop("content")
    )
    precedence = F.struct(-F.col("code_points"), F.isnull("doc_id"), "doc_id")
    groups = hashed.groupBy("full_hash").agg(
        F.min(precedence)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = salted_join(hashed, groups, ["full_hash"]).select(
        "result", "keep_id", "group_size"
    )
    singletons = candidate_filter.rejected(fingerprints).select(
        "result", "doc_id", F.lit(1)
    )
    results = grouped.union(singletons).select("keep_id", "group_size", "result.*")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return results.select(
        "doc_id", "keep_id", "group_size", is_kept, *results.columns[3:]
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    return join_lookup(df, duplicate_keys, keys, "left_semi")


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    digest = F.sha2(normalised_bytes(), 256).alias("text_sha256")
    return find_exact_duplicates(read_documents(spark, corpus), carry=[digest])
