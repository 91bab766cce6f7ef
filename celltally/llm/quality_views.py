"""Two disjoint feature views of a document for co-training: text content and metadata."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.arrays import to_list_array, sum_by_group, mix64, split_text_batches
from celltally.llm.corpus import WHITE_SPACE, doc_id, text_or_empty
from celltally.llm.tasks import map_batches
from celltally.llm.words import Words, sort_groups

VIEWS = ("content", "metadata")

# Classes for the byte histogram. Two extra classes cover non-ASCII bytes and all remaining bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    WHITE_SPACE,
    ".,;:",
    "!?",
    "\"'()-",
)
_WORD_BUCKETS = 32
_CATEGORY_BUCKETS = 32


def build_feature_views(
    docs: DataFrame, categories: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each row's `doc_id` with fixed-length `content` and `metadata` feature arrays."""
    metadata = F.concat(*map(_one_hot, categories), *map(_magnitude_features, measures))
    df = docs.select(
        doc_id(), text_or_empty(), metadata.cast("array<float>").alias("metadata")
    )
    schema = "doc_id long, metadata array<float>, content array<float>"
    return map_batches(df, _add_content_features, schema)


def _one_hot(category: str) -> Column:
    bucket = F.pmod(F.xxhash64(category), _CATEGORY_BUCKETS)
    buckets = F.sequence(F.lit(0), F.lit(_CATEGORY_BUCKETS - 1))
    return F.transform(buckets, lambda x: (x == bucket).cast("double"))


def _magnitude_features(measure: str) -> Column:
    log_value = F.log1p(F.greatest(F.col(measure).try_cast("long"), F.lit(0)))
    return F.array(log_value, log_value * log_value, F.isnull(measure).cast("double"))


def _add_content_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_to_class = np.where(
        np.arange(256) < 128, len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1
    )
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        hashes, n_words = words.hashes(), np.maximum(words.counts, 1)
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
        word_features = (
            hashes == prev_hashes,
            sort_groups(hashes.copy(), words.offsets),
            sort_groups(hashes + mix64(prev_hashes), words.offsets),
            np.minimum(words.ends - words.starts, 30),
        )
        feature_blocks = [
            _normalised_histograms(
                byte_to_class[words.data],
                np.diff(words.byte_offsets),
                byte_to_class.max() + 1,
            ),
            _normalised_histograms(
                (hashes % _WORD_BUCKETS).view(np.int64), words.counts, _WORD_BUCKETS
            ),
            *(
                sum_by_group(values, words.offsets) / n_words
                for values in word_features
            ),
        ]
        features = np.sqrt(np.column_stack(feature_blocks), dtype=np.float32)
        content = to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        yield batch.drop_columns("text").append_column("content", content)


def _normalised_histograms(
    bin_ids: np.ndarray, group_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the fraction of items in each bin for consecutive groups of the given sizes."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * n_bins, group_sizes) + bin_ids
    )
    counts = np.bincount(flat_indices, minlength=len(group_sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(group_sizes, 1)[:, None]
