"""Passage deduplication using a sparse suffix array over the words of all documents.

A window is `min_words` consecutive words. Its minimiser, or seed, is the shorter n-gram within it
that has the smallest hash, so identical windows select the same offset. Only suffixes that start at
a minimiser are sorted, about one in eighteen. Adjacent sorted suffixes are compared, and matches
are extended to the left and right. Where a suffix may match a non-adjacent one, the few unresolved
windows are verified by a join on their hashes, so no duplicates are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.arrays import (
    to_list_array,
    columns,
    unflatten_bytes,
    find_true_runs,
    flatten_structs,
    sum_by_group,
    sizes_to_offsets,
    pack_rows,
    split_text_batches,
    expand_group_indices,
    unpack_rows,
)
from celltally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id,
    build_doc_key,
    read_documents,
    text_or_empty,
)
from celltally.llm.sieve import BitmapFilter, left_join_sparse
from celltally.llm.tasks import map_batches
from celltally.llm.words import RollingHashes, Words
from celltally.operators.joins import salted_join
from celltally.storage.workspace import materialize

_SPAN_COLUMNS = (*DOC_KEY_COLUMNS, "start", "end", "later")
_MINIMISER_SCHEMA = """doc_no long, text_hash long, seed long, position int, start int, end int,
    repeated boolean, later boolean"""
_SUFFIX_SCHEMA = (
    "doc_no long, text_hash long, seed long, position int, after binary, before binary"
)
_MATCH_SCHEMA = "doc_no long, text_hash long, seed long, start int, end int, later boolean, doubt long"
_CLEANED_SCHEMA = """doc_id long, has_repeats boolean, n_words long, repeated_words long,
    removed_words long, removed_spans array<struct<start: long, end: long>>, text string"""


@dataclass(frozen=True)
class _SuffixArray:
    """Executor-side suffix array steps. A span is flagged `later` if it has an earlier occurrence."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend on either side of its seed."""
        return self.min_words - self.seed_words

    def select(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each minimiser with the span covered by the windows that select it.

        Spans repeated within a text are flagged here: in periodic text every word is a minimiser,
        and sorting them all would make the suffix array dense.
        """
        for batch in split_text_batches(batches):
            words = Words(batch["text"])
            text_idx, word_idx = expand_group_indices(
                np.maximum(words.counts - self.min_words + 1, 0)
            )
            if not len(text_idx):
                continue
            hashes = RollingHashes(words.hashes())
            positions = np.arange(len(words.starts) - self.seed_words + 1)
            seeds = hashes.between(positions, positions + self.seed_words)
            window_starts = words.offsets[text_idx] + word_idx
            minimisers = _sliding_argmin(seeds, self.reach + 1)[window_starts]
            first_window = np.flatnonzero(np.diff(minimisers, prepend=-1))
            text_idx, seed_pos, start = (
                text_idx[first_window],
                minimisers[first_window],
                window_starts[first_window],
            )
            end = (
                start
                + np.diff(first_window, append=len(minimisers))
                + self.min_words
                - 1
            )
            _, first_idx, inverse, counts = np.unique_all(
                hashes.between(start, end) + text_idx.view("u8")
            )
            positions = {"position": seed_pos, "start": start, "end": end}
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in DOC_KEY_COLUMNS}
                | {"seed": seeds[seed_pos].view(np.int64)}
                | {
                    name: (pos - words.offsets[text_idx]).astype(np.int32)
                    for name, pos in positions.items()
                }
                | {
                    "repeated": counts[inverse] > 1,
                    "later": first_idx[inverse] != np.arange(len(inverse)),
                }
            )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield word hashes after and before each seed, nearest first and zero outside its span."""
        context_offsets = np.arange(self.reach)
        for batch in split_text_batches(batches):
            words = Words(batch["text"])
            word_hashes = np.maximum(words.hashes().astype(np.uint32), 1)
            minimisers, sizes = flatten_structs(batch["minimisers"])
            text_idx, _ = expand_group_indices(sizes)
            seed_pos, start, end = (
                (pos + words.offsets[text_idx])[:, None]
                for pos in columns(minimisers, "position", "start", "end")
            )
            output = {name: batch[name].take(text_idx) for name in DOC_KEY_COLUMNS}
            output |= {"seed": minimisers["seed"], "position": minimisers["position"]}
            after = seed_pos + self.seed_words + context_offsets
            before = seed_pos - 1 - context_offsets
            for side, pos in (("after", after), ("before", before)):
                output[side] = pack_rows(
                    word_hashes.take(pos, mode="clip") * ((start <= pos) & (pos < end))
                )
            yield pa.record_batch(output)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spans shared by adjacent sorted suffixes, and unresolved window hashes as `doubt`.

        The matrices have one column per suffix and one row per possible offset of the seed within
        a window. Adjacent suffixes that share a window form a run. Other occurrences of that window
        can only be where the right context still matches, or outside this batch.
        """
        seed_offsets = np.arange(self.reach + 1)[:, None]
        for batch in batches:
            (seed,) = columns(batch, "seed")
            after, before = (
                unpack_rows(batch[side], np.uint32) for side in ("after", "before")
            )
            right_matches = (seed[1:] == seed[:-1]) & (
                _common_prefix_lengths(after) >= self.reach - seed_offsets
            )
            window_matches = np.pad(
                right_matches & (_common_prefix_lengths(before) >= seed_offsets),
                ((0, 0), (1, 1)),
            )
            may_continue = np.pad(right_matches, ((0, 0), (1, 1)), constant_values=True)
            is_run_start = ~window_matches[:, :-1]
            is_run_end = ~window_matches[:, 1:]
            run_id = is_run_start.cumsum().reshape(is_run_start.shape) - 1

            corpus_rank = np.lexsort(
                columns(batch, "position", *reversed(DOC_KEY_COLUMNS))
            ).argsort()
            min_rank = np.minimum.reduceat(
                np.tile(corpus_rank, len(seed_offsets)), np.flatnonzero(is_run_start)
            )
            is_later = corpus_rank != min_rank[run_id]
            yield self._spans(batch, is_later, later=True)
            yield self._spans(
                batch, ~is_later & ~(is_run_start & is_run_end), later=False
            )

            left_length, right_length = (
                np.count_nonzero(side, axis=1) for side in (before, after)
            )
            in_bounds = (left_length >= seed_offsets) & (
                right_length >= self.reach - seed_offsets
            )
            is_unresolved = (
                may_continue[:, :-1][is_run_start] | may_continue[:, 1:][is_run_end]
            )
            offset, row_idx = np.nonzero(in_bounds & ~is_later & is_unresolved[run_id])
            context = np.hstack([before[:, ::-1], seed.view(np.uint64)[:, None], after])
            start = row_idx * context.shape[1] + self.reach - offset
            window_hashes = RollingHashes(context.ravel()).between(
                start, start + self.reach + 1
            )
            yield self._matches(
                batch,
                row_idx,
                offset,
                offset,
                False,
                pa.array(window_hashes.view(np.int64)),
            )

    def _spans(
        self, batch: pa.RecordBatch, window_mask: np.ndarray, later: bool
    ) -> pa.RecordBatch:
        """Merge each suffix's selected windows into one span; they all overlap at its seed."""
        row_idx = np.flatnonzero(window_mask.any(axis=0))
        min_offset = window_mask[:, row_idx].argmax(axis=0)
        max_offset = self.reach - window_mask[::-1, row_idx].argmax(axis=0)
        return self._matches(
            batch,
            row_idx,
            min_offset,
            max_offset,
            later,
            pa.nulls(len(row_idx), pa.int64()),
        )

    def _matches(
        self,
        batch: pa.RecordBatch,
        row_idx: np.ndarray,
        min_offset: np.ndarray,
        max_offset: np.ndarray,
        later: bool,
        window_hashes: pa.Array,
    ) -> pa.RecordBatch:
        seed_pos = batch["position"].to_numpy()[row_idx]
        start, end = np.int32(
            [seed_pos - max_offset, seed_pos - min_offset + self.min_words]
        )
        match_columns = {
            "start": start,
            "end": end,
            "later": np.full(len(row_idx), later),
            "doubt": window_hashes,
        }
        return pa.record_batch(
            {key: batch[key].take(row_idx) for key in (*DOC_KEY_COLUMNS, "seed")}
            | match_columns
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _common_prefix_lengths(word_hashes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the next."""
    is_match = (word_hashes[1:] == word_hashes[:-1]) & (word_hashes[1:] != 0)
    return np.logical_and.accumulate(is_match, axis=1).sum(axis=1)


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(pos, minlength=length + 1) for pos in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Remove the spans flagged `later` from each text, including their trailing whitespace."""
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        spans, span_counts = flatten_structs(batch["spans"])
        start, end, is_later = columns(spans, "start", "end", "later")
        text_offset = np.repeat(words.offsets[:-1], span_counts)
        is_repeated = _coverage_mask(
            len(words.starts), text_offset + start, text_offset + end
        )
        is_removed = _coverage_mask(
            len(words.starts),
            (text_offset + start)[is_later],
            (text_offset + end)[is_later],
        )

        run_starts, run_ends = find_true_runs(is_removed, words.offsets)
        span_offsets = np.searchsorted(run_starts, words.offsets)
        text_idx, _ = expand_group_indices(np.diff(span_offsets))
        next_word_start = np.append(words.starts, len(words.data))[run_ends]
        byte_ranges = words.starts[run_starts], np.minimum(
            next_word_start, words.byte_offsets[text_idx + 1]
        )
        data = (
            words.data[~_coverage_mask(len(words.data), *byte_ranges)]
            if len(run_starts)
            else words.data
        )
        byte_offsets = (
            words.byte_offsets
            - sizes_to_offsets(byte_ranges[1] - byte_ranges[0])[span_offsets]
        )
        bounds = [
            run_starts - words.offsets[text_idx],
            run_ends - words.offsets[text_idx],
        ]
        removed_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "has_repeats": span_counts > 0,
                "n_words": words.counts,
                "repeated_words": sum_by_group(is_repeated, words.offsets),
                "removed_words": sum_by_group(is_removed, words.offsets),
                "removed_spans": to_list_array(removed_spans, span_offsets),
                "text": unflatten_bytes(data, byte_offsets).view(pa.string()),
            }
        )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Keep only the first occurrence of each `min_words`-word passage, within or across documents.

    Words are compared exactly, ignoring the whitespace between them. Occurrences are ordered by
    document id (nulls last), then by position within the document.

    Returns one row per input row: `doc_id`, `has_repeats`, `n_words`, `repeated_words` (words in
    any occurrence of a repeated passage), `removed_words` (words in a later occurrence),
    `removed_spans` (zero-based word ranges) and the remaining `text`. Rows with the same id and
    text are treated as one document and are not deduplicated against each other.
    """
    suffix_array = _SuffixArray(min_words, seed_words=max(1, min_words // 3))
    texts = docs.select(doc_id(), *build_doc_key(), text_or_empty())
    minimisers = materialize(map_batches(texts, suffix_array.select, _MINIMISER_SCHEMA))

    # A suffix with a unique seed cannot match another, so exclude it from the sort.
    first_occurrences = minimisers.filter("NOT later")
    shared_seeds = materialize(
        first_occurrences.groupBy("seed").count().filter("count > 1").select("seed")
    )
    candidates = materialize(
        salted_join(
            BitmapFilter(shared_seeds, ["seed"]).passed(first_occurrences),
            shared_seeds,
            ["seed"],
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("seed", "position", "start", "end")).alias(
                "minimisers"
            )
        )
    )
    candidate_texts = (
        BitmapFilter(candidates, DOC_KEY_COLUMNS)
        .passed(texts.drop("doc_id"))
        .dropDuplicates(list(DOC_KEY_COLUMNS))
    )
    suffixes = map_batches(
        candidate_texts.join(candidates, list(DOC_KEY_COLUMNS)),
        suffix_array.describe,
        _SUFFIX_SCHEMA,
    )
    sorted_suffixes = suffixes.orderBy(
        "seed", "after", "before", *DOC_KEY_COLUMNS, "position"
    )
    matches = materialize(
        map_batches(sorted_suffixes, suffix_array.compare, _MATCH_SCHEMA)
    )

    spans = materialize(
        minimisers.filter("repeated")
        .select(*_SPAN_COLUMNS)
        .union(matches.filter("doubt IS NULL").select(*_SPAN_COLUMNS))
        .union(_verify_candidate_windows(matches.filter("doubt IS NOT NULL")))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end", "later")).alias("spans"))
    )
    return map_batches(
        left_join_sparse(texts, spans, DOC_KEY_COLUMNS),
        _remove_duplicate_spans,
        _CLEANED_SCHEMA,
    )


def _verify_candidate_windows(windows: DataFrame) -> DataFrame:
    """Return the spans of the unresolved windows that occur more than once."""
    location = F.struct(*DOC_KEY_COLUMNS, "start")
    join_keys = ["seed", "doubt"]
    window_stats = windows.groupBy(*join_keys).agg(
        F.count("*").alias("n"), F.min(location).alias("first")
    )
    joined = salted_join(windows, window_stats.filter("n > 1"), join_keys)
    return joined.withColumn("later", location != F.col("first")).select(*_SPAN_COLUMNS)


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document with previously seen passages of 50 or more words removed."""
    return remove_repeated_passages(read_documents(spark, corpus))
