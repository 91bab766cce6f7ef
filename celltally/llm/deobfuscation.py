"""Deobfuscate leetspeak, spaced-out words and repeated letters with a noisy-channel model.

Each character of a token has several candidate decodings, each with a channel log-probability.
Viterbi decoding finds the most likely path under a character n-gram model of the corpus, so
"1d!0t", "i d i o t" and "idiiiot" all decode to the spelling seen in the corpus.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.arrays import to_list_array, sizes_to_offsets, group_text_batches
from celltally.llm.corpus import doc_id, text_or_empty
from celltally.llm.tasks import map_batches

# Maps each symbol to the letters it can substitute for.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Leading and trailing punctuation to strip from tokens, as it is never part of a word there.
_PUNCTUATION = "\"#%&')*,-./:;<=>?[]^_{}~«»“”„‘’…"

# Channel log-probabilities for a lookalike substitution, a filler inserted between letters,
# a doubled letter, and a letter repeated three or more times.
_SUBSTITUTION_LOG_PROB = math.log(0.1)
_INSERTION_LOG_PROB = math.log(0.1)
_DOUBLING_LOG_PROB = math.log(0.002)
_ELONGATION_LOG_PROB = math.log(0.1)

_NGRAM_ORDER = 5
# Weight of the lower-order estimate, as a pseudo-count.
_SMOOTHING = 4.0
_UNSEEN_CHAR_PROB = 1e-3
# Beam pruning limits: the maximum score gap to the best path, and the maximum number of paths.
_BEAM_MARGIN = 12.0
_BEAM_WIDTH = 8

_CACHE_SIZE = 2**17
# Matches either a sequence of letters with no consecutive repeats, or a run of one character.
_SEGMENT_PATTERN = re.compile(r"((?:([^\W\d_])(?!\2))+)|((.)\4*)", re.DOTALL)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")
_SPACED_CHARS_PATTERN = r"\s(?<=(?<!\S)\S\s)\s*+(?=\S\p{Punct}*+(?!\S))"


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts, up to order five, over space-padded lowercase words.

    All n-grams are stored in flat arrays, without pruning. `contexts` is sorted, and consecutive
    `offsets` delimit the `letters` that follow each context and their `counts`.
    """

    contexts: np.ndarray
    offsets: np.ndarray
    letters: str
    counts: np.ndarray

    def following(self, context: str) -> tuple[str, list[int], int]:
        """Return the letters observed after `context`, their counts and the total count."""
        idx = self.contexts.searchsorted(np.array(context, self.contexts.dtype))
        if idx == len(self.contexts) or self.contexts[idx] != context:
            return "", [], 0
        start, end = self.offsets[idx : idx + 2].tolist()
        counts = self.counts[start:end].tolist()
        return self.letters[start:end], counts, sum(counts)

    def restore(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode each `text`, as produced by `tokenisable_text`, into plain lowercase words."""
        decoder = _Decoder(self)
        for group in group_text_batches(batches):
            tokens, token_offsets = zip(*(_tokenise(batch["text"]) for batch in group))
            tokens = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
            distinct_tokens = (token.as_py() for token in tokens.dictionary)
            decoded = pa.array(map(decoder.read, distinct_tokens), pa.string())
            start = 0
            for batch, offsets in zip(group, token_offsets):
                words = decoded.take(tokens.indices[start : start + offsets[-1]])
                start += offsets[-1]
                text = pc.binary_join(to_list_array(words, offsets), "")
                yield batch.drop_columns("text").append_column(
                    "text", pc.ascii_rtrim(text, " ")
                )
        decoder.close()


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    return (
        pc.utf8_trim(token_lists.flatten(), _PUNCTUATION),
        token_lists.offsets.to_numpy(),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in group_text_batches(batches):
        tokens = pa.chunked_array(_tokenise(batch["text"])[0] for batch in group)
        yield pa.RecordBatch.from_struct_array(tokens.value_counts())


class _Decoder:
    def __init__(self, model: CharacterModel):
        self._following = lru_cache(_CACHE_SIZE)(model.following)
        self._advance = lru_cache(_CACHE_SIZE)(self._advance_afresh)
        self._readings = lru_cache(_CACHE_SIZE)(_get_candidate_decodings)

    def read(self, token: str) -> str:
        """Decode a token into its most likely words, each followed by a space."""
        if token.isalpha() and not _REPEATED_CHAR_PATTERN.search(token):
            return token + " "
        if (digits := token.replace("_", "")).isdigit():
            return self._read_digits(digits)
        # Maps each n-gram context to the score and backpointer of its best path.
        paths = {" ": (0.0, None)}
        for literal, _, run, _ in _SEGMENT_PATTERN.findall(token + " "):
            # Paths converge within a few literal letters, and a single path needs no scoring.
            while literal and len(paths) > 1:
                paths = self._extend(paths, literal[0])
                literal = literal[1:]
            if literal:
                ((context, (score, backptr)),) = paths.items()
                paths = {
                    (context + literal)[1 - _NGRAM_ORDER :]: (score, (backptr, literal))
                }
            elif run:
                paths = self._extend(paths, run)
        return _backtrack_words(paths[" "][1])

    def close(self) -> None:
        """Break the cache's reference cycle so that the model does not outlive the task."""
        del self._advance

    def _read_digits(self, digits: str) -> str:
        """Decode digits as a word, or return an empty string if they are more likely a number.

        Dropping a whole token has zero cost in the lattice and would outscore any word. Instead,
        every digit is decoded as a letter using only n-grams seen in the corpus, and the best path
        must outscore the same number of unseen characters.
        """
        paths = {" ": (0.0, None)}
        for literal, _, run, _ in _SEGMENT_PATTERN.findall(digits + " "):
            if literal or not (paths := self._extend(paths, run, known_only=True)):
                return ""
        score, backptr = paths[" "]
        return (
            _backtrack_words(backptr)
            if score > len(digits) * math.log(_UNSEEN_CHAR_PROB)
            else ""
        )

    def _is_known(self, context: str, letters: str) -> bool:
        for letter in letters:
            if letter not in self._following(context)[0]:
                return False
            context = (context + letter)[1 - _NGRAM_ORDER :]
        return True

    def _extend(
        self, paths: dict[str, tuple], run: str, known_only: bool = False
    ) -> dict[str, tuple]:
        next_paths = {}
        for letters, channel_log_prob in self._readings(run):
            if known_only and run != " " and not letters.isalpha():
                continue
            for context, (score, backptr) in paths.items():
                if known_only and not self._is_known(context, letters):
                    continue
                next_context, model_log_prob = self._advance(context, letters)
                next_score = score + channel_log_prob + model_log_prob
                if (
                    next_context not in next_paths
                    or next_score > next_paths[next_context][0]
                ):
                    next_paths[next_context] = (next_score, (backptr, letters))
        return _prune_beam(next_paths) if len(next_paths) > 2 else next_paths

    def _advance_afresh(self, context: str, letters: str) -> tuple[str, float]:
        """Return the context after `letters` and their log-probability. A space ends a word."""
        log_prob = 0.0
        for letter in letters:
            if letter != " " or context != " ":
                probability = _UNSEEN_CHAR_PROB
                for start in range(len(context), -1, -1):
                    next_letters, counts, total = self._following(context[start:])
                    count = (
                        counts[idx] if (idx := next_letters.find(letter)) >= 0 else 0
                    )
                    probability = (count + _SMOOTHING * probability) / (
                        total + _SMOOTHING
                    )
                log_prob += math.log(probability)
                context = (
                    " " if letter == " " else (context + letter)[1 - _NGRAM_ORDER :]
                )
        return context, log_prob


def _backtrack_words(backptr: tuple | None) -> str:
    parts = []
    while backptr:
        backptr, letters = backptr
        parts.append(letters)
    return "".join(word + " " for word in "".join(reversed(parts)).split())


def _prune_beam(paths: dict[str, tuple]) -> dict[str, tuple]:
    top_paths = sorted(paths.items(), key=lambda path: -path[1][0])[:_BEAM_WIDTH]
    min_score = top_paths[0][1][0] - _BEAM_MARGIN
    return {context: path for context, path in top_paths if path[0] >= min_score}


def _get_candidate_decodings(run: str) -> list[tuple[str, float]]:
    """Return (decoding, channel log-probability) candidates for a run of one character."""

    def get_spellings(letter: str, log_prob: float) -> list[tuple[str, float]]:
        if len(run) == 1:
            return [(letter, log_prob)]
        single_score, double_score = (
            (_DOUBLING_LOG_PROB, 0.0)
            if len(run) == 2
            else (_ELONGATION_LOG_PROB, _ELONGATION_LOG_PROB)
        )
        return [
            (letter, log_prob + single_score),
            (letter * 2, log_prob + double_score),
        ]

    if unicodedata.category(run[0])[0] in "LM":
        return get_spellings(run[0], 0.0)
    if run[0] == " ":
        return [(" ", 0.0)]
    candidates = [(" ", 0.0), ("", _INSERTION_LOG_PROB)]
    for letter in _LOOKALIKES.get(run[0], ""):
        candidates += get_spellings(letter, _SUBSTITUTION_LOG_PROB)
    return candidates


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character model by counting the n-grams in all documents."""
    tokens = map_batches(
        docs.select(text_or_empty()), _count_tokens, "values string, counts long"
    )
    word = F.explode(F.regexp_extract_all("values", F.lit(r"[\p{L}\p{M}]{1,100}"), 0))
    words = (
        tokens.withColumn("word", word)
        .groupBy("word")
        .agg(F.sum("counts").alias("count"))
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    end = F.col("end")
    longest_ngrams = (
        words.withColumn("end", F.explode(F.sequence(F.lit(2), F.length(padded))))
        .groupBy(F.right(F.left(padded, end), F.lit(_NGRAM_ORDER)).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    ngrams = (
        longest_ngrams.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.length("gram")))
        )
        .groupBy(F.right("gram", "length").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    letter_count = F.struct(F.right("gram", F.lit(1)).alias("letter"), "count")
    table = (
        ngrams.groupBy(F.left("gram", F.length("gram") - 1).alias("context"))
        .agg(F.collect_list(letter_count).alias("next"))
        .select(
            "context", F.array_join("next.letter", "").alias("letters"), "next.count"
        )
        .toArrow()
        .sort_by("context")
    )
    return CharacterModel(
        table["context"].to_numpy().astype(f"U{_NGRAM_ORDER - 1}"),
        sizes_to_offsets(pc.list_value_length(table["count"]).to_numpy()),
        "".join(table["letters"].to_pylist()),
        pc.list_flatten(table["count"]).to_numpy(),
    )


def tokenisable_text() -> Column:
    """Join single characters with underscores so that a spaced-out word becomes one token."""
    return F.regexp_replace(text_or_empty(), _SPACED_CHARS_PATTERN, "_").alias("text")


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return each row's `doc_id` and decoded `text`: lowercase words separated by single spaces."""
    texts = docs.select(doc_id(), tokenisable_text())
    return map_batches(texts, model.restore, "doc_id long, text string")
