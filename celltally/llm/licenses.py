"""License detection as an exact set-similarity join between text blocks and license templates.

The join follows PPJoin (Xiao, Wang, Lin and Yu, WWW 2008), with containment as the similarity
measure. Tokens are word bigrams, so a notice's words scattered through ordinary prose don't
match. Case, punctuation and line breaks are ignored.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import nested_lit
from celltally.llm.corpus import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    doc_id,
    build_doc_key,
    read_documents,
    text_or_empty,
)
from celltally.llm.license_texts import PHRASES, TEMPLATES
from celltally.operators.joins import join_lookup
from celltally.storage.workspace import materialize

LabelledTexts = Sequence[tuple[str, str]]

# Lower-case ASCII letters, digits and all non-ASCII characters. The JVM matches these ranges
# several times faster than the equivalent negated character class.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_INDEX_TYPE = """array<struct<
    rank: int, template: int, label: string, template_at: int, template_ranks: array<int>,
    required: int>>"""
# Cap the total number of template tokens because the prefix index is broadcast.
_MAX_TEMPLATE_TOKENS = 20_000


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Summarise the license names and notices found in each input row.

    `n_words` is the word count. `n_base` is the number of occurrences of `phrases`, `first_word`
    and `last_word` are their minimum and maximum start positions (null if there are none), and
    `base_labels` lists their labels. `labels` also includes those from `find_template_matches`.
    `score` is 1 if a phrase matches, else the highest containment of a matched template, else 0.

    A text with no words gets an empty string for its labels. Rows with a null id and duplicate
    rows are scanned normally.
    """
    template_matches = materialize(
        find_template_matches(docs, templates, threshold)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.array_join(F.collect_set("label"), ",").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    occurrences = F.concat(
        *(
            _find_phrase_positions(label, _tokenise_phrase(phrase))
            for label, phrase in phrases
        )
    )
    phrase_matches = docs.select(doc_id(), *build_doc_key(), _tokenise_text()).select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        F.size("words").cast("long").alias("n_words"),
        occurrences.alias("places"),
    )
    starts = F.col("places.start")
    phrase_labels = F.col("places.label")
    template_labels = F.coalesce(F.split("matched", ","), F.array())
    return join_lookup(
        phrase_matches, template_matches, DOC_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _concat_distinct_labels(phrase_labels).alias("base_labels"),
        _concat_distinct_labels(F.concat(phrase_labels, template_labels)).alias(
            "labels"
        ),
        F.greatest((F.size("places") > 0).cast("double"), "containment").alias("score"),
    )


def find_template_matches(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Match text blocks to every template whose token containment is at least `threshold`.

    Returns the document key, the block's `first_word`, the `template` index, its `label` and the
    `containment`. Blocks are twice as long as the longest template and overlap by half, so a
    notice at any position fits entirely within a block. Duplicate rows are reported once.
    """
    template_tokens = [
        [" ".join(pair) for pair in pairwise(_tokenise_phrase(text))]
        for _, text in templates
    ]
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not (
        template_tokens
        and all(template_tokens)
        and sum(map(len, template_tokens)) <= _MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"templates need two words each, {_MAX_TEMPLATE_TOKENS} at most in all"
        )
    tokenised = docs.select(doc_id(), *build_doc_key(), _tokenise_text()).withColumn(
        "tokens", _word_bigrams()
    )
    ranks = _rank_tokens_by_rarity(
        tokenised, {token for tokens in template_tokens for token in tokens}
    )
    entries = _build_prefix_index(
        templates,
        [{ranks[token] for token in seq} for seq in template_tokens],
        threshold,
    )
    indexed_ranks = {entry["rank"] for entry in entries}
    blocks = _find_candidate_blocks(
        tokenised,
        stride=max(map(len, template_tokens)),
        ranks=ranks,
        rare=[token for token, rank in ranks.items() if rank in indexed_ranks],
    )
    prefix_index = docs.sparkSession.range(1).select(
        F.inline(nested_lit(entries, _INDEX_TYPE))
    )

    block_size = F.size("ranks")
    template_size = F.size("template_ranks")
    min_overlap = F.col("required")
    length_filter = block_size >= min_overlap
    prefix_filter = F.col("block_at") <= block_size - min_overlap
    max_suffix_overlap = (
        F.least(block_size - F.max("block_at"), template_size - F.max("template_at"))
        - 1
    )
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    match_columns = ["doc_id", *DOC_KEY_COLUMNS, "first_word", "template", "label"]
    return (
        blocks.select("*", F.posexplode_outer("ranks").alias("block_at", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .filter(length_filter & prefix_filter)
        .groupBy(*match_columns, "ranks", "template_ranks", "required")
        .agg((F.count("*") + max_suffix_overlap).alias("best_by_position"))
        .filter((F.col("best_by_position") >= min_overlap) & (overlap >= min_overlap))
        .select(*match_columns, (overlap / template_size).alias("containment"))
    )


def _rank_tokens_by_rarity(
    tokenised: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Rank template tokens by ascending corpus frequency. Other tokens can't add to an overlap."""
    tokens = tokenised.select(F.explode_outer("tokens").alias("token"))
    counts = dict(
        tokens.filter(F.col("token").isin(*vocabulary))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_tokens = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def _build_prefix_index(
    templates: LabelledTexts, rank_sets: list[set[int]], threshold: float
) -> list[dict]:
    """Index each template by its k + 1 rarest tokens, where a match may be missing up to k."""
    entries = []
    for template_id, ((label, _), rank_set) in enumerate(zip(templates, rank_sets)):
        ranks = sorted(rank_set)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        metadata = {
            "template": template_id,
            "label": label,
            "template_ranks": ranks,
            "required": min_overlap,
        }
        prefix = ranks[: len(ranks) - min_overlap + 1]
        entries += [
            {"rank": rank, "template_at": pos, **metadata}
            for pos, rank in enumerate(prefix)
        ]
    return entries


def _find_candidate_blocks(
    tokenised: DataFrame, stride: int, ranks: dict[str, int], rare: list[str]
) -> DataFrame:
    """Return the blocks containing a `rare` token, with the sorted `ranks` of their tokens."""
    rare_tokens = nested_lit(rare, "array<string>")
    rank_by_token = nested_lit(ranks, "map<string, int>")

    def slice_tokens(start: Column) -> Column:
        return F.slice("tokens", start + 1, 2 * stride)

    def build_block(start: Column) -> Column:
        token_ranks = F.array_compact(
            F.transform(slice_tokens(start), lambda token: rank_by_token[token])
        )
        sorted_ranks = F.sort_array(F.array_distinct(token_ranks))
        return F.struct(
            start.cast("long").alias("first_word"), sorted_ranks.alias("ranks")
        )

    starts = F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(stride))
    candidate_starts = F.filter(
        starts, lambda start: F.arrays_overlap(slice_tokens(start), rare_tokens)
    )
    blocks = F.when(
        F.arrays_overlap("tokens", rare_tokens),
        F.transform(candidate_starts, build_block),
    )
    return tokenised.select("doc_id", *DOC_KEY_COLUMNS, F.inline(blocks))


def _tokenise_text() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _tokenise_phrase(phrase: str) -> list[str]:
    return re.findall(_WORD_PATTERN, phrase.encode().lower().decode())


def _word_bigrams() -> Column:
    next_words = F.slice("words", 2, F.size("words"))
    return F.transform(
        next_words, lambda word, pos: F.concat_ws(" ", F.col("words")[pos], word)
    )


def _find_phrase_positions(label: str, phrase: list[str]) -> Column:
    """Return a (`start`, `label`) struct for each occurrence of the phrase in `words`."""

    def matches_at(start: Column) -> Column:
        return F.slice("words", start + 1, len(phrase)) == F.lit(phrase)

    def build_match(start: Column) -> Column:
        return F.struct(start.cast("long").alias("start"), F.lit(label).alias("label"))

    candidate_starts = F.transform(
        "words", lambda word, pos: F.when(word == phrase[0], pos)
    )
    matches = F.transform(
        F.filter(F.array_compact(candidate_starts), matches_at), build_match
    )
    return F.when(F.array_contains("words", phrase[0]), matches).otherwise(F.array())


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_documents(spark, corpus))
