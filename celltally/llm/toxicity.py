"""Toxicity scoring for deobfuscated text.

A single insult makes a document toxic regardless of its length, so the classifier is a noisy-OR:
each cue (a word or a stem) has an independent probability of making a text toxic. The cues and
their probabilities are learned from labelled documents; there is no built-in word list.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import sum_or_zero
from celltally.llm.arrays import expand_group_indices
from celltally.llm.corpus import (
    doc_id,
    held_out,
    sample_labelled_rows,
    read_documents,
    read_training_labels,
)
from celltally.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    tokenisable_text,
)
from celltally.llm.tasks import map_batches
from celltally.storage.workspace import materialize

_STEM_LENGTHS = (4, 5, 6)
# A stem is a cue only if at least this many distinct words in toxic documents start with it.
_STEM_WORDS = 3
_MIN_CONFIDENCE = 0.02
# Maximum occurrences of a cue counted per text; further repeats add no evidence.
_SATURATION_COUNT = 5
_EM_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    All `cues` start with a space, and whole-word cues also end with one. `chances` holds the
    per-cue probabilities, and `leak` is the score of a text with no cues.
    """

    characters: CharacterModel
    cues: tuple[str, ...]
    chances: np.ndarray
    leak: float

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _find_cues(self.cues, self.characters.restore(batches)):
            scores = _noisy_or(batch["cues"], self.chances, self.leak)
            yield batch.drop_columns("cues").append_column("score", pa.array(scores))


def _find_cues(
    cues: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each deobfuscated `text` with the indices of the `cues` it contains."""
    automaton = ahocorasick.Automaton()
    for cue_idx, cue in enumerate(cues):
        automaton.add_word(cue, cue_idx)
    automaton.make_automaton()

    def match_cues(text: str) -> list[int]:
        counts = (
            Counter(cue_idx for _, cue_idx in automaton.iter(f" {text} "))
            if cues
            else {}
        )
        return [
            cue_idx
            for cue_idx, count in counts.items()
            for _ in range(min(count, _SATURATION_COUNT))
        ]

    for batch in batches:
        matches = pa.array(
            map(match_cues, batch["text"].to_pylist()), pa.list_(pa.int32())
        )
        yield batch.drop_columns("text").append_column("cues", matches)


def _noisy_or(matches: pa.ListArray, cue_probs: np.ndarray, leak: float) -> np.ndarray:
    text_idx, _ = expand_group_indices(matches.value_lengths().to_numpy())
    log_prob_clean = np.bincount(
        text_idx, np.log1p(-cue_probs)[matches.flatten().to_numpy()], len(matches)
    )
    return 1 - (1 - leak) * np.exp(log_prob_clean)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model from (`doc_id`, `label`) rows, where 1 means toxic.

    The character model is fitted on all documents. The classifier uses at most `max_examples`
    labelled documents, deduplicated by text, and keeps at most `max_cues` cues. Unless both
    classes are present, it selects no cues and flags nothing as toxic.
    """
    char_model = fit_character_model(docs)
    texts = docs.select(doc_id(), "text")
    sample = F.broadcast(sample_labelled_rows(texts, labels, max_examples))
    labelled = texts.join(sample, "doc_id").select("label", tokenisable_text())
    deobfuscated = map_batches(labelled, char_model.restore, "label int, text string")
    examples = materialize(
        deobfuscated.groupBy("text").agg(F.max("label").alias("label"))
    )
    confidence_by_cue = _select_candidate_cues(examples, max_cues)
    cues = tuple(confidence_by_cue)
    matches = map_batches(
        examples, partial(_find_cues, cues), "label int, cues array<int>"
    ).toArrow()
    cue_probs, leak = _fit_cue_probabilities(
        matches["cues"].combine_chunks(), matches["label"].to_numpy(), len(cues)
    )
    return ToxicityModel(
        char_model, cues, cue_probs * list(confidence_by_cue.values()), leak
    )


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Return cues found mostly in toxic texts, with the confidence that this is not due to chance.

    Each word is counted once per distinct following word, so copied passages and near-duplicates
    of a toxic document do not inflate the weight of the benign words they contain.
    """
    words = examples.select("label", F.split("text", " ").alias("words"))
    next_words = F.slice("words", 2, F.size("words")).alias("next")
    vocabulary = materialize(
        words.select(
            "label", F.inline(F.arrays_zip(F.col("words").alias("word"), next_words))
        )
        .filter("word != ''")
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
    )
    totals = vocabulary.agg(sum_or_zero("toxic"), sum_or_zero("uses"), F.count("*"))
    toxic_uses, total_uses, n_words = totals.first()
    if not 0 < toxic_uses < total_uses:
        return {}
    whole_word = F.concat(F.lit(" "), "word", F.lit(" "))
    cue_forms = F.array(
        whole_word, *(F.left(whole_word, F.lit(length + 1)) for length in _STEM_LENGTHS)
    )
    cues = (
        vocabulary.withColumn("cue", F.explode(F.array_distinct(cue_forms)))
        .groupBy("cue")
        .agg(F.sum("toxic"), F.sum("uses"), F.count_if(F.col("toxic") > 0))
        .toDF("cue", "toxic", "uses", "words")
        .filter(F.col("cue").endswith(" ") | (F.col("words") >= _STEM_WORDS))
        .filter(F.col("toxic") / F.col("uses") > (1 + toxic_uses / total_uses) / 2)
    )

    def log_likelihood_term(count: Column, base_rate: float) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)) / F.col("uses") / base_rate)

    clean_uses = F.col("uses") - F.col("toxic")
    llr = log_likelihood_term(
        F.col("toxic"), toxic_uses / total_uses
    ) + log_likelihood_term(clean_uses, 1 - toxic_uses / total_uses)
    confidence = 1 / (1 + F.exp(math.log(n_words) - llr))
    top_cues = (
        cues.filter(confidence >= _MIN_CONFIDENCE)
        .orderBy(llr.desc(), "cue")
        .limit(max_cues)
    )
    return dict(top_cues.select("cue", confidence).collect())


def _fit_cue_probabilities(
    matches: pa.ListArray, labels: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit the cue probabilities and the leak by expectation-maximisation.

    EM shifts weight from cues that merely co-occur to those that explain the labels. Each cue is
    smoothed with one mostly toxic pseudo-count, so it keeps some weight even if it never occurs
    alone. The leak is capped below 0.5 so that a text with no cues is never flagged.
    """
    text_idx, _ = expand_group_indices(matches.value_lengths().to_numpy())
    cue_idx = matches.flatten().to_numpy()
    occurrences = np.bincount(cue_idx, minlength=n_cues)
    cue_probs, leak = np.full(n_cues, 0.9), 0.01
    for _ in range(_EM_STEPS):
        weights = labels / _noisy_or(matches, cue_probs, leak)
        cue_probs = (
            cue_probs * np.bincount(cue_idx, weights[text_idx], n_cues) + 0.9
        ) / (occurrences + 1)
        leak = min((leak * weights.sum() + 0.01) / (len(labels) + 1), 0.49)
    return cue_probs.round(9), round(leak, 9)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return `doc_id`, the `carry` columns, a `score` from 0 to 1, and `predicted` for each row.

    `predicted` is 1 when the score is at least 0.5. Scores depend only on the text, so rows with
    a null id and duplicate rows are scored normally. Empty text gets the minimum score.
    """
    texts = docs.select(doc_id(), *carry, tokenisable_text())
    scored = map_batches(
        texts, model.score, texts.drop("text").schema.add("score", "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, corpus), read_training_labels(spark, corpus, "toxic")
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a model trained without the labels of `held_out` documents."""
    model = corpus_toxicity_model(spark, corpus)
    return score_toxicity(read_documents(spark, corpus), model, carry=[held_out()])
