"""Document quality classification using co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features and the other uses metadata features. In each round, each one
pseudo-labels its highest-confidence predictions over all unlabelled documents, and the other is
refitted with these extra examples. A held-out labelled set is used to calibrate both classifiers
and to fit a stacking model that combines them into one score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import nested_lit
from celltally.llm.corpus import (
    held_out,
    sample_labelled_rows,
    read_documents,
    read_training_labels,
    text_or_empty,
)
from celltally.llm.quality_views import VIEWS, build_feature_views
from celltally.storage.workspace import materialize

# Every Nth labelled example is held out for calibration.
_CALIBRATION_STRIDE = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound the training data collected to the driver.

    Training uses at most `max_examples` labelled documents. The pseudo-label quota per view grows
    by `pseudo_labels` in each of the `exchanges` rounds. A pseudo-label requires a calibrated
    probability of at least `confidence`.
    """

    max_examples: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95


@dataclass(frozen=True)
class _Linear:
    """A linear model that predicts log-odds from features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "_Linear":
        """Fit L2-regularised logistic regression on standardised features by Newton's method."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        coefs = np.zeros(design.shape[1])
        prior = np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + prior
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - coefs)
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        weights = coefs[:-1] / scale
        return cls(weights, float(coefs[-1] - mean @ weights))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "_Linear":
        """Return a copy of the model calibrated on the given examples using Platt scaling."""
        calibrator = _Linear.fit(self.log_odds(features)[:, None], labels)
        slope = float(calibrator.weights[0])
        return _Linear(slope * self.weights, slope * self.bias + calibrator.bias)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column | str) -> Column:
        weights = nested_lit(self.weights.tolist(), "array<double>")
        terms = F.zip_with(
            features, weights, lambda x, weight: F.coalesce(x * weight, F.lit(0.0))
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    measures: Sequence[str] = ("n_chars",),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every document with a model trained on (`doc_id`, `label`) rows, where 1 means good.

    `categories` and `measures` name the categorical and count metadata columns. Both treat null as
    a distinct value. Returns `doc_id`, the probabilities `content_score` and `metadata_score`, the
    combined `score`, and `predicted`, which is 1 when `score` >= 0.5. Rows with a null id are
    unlabelled, and labelled rows are deduplicated for training. With no labels, all scores are 0.5.
    """
    views = materialize(build_feature_views(docs, categories, measures))
    sample = F.broadcast(
        materialize(sample_labelled_rows(views, labels, config.max_examples))
    )
    labelled = (
        views.join(sample, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("label", *VIEWS)).alias("example"))
        .select(F.xxhash64("doc_id", F.lit(1)).alias("draw"), "example.*")
        .toArrow()
        .sort_by("draw")
    )
    is_calibration = np.arange(len(labelled)) % _CALIBRATION_STRIDE == 0
    train = labelled.filter(~is_calibration)
    calibration = labelled.filter(is_calibration)
    n_features = {
        view: len(labelled[view][0]) if len(labelled) else 0 for view in VIEWS
    }

    def to_arrays(view: str, *tables: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate(
            [pc.list_flatten(table[view]).to_numpy() for table in tables]
        )
        targets = np.concatenate([table["label"].to_numpy() for table in tables])
        return values.reshape(len(targets), n_features[view]).astype(float), targets

    def fit_view(view: str, *extra_examples: pa.Table) -> _Linear:
        return _Linear.fit(*to_arrays(view, train, *extra_examples)).calibrated(
            *to_arrays(view, calibration)
        )

    models = {view: fit_view(view) for view in VIEWS}
    unlabelled = views.join(sample, "doc_id", "left_anti")
    positive_rate = pc.mean(labelled["label"]).as_py()
    for iteration in range(1, config.exchanges + 1) if len(train) else ():
        quota = iteration * config.pseudo_labels
        pseudo_labels = _select_pseudo_labels(
            unlabelled, models, quota, positive_rate, config.confidence
        )
        models = {
            view: fit_view(view, pseudo_labels.filter(pc.field("teacher") != view))
            for view in VIEWS
        }

    view_log_odds = [
        models[view].log_odds(to_arrays(view, calibration)[0]) for view in VIEWS
    ]
    stacking_model = _Linear.fit(
        np.column_stack(view_log_odds), calibration["label"].to_numpy()
    )
    log_odds = views.select(
        "doc_id", *(models[view].column(view).alias(view) for view in VIEWS)
    )
    return log_odds.select(
        "doc_id",
        *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(stacking_model.column(F.array(*VIEWS))).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, _Linear],
    quota: int,
    positive_rate: float,
    min_confidence: float,
) -> pa.Table:
    """Pseudo-label each view's highest-confidence documents, splitting `quota` by class ratio.

    The `teacher` column names the view that assigned the label.
    """
    selections = []
    for view, model in models.items():
        for label, sign, fraction in (
            (1, 1, positive_rate),
            (0, -1, 1 - positive_rate),
        ):
            scored = unlabelled.withColumn("odds", sign * model.column(view))
            top_k = scored.orderBy(F.desc("odds"), "doc_id").limit(
                math.ceil(quota * fraction)
            )
            confident = top_k.filter(_sigmoid(F.col("odds")) >= min_confidence)
            selections.append(confident.select(F.lit(view), F.lit(label), *VIEWS))
    return (
        reduce(DataFrame.union, selections).toDF("teacher", "label", *VIEWS).toArrow()
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document's quality with a model trained without the `held_out` labels.

    The metadata features are source, language, length and line count.
    """
    n_lines = F.regexp_count(text_or_empty(), F.lit("\n")) + 1
    docs = read_documents(spark, corpus).withColumn("n_lines", n_lines)
    labels = read_training_labels(spark, corpus, "quality")
    scores = score_quality(docs, labels, measures=("n_chars", "n_lines"))
    return scores.select("doc_id", held_out(), *scores.columns[1:])
