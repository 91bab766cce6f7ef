"""Naive Bayes inference of a record's app from its user and size."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null, sum_or_zero
from celltally.functions.time import utc_date
from celltally.models.training import DEFAULT_CUTOFF
from celltally.operators.joins import join_lookup
from celltally.schemas import RECORD_SCHEMA
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# Sizes are log-bucketed, two classes per doubling. Null or non-positive sizes get their own class.
_CLASSES_PER_DOUBLING = 2
_NO_SIZE = -1
_LARGEST_SIZE = 63 * _CLASSES_PER_DOUBLING

# Small-sample estimates are shrunk towards a broader prior, weighted as this many records.
_PRIOR_RECORDS = 2
_PRIOR_VARIANCE = 9.0


def _size_class() -> Column:
    return F.coalesce(F.floor(F.log2("bytes") * _CLASSES_PER_DOUBLING), F.lit(_NO_SIZE))


def _fit_app_statistics(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each app's `records` count and the `mean` and `variance` of its size classes.

    Return two DataFrames: statistics per user and app, and statistics per app.
    """
    size = F.nullif("size", F.lit(_NO_SIZE))
    user_app_stats = materialize(
        examples.groupBy("id", "app").agg(
            F.count("*").alias("records"),
            F.count(size).alias("sized"),
            sum_or_zero(size).alias("size_sum"),
            or_zero(F.var_pop(size) * F.count(size)).alias("scatter"),
        )
    )
    size_count = F.sum("sized")
    app_stats = user_app_stats.groupBy("app").agg(
        F.sum("records").alias("records"),
        or_zero(F.try_divide(F.sum("size_sum"), size_count)).alias("mean"),
        _shrink_to_prior(F.sum("scatter"), size_count, F.lit(_PRIOR_VARIANCE)).alias(
            "variance"
        ),
    )
    app_stats = materialize(app_stats)
    with_priors = join_lookup(
        user_app_stats.filter(all_not_null("id")), app_stats.drop("records"), ["app"]
    )
    return (
        with_priors.withColumn(
            "mean", _shrink_to_prior(F.col("size_sum"), F.col("sized"), F.col("mean"))
        ),
        app_stats,
    )


def _shrink_to_prior(total: Column, records: Column, prior: Column) -> Column:
    return (total + prior * _PRIOR_RECORDS) / (records + _PRIOR_RECORDS)


def _most_likely_app() -> Column:
    """Return an aggregate that selects the app with the highest posterior for a given `size`."""
    neg_log_likelihood = (
        (F.col("size") - F.col("mean")) ** 2 / F.col("variance") + F.log("variance")
    ) / 2
    neg_log_posterior = F.when(F.col("size") == _NO_SIZE, 0.0).otherwise(
        neg_log_likelihood
    ) - F.log("records")
    return F.min_by("app", F.struct(neg_log_posterior, "app"))


def infer_apps(records: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Train on records before `cutoff` that have an app, and predict the app for all others.

    Predictions are computed once per user and size class and joined back, which avoids joining
    every record to its candidate apps. Unseen users fall back to the network-wide prediction.
    """
    bucketed = records.select(*RECORD_SCHEMA.names, _size_class().alias("size"))
    is_training = all_not_null("app", "timestamp") & (utc_date() < cutoff)
    user_app_stats, app_stats = _fit_app_statistics(bucketed.filter(is_training))
    to_predict = bucketed.filter(~is_training)

    user_predictions = materialize(
        to_predict.select("id", "size")
        .distinct()
        .join(user_app_stats, "id")
        .groupBy("id", "size")
        .agg(_most_likely_app().alias("user_guess"))
    )
    network_predictions = (
        app_stats.withColumn(
            "size", F.explode(F.sequence(F.lit(_NO_SIZE), F.lit(_LARGEST_SIZE)))
        )
        .groupBy("size")
        .agg(_most_likely_app().alias("network_guess"))
    )
    return (
        join_lookup(to_predict, user_predictions, ["id", "size"], "left")
        .join(F.broadcast(network_predictions), "size", "left")
        .select(
            *RECORD_SCHEMA.names,
            F.coalesce("user_guess", "network_guess").alias("predicted_app")
        )
    )


def missing_app_inference(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict the app for archived records that lack one and for the held-out final week."""
    return infer_apps(read_records(spark, snapshot))
