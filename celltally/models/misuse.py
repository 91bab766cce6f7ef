"""Anomaly scores for detecting shared, resold or cloned user ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import count_distinct_small, or_zero, all_not_null
from celltally.functions.time import HOUR, slot
from celltally.operators.joins import join_lookup
from celltally.operators.movement import handovers
from celltally.operators.users import min_quota_per_user
from celltally.sources.snapshot import read_records, read_users
from celltally.storage.workspace import materialize

# Maps each signal to its feature column. Higher values are always more suspicious.
SIGNALS = {
    "volume": "peak_quota_use",
    "timing": "hours_per_day",
    "apps": "apps",
    "spread": "antennas",
    "jumps": "jumps_per_day",
}

SUSPICIOUS_SCORE = 5.0

# A handover counts as a jump if at most this fraction of the other users leaving its antenna take
# the same route.
_RARE_ROUTE_SHARE = 0.02

_QUARTILES = (0.25, 0.5, 0.75)
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349
# Floor on the standard deviation: even with near-zero variance, a difference of about 20% gives a
# z-score of only 1.
_MIN_DEVIATION = 0.2


def _compute_usage_features(records: DataFrame) -> DataFrame:
    valid_records = records.filter(all_not_null("id", "timestamp"))
    activity_features = (
        valid_records.groupBy("id", slot("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("usage"),
        )
        .groupBy("id")
        .agg(
            F.sum("records").alias("records"),
            F.max("usage").alias("peak_usage"),
            F.count("*").alias("hours"),
            count_distinct_small(F.floor(F.col("hour") / 24)).alias("days"),
        )
    )
    distinct_counts = (
        valid_records.select("id", "antenna_id", "app")
        .distinct()
        .groupBy("id")
        .agg(
            count_distinct_small(F.lower(F.trim("app"))).alias("apps"),
            count_distinct_small("antenna_id").alias("antennas"),
        )
    )
    return activity_features.join(distinct_counts, "id")


def _count_rare_handovers(records: DataFrame) -> DataFrame:
    """Count each user's handovers on routes that few other users take.

    Antenna locations are unknown, so rare routes are a proxy for distant devices sharing an id.
    """
    route_keys = ["from_antenna", "to_antenna"]
    trips = materialize(handovers(records).groupBy("id", *route_keys).count())
    route_users = trips.groupBy(*route_keys).agg(F.count("*").alias("travellers"))
    origin_users = trips.groupBy("from_antenna").agg(
        F.count_distinct("id").alias("leavers")
    )
    is_rare = F.col("travellers") - 1 <= (F.col("leavers") - 1) * _RARE_ROUTE_SHARE
    rare_routes = materialize(
        route_users.join(origin_users, "from_antenna")
        .filter(is_rare)
        .select(*route_keys)
    )
    return (
        join_lookup(trips, rare_routes, route_keys)
        .groupBy("id")
        .agg(F.sum("count").alias("jumps"))
    )


def _robust_z_scores(features: DataFrame) -> dict[str, Column]:
    """Return a median/IQR z-score for each log-transformed signal, floored at zero."""
    values = {signal: F.log1p(column) for signal, column in SIGNALS.items()}
    agg_exprs = (
        F.percentile_approx(values[name], _QUARTILES).alias(name) for name in values
    )
    quartiles = features.agg(*agg_exprs).first()
    z_scores = {}
    for signal, value in values.items():
        q1, median, q3 = quartiles[signal] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_DEVIATION)
        z_scores[signal] = F.greatest((value - median) / scale, F.lit(0.0))
    return z_scores


def misuse_scores(records: DataFrame, users: DataFrame) -> DataFrame:
    """Score every id by how far its volume, timing, apps and movement exceed those of its peers.

    No training labels exist, so `score` is the Euclidean norm of the per-signal z-scores.
    `main_signal` names the largest, and the feature columns are included for investigation.
    """
    quotas = min_quota_per_user(users).withColumn("known_user", F.lit(True))
    quota_use = F.when(F.col("quota") > 0, F.col("peak_usage") / F.col("quota"))
    features = materialize(
        _compute_usage_features(records)
        .join(_count_rare_handovers(records), "id", "left")
        .join(quotas, "id", "left")
        .select(
            "id",
            all_not_null("known_user").alias("known_user"),
            "records",
            quota_use.alias("peak_quota_use"),
            (F.col("hours") / F.col("days")).alias("hours_per_day"),
            "apps",
            "antennas",
            (or_zero("jumps") / F.col("days")).alias("jumps_per_day"),
        )
    )
    z_scores = _robust_z_scores(features)
    score = F.sqrt(sum(z**2 for z in z_scores.values()))
    signal_structs = (
        F.struct(z.alias("size"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    )
    return features.select(
        "id",
        score.alias("score"),
        (score >= SUSPICIOUS_SCORE).alias("suspicious"),
        F.when(score > 0, F.greatest(*signal_structs)["name"]).alias("main_signal"),
        *features.drop("id").columns,
    )


def abnormal_usage_detection(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the misuse score and main signal for every id in the snapshot."""
    return misuse_scores(read_records(spark, snapshot), read_users(spark, snapshot))
