"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.time import utc_date
from celltally.models.training import (
    DEFAULT_CUTOFF,
    HORIZON_DAYS,
    fit_logistic_regression,
)
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize


def _build_weekly_activity(records: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per user and active week before `cutoff`, where week -1 is the latest.

    `days` is a bitmask of active days, and `churned` is true if the next week had no activity.
    """
    day_offset = F.datediff(utc_date(), F.lit(cutoff))
    day_in_week = F.pmod(day_offset, F.lit(HORIZON_DAYS))
    next_active_week = F.lead("week").over(Window.partitionBy("id").orderBy("week"))
    return (
        records.filter(all_not_null("id", "timestamp"))
        .groupBy("id", F.floor(day_offset / HORIZON_DAYS).alias("week"))
        .agg(
            F.count("*").alias("recent_records"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), day_in_week)).alias("days"),
            F.max(day_in_week).alias("last_day"),
        )
        .withColumn("churned", ~next_active_week.eqNullSafe(F.col("week") + 1))
        .filter(F.col("week") < 0)
    )


def churn_risk(records: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the probability that a user active the week before `cutoff` is inactive the next.

    The model is trained on earlier weeks, whose outcomes were known by the cutoff.
    """
    weekly_activity = materialize(_build_weekly_activity(records, cutoff))
    features = [F.log("recent_records"), F.log(F.bit_count("days")), F.col("last_day")]
    is_last_week = F.col("week") == -1
    probability = fit_logistic_regression(
        weekly_activity.filter(~is_last_week), features, "churned"
    ).alias("probability")
    return weekly_activity.filter(is_last_week).select(
        "id", "recent_records", probability, "churned"
    )


def user_churn_prediction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each recently active user's churn probability alongside the actual outcome."""
    return churn_risk(read_records(spark, snapshot))
