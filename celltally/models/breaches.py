"""Prediction of which users will exceed their hourly quota on a given day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null
from celltally.functions.time import utc_date
from celltally.models.training import (
    DEFAULT_CUTOFF,
    HORIZON_DAYS,
    fit_logistic_regression,
)
from celltally.operators.totals import hourly_usage
from celltally.operators.users import min_quota_per_user
from celltally.sources.snapshot import read_records, read_users
from celltally.storage.workspace import materialize

_RECENT_DAYS = 3


def _build_user_day_features(
    records: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Build one row per user with a quota and `day` within a week of `cutoff`.

    Features use only data from earlier days.
    """
    quotas = min_quota_per_user(users).filter(all_not_null("quota"))
    daily_peaks = (
        hourly_usage(records)
        .groupBy("id", F.datediff(utc_date(), F.lit(cutoff)).alias("day"))
        .agg(F.max("usage").alias("peak"))
        .join(quotas, "id")
    )
    day_offsets = F.explode(F.sequence(F.lit(-HORIZON_DAYS), F.lit(HORIZON_DAYS - 1)))
    user_window = Window.partitionBy("id").orderBy("day")
    history_window = user_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = user_window.rangeBetween(-_RECENT_DAYS, -1)
    first_active_day = F.min(F.when(all_not_null("peak"), F.col("day"))).over(
        history_window
    )
    is_breach = F.col("peak") > F.col("quota")
    utilisation = F.when(is_breach, 1.0).otherwise(
        F.greatest(F.try_divide("peak", "quota"), F.lit(0.0))
    )
    return (
        daily_peaks.unionByName(
            quotas.withColumn("day", day_offsets), allowMissingColumns=True
        )
        .withColumns(
            {
                "breached": F.count_if(is_breach).over(user_window.rangeBetween(0, 0))
                > 0,
                "days_known": or_zero(F.col("day") - first_active_day),
                "days_active": F.count("peak").over(history_window),
                "days_breached": F.count_if(is_breach).over(history_window),
                "fullness": or_zero(
                    F.sum(F.least(utilisation, F.lit(1.0))).over(history_window)
                ),
                "recently_active": F.count("peak").over(recent_window),
            }
        )
        .filter(F.col("peak").isNull())
    )


def _log_odds(count_col: str) -> Column:
    """Return the smoothed log odds of `count_col` over the days since the user was first seen."""
    return F.log(
        (F.col(count_col) + 0.25) / (F.col("days_known") - F.col(count_col) + 2)
    )


def breach_risk(
    records: DataFrame, users: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict next week's daily probability of an hourly quota breach for each user with a quota.

    The model is fitted on the week before `cutoff`; each day's features use only earlier days.
    """
    user_days = materialize(_build_user_day_features(records, users, cutoff))
    features = [
        *(_log_odds(name) for name in ("days_breached", "fullness", "days_active")),
        F.log1p("recently_active"),
        F.col("days_active") == 0,
    ]
    probability = fit_logistic_regression(
        user_days.filter(F.col("day") < 0), features, "breached"
    )
    return user_days.filter(F.col("day") >= 0).select(
        "id",
        F.date_add(F.lit(cutoff), "day").alias("usage_date"),
        probability.alias("probability"),
        "breached",
    )


def quota_breach_prediction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each user's daily quota breach probability alongside the actual outcome."""
    return breach_risk(read_records(spark, snapshot), read_users(spark, snapshot))
