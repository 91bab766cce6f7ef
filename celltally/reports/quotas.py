"""Reports on usage against hourly quotas. For users with multiple rows, the lowest quota applies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import ceil_div, or_zero, all_not_null
from celltally.functions.time import (
    HOUR,
    MINUTE,
    hour_start,
    month_start,
    add_seconds,
    slot,
    utc_date,
)
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import GlobalOrder
from celltally.operators.totals import hourly_usage
from celltally.operators.users import min_quota_per_user
from celltally.sources.snapshot import read_records, read_users
from celltally.storage.workspace import materialize

# Caps the time range of a user's records in one window partition, to limit skew.
_ROLLING_PERIOD = 5 * MINUTE


def rolling_breaches(records: DataFrame, users: DataFrame) -> DataFrame:
    """Find the days on which a user's rolling 60-minute usage exceeds their quota.

    Each record emits a positive byte delta at its timestamp and a negative one an hour later. The
    running sum is computed independently per period, and only where a breach is possible.
    """
    event_time = F.col("timestamp")
    num_bytes = F.col("bytes")
    valid_records = records.filter(all_not_null("id", "timestamp", "bytes"))
    delta_pair = F.stack(
        F.lit(2),
        event_time,
        num_bytes,
        F.lit(True),
        add_seconds(event_time, HOUR),
        -num_bytes,
        F.lit(False),
    )
    deltas = valid_records.select(
        "id", delta_pair.alias("timestamp", "step", "is_record")
    )
    deltas = deltas.withColumn("period", slot(event_time, _ROLLING_PERIOD))
    candidate_periods = materialize(_periods_at_risk(valid_records, users))
    running_window = Window.partitionBy("id", "period").orderBy(event_time)
    return (
        join_lookup(deltas, candidate_periods, ["id", "period"])
        .groupBy(*candidate_periods.columns, event_time)
        .agg(F.sum("step").alias("step"), F.bool_or("is_record").alias("is_record"))
        .withColumn("usage", F.col("opening") + F.sum("step").over(running_window))
        .filter(F.col("is_record") & (F.col("usage") > F.col("quota")))
        .groupBy("id", utc_date().alias("usage_date"), "quota")
        .agg(
            F.min(event_time).alias("first_exceeded_at"),
            F.max("usage").alias("peak_usage"),
        )
    )


def _periods_at_risk(records: DataFrame, users: DataFrame) -> DataFrame:
    """Return periods whose rolling usage upper bound exceeds the quota, with their opening usage."""
    lookback_periods = HOUR // _ROLLING_PERIOD
    user_window = Window.partitionBy("id").orderBy("period")
    return (
        records.groupBy("id", slot("timestamp", _ROLLING_PERIOD).alias("period"))
        .agg(
            F.sum("bytes").alias("net"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("rise"),
        )
        .join(min_quota_per_user(users).filter(all_not_null("quota")), "id")
        .withColumns(
            {
                "opening": or_zero(
                    F.sum("net").over(user_window.rangeBetween(-lookback_periods, -1))
                ),
                "ceiling": F.sum("rise").over(
                    user_window.rangeBetween(-lookback_periods, 0)
                ),
            }
        )
        .filter(F.col("ceiling") > F.col("quota"))
        .select("id", "period", "quota", "opening")
    )


def breach_streaks(
    records: DataFrame, users: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find each user's streaks of at least `min_days` consecutive days with an hour over quota."""
    # Gaps and islands: the date minus its dense rank is constant within a streak and identifies it.
    day_number = F.dense_rank().over(Window.partitionBy("id").orderBy("date"))
    return (
        hourly_usage(records)
        .join(min_quota_per_user(users), "id")
        .filter(F.col("usage") > F.col("quota"))
        .withColumn("date", utc_date())
        .withColumn("run", F.date_sub("date", day_number))
        .groupBy("id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("days"),
            F.count("*").alias("breach_hours"),
            F.sum(F.col("usage") - F.col("quota")).alias("excess_bytes"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def monthly_statements(records: DataFrame, users: DataFrame) -> DataFrame:
    """Build a statement for every user, including inactive ones, for each month with records."""
    by_hour = records.groupBy("id", hour_start().alias("timestamp"), "app")
    records = materialize(by_hour.agg(F.sum("bytes").alias("bytes")))
    join_keys = ["id", "month_start"]
    month = month_start().alias("month_start")
    quotas = min_quota_per_user(users)
    excess = F.when(F.col("usage") > F.col("quota"), F.col("usage") - F.col("quota"))
    metrics = {
        "total_bytes": F.sum("usage"),
        "active_days": F.count_distinct(utc_date()).cast("int"),
        "breach_hours": F.count(excess),
        "excess_bytes": F.sum(excess),
    }
    monthly_usage = (
        hourly_usage(records)
        .join(quotas, "id")
        .groupBy("id", month)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    top_apps = (
        records.filter(all_not_null("id", "timestamp", "bytes", "app"))
        .groupBy("id", month, "app")
        .agg(F.sum("bytes").alias("app_bytes"))
        .groupBy(*join_keys)
        .agg(F.min_by("app", F.struct(-F.col("app_bytes"), "app")).alias("top_app"))
    )
    months = (
        records.select(month).distinct().agg(F.collect_list("month_start")).scalar()
    )
    return (
        quotas.withColumn("months", months)
        .withColumn("month_start", F.explode("months"))
        .join(monthly_usage, join_keys, "left")
        .join(top_apps, join_keys, "left")
        .select(
            *join_keys,
            "quota",
            *(or_zero(name).alias(name) for name in metrics),
            "top_app"
        )
    )


def fitting_tiers(records: DataFrame, users: DataFrame) -> DataFrame:
    """Suggest the smallest existing quota that covers each active user's p95 hourly usage."""
    rank_window = Window.partitionBy("id").orderBy("usage")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p95_usage = (
        hourly_usage(records)
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn("active_hours", F.count("*").over(unbounded_window))
        .filter(F.col("position") == ceil_div(F.col("active_hours") * 95, 100))
        .join(min_quota_per_user(users), "id")
        .select("id", "active_hours", F.col("usage").alias("p95_usage"), "quota")
    )
    tiers = (
        users.filter(all_not_null("quota"))
        .select(F.col("quota").alias("tier"))
        .distinct()
    )
    # Quotas can take arbitrary values, so union and sort tiers with usage to avoid a range join.
    descending_order = GlobalOrder(
        p95_usage.unionByName(tiers, allowMissingColumns=True),
        F.coalesce("tier", "p95_usage").desc(),
        F.asc_nulls_first("id"),
    )
    suggested_quota = descending_order.least_so_far(F.col("tier")).alias(
        "suggested_quota"
    )
    return descending_order.rows.select(*p95_usage.columns, suggested_quota).filter(
        all_not_null("id")
    )


def quota_rolling_hour(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's rolling-hour quota breaches, including those spanning two clock hours."""
    return rolling_breaches(read_records(spark, snapshot), read_users(spark, snapshot))


def quota_breach_streaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report users in the archive who exceeded their quota on consecutive days."""
    return breach_streaks(read_records(spark, snapshot), read_users(spark, snapshot))


def user_monthly_statement(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each user's usage, quota overage and top app for each month in the archive."""
    return monthly_statements(
        read_records(spark, snapshot), read_users(spark, snapshot)
    )


def quota_tier_fit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Suggest an existing quota tier for each active user in the archive."""
    return fitting_tiers(read_records(spark, snapshot), read_users(spark, snapshot))
