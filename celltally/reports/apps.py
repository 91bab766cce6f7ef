"""App reports: growth, user retention and apps frequently used together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import has_traffic, or_zero, all_not_null
from celltally.functions.time import utc_date, week_start
from celltally.operators.joins import join_lookup
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

WEEK_DAYS = 7


def weekly_growth(records: DataFrame) -> DataFrame:
    """Compute each app's weekly bytes, share and growth, including weeks with no traffic."""
    weekly_totals = materialize(
        records.filter(has_traffic("timestamp", "app"))
        .groupBy("app", week_start().alias("week_start"))
        .agg(F.sum("bytes").alias("total_bytes"))
    )
    all_weeks = F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")
    )
    network_totals = weekly_totals.groupBy("week_start").agg(
        F.sum("total_bytes").alias("network_bytes")
    )
    app_window = Window.partitionBy("app").orderBy("week_start")
    total_bytes = F.col("total_bytes")
    previous_bytes = F.col("previous_bytes")
    return (
        weekly_totals.select("app")
        .distinct()
        .withColumn("weeks", weekly_totals.agg(all_weeks).scalar())
        .select("app", F.explode("weeks").alias("week_start"))
        .join(network_totals, "week_start", "left")
        .join(weekly_totals, ["app", "week_start"], "left")
        .withColumn("total_bytes", or_zero(total_bytes))
        .select(
            "app",
            "week_start",
            total_bytes,
            (total_bytes / F.col("network_bytes")).alias("share"),
            F.lag(total_bytes).over(app_window).alias("previous_bytes"),
        )
        .withColumn(
            "growth", F.try_divide(total_bytes - previous_bytes, previous_bytes)
        )
    )


def active_users(records: DataFrame) -> DataFrame:
    """Compute exact daily and trailing 7-day active user counts for each app.

    Each active day starts an interval that lasts until the user's next one, capped at a week. A
    user's intervals never overlap, so they can be counted before being exploded into days.
    """
    next_date = F.lead("date").over(Window.partitionBy("app", "id").orderBy("date"))
    return (
        records.filter(all_not_null("timestamp", "id", "app"))
        .select("app", "id", utc_date().alias("date"))
        .distinct()
        .withColumn("span", F.least(F.datediff(next_date, "date"), F.lit(WEEK_DAYS)))
        .groupBy("app", "date", "span")
        .count()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy("app", F.date_add("date", "days_later").alias("usage_date"))
        .agg(
            F.sum(F.when(F.col("days_later") == 0, F.col("count"))).alias(
                "daily_users"
            ),
            F.sum("count").alias("weekly_users"),
        )
        .filter(all_not_null("daily_users"))
        .withColumn("stickiness", F.col("daily_users") / F.col("weekly_users"))
    )


def cohort_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention per app, grouping users into cohorts by their first active week."""
    weeks_later = (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("app", "cohort_week"))
    return (
        records.filter(all_not_null("timestamp", "id", "app"))
        .select("app", "id", week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("app", "id")))
        .groupBy("app", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "app",
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def common_app_sets(
    records: DataFrame, min_users: int = 3, min_percent: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more apps across users, using parallel FP-growth.

    Infrequent apps cannot appear in a frequent itemset, so they are pruned first to bound basket size.
    """
    user_apps = materialize(
        records.filter(all_not_null("id", "app")).select("id", "app").distinct()
    )
    user_count = user_apps.select("id").distinct().count()
    min_count = max(min_users, -(-user_count * min_percent // 100))
    frequent_apps = materialize(
        user_apps.groupBy("app")
        .count()
        .filter(F.col("count") >= min_count)
        .select("app")
    )
    baskets = (
        join_lookup(user_apps, frequent_apps, ["app"])
        .groupBy("id")
        .agg(F.collect_list("app"))
    )
    baskets = materialize(baskets.toDF("id", "items").select("items"))
    # FP-growth takes minimum support as a fraction and rounds the implied count up, hence the -0.5.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    return (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter(F.size("items") >= 2)
        .select(
            F.sort_array("items").alias("apps"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("users"),
            (F.col("freq") / user_count).alias("support"),
        )
    )


def app_week_over_week(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each app's weekly traffic, network share and week-over-week growth in the archive."""
    return weekly_growth(read_records(spark, snapshot))


def app_active_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each app's daily and weekly active users for each day in the archive."""
    return active_users(read_records(spark, snapshot))


def app_cohort_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report weekly cohort retention for each app in the archive."""
    return cohort_retention(read_records(spark, snapshot))


def frequent_app_sets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report sets of apps shared by many users in the archive, as candidates for bundles."""
    return common_app_sets(read_records(spark, snapshot))
