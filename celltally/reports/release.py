"""Anonymised usage for external analysts, with a minimum number of users per row (k-anonymity)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, traffic_aggregates
from celltally.functions.time import DAY, hour_start, slot, slot_start
from celltally.session import shuffle_partitions
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize, new_folder, store

_GROUP_KEY = ("period_start", "antenna_id", "app")


def anonymised_usage(records: DataFrame, min_users: int = 5) -> DataFrame:
    """Aggregate each record at the finest `level` where its group has at least `min_users` users.

    Records that qualify at no level are suppressed. Each level receives only the records not
    released at a finer one, so none is counted twice. Both hourly levels share one shuffle and pass
    fewer than `min_users` rows per antenna and hour to the daily levels.
    """
    hourly = (
        records.filter(all_not_null("timestamp", "id"))
        .groupBy(hour_start().alias("period_start"), "antenna_id", "app", "id")
        .agg(*traffic_aggregates())
        .repartition(
            shuffle_partitions(records.sparkSession), "period_start", "antenna_id"
        )
    )
    hourly = _aggregate_two_levels(hourly, 0, "app", min_users)
    day = slot_start(slot("period_start", DAY), DAY).alias("period_start")
    daily = (
        hourly.filter(F.isnull("level"))
        .groupBy(day, "antenna_id", "app", "id")
        .agg(*_sums())
    )
    daily = _aggregate_two_levels(daily, 2, "antenna_id", min_users)
    release = hourly.union(daily).filter(all_not_null("level")).drop("id")
    if not release.filter(F.col("users") < min_users).isEmpty():
        raise RuntimeError(f"a row of the release covers fewer than {min_users} users")
    return release


def _aggregate_two_levels(
    user_totals: DataFrame, level: int, rollup_column: str, min_users: int
) -> DataFrame:
    """Aggregate groups meeting `min_users` at `level`, and retry the rest at `level + 1`.

    The retry sets `rollup_column` to null. `user_totals` must have one row per group and user. Rows
    that qualify at neither level get a null `level` and are the only ones to keep their `id`.
    """

    def has_min_users(*keys: str) -> Column:
        return F.count("*").over(Window.partitionBy(*keys)) >= min_users

    return materialize(
        user_totals.withColumn("level", F.when(has_min_users(*_GROUP_KEY), level))
        .withColumn(rollup_column, F.when(all_not_null("level"), F.col(rollup_column)))
        .groupBy("level", *_GROUP_KEY, "id")
        .agg(*_sums())
        .withColumn(
            "level",
            F.coalesce("level", F.when(has_min_users(*_GROUP_KEY, "level"), level + 1)),
        )
        .groupBy(
            "level", *_GROUP_KEY, F.when(F.isnull("level"), F.col("id")).alias("id")
        )
        .agg(F.count("*").alias("users"), *_sums())
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("records", "total_bytes")]


def anonymised_usage_release(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the archive's usage as a table in which every row covers at least five users."""
    return store(
        anonymised_usage(read_records(spark, snapshot)), new_folder(spark, "release")
    )
