"""User history (SCD Type 2) and point-in-time quota checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.time import DAY, HOUR, hour_start, add_seconds, slot
from celltally.operators.ordered import SlicedOrder
from celltally.operators.totals import hourly_usage
from celltally.operators.users import (
    USER_DETAILS,
    is_delete,
    get_latest_changes,
    deduplicate_users,
)
from celltally.sources.snapshot import read_changes, read_records, read_users
from celltally.storage.workspace import materialize, new_folder, store

# Sentinel slice for the initial state, so that it sorts before every change.
_MIN_SLICE = -(2**62)


def validity_periods(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a user had the same name, email and quota.

    `valid_from` is null for the initial state, and `valid_to` is null for the current state.
    """
    details = F.struct(*USER_DETAILS)
    initial_states = deduplicate_users(users).select(
        "id", F.lit(None).cast("timestamp").alias("valid_from"), details.alias("state")
    )
    latest_changes = get_latest_changes(
        changes.withColumn("valid_from", F.col("changed_at")), "valid_from"
    )
    updated_states = latest_changes.select(
        "id", "valid_from", F.when(~is_delete(), details).alias("state")
    )
    day_slice = F.coalesce(slot("valid_from", DAY), F.lit(_MIN_SLICE))
    timeline = SlicedOrder(["id"], ["valid_from"], day_slice)
    transitions = materialize(
        timeline.previous(initial_states.union(updated_states), "before", "state")
        .filter(~F.col("state").eqNullSafe(F.col("before.state")))
        .drop("before")
    )
    return (
        timeline.following(transitions, "after")
        .filter(F.col("state").isNotNull())
        .select(
            "id", "state.*", "valid_from", F.col("after.valid_from").alias("valid_to")
        )
    )


def breaches_as_of(
    records: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the hours in which a user exceeded the quota in effect at the start of the hour.

    Usage and changes are each reduced to one row per user and hour, then unioned into a timeline
    where the latest state is forward-filled. Each usage row matches at most one change.
    """
    change_hour = hour_start("changed_at")
    effective_hour = F.when(F.col("changed_at") == change_hour, change_hour).otherwise(
        add_seconds(change_hour, HOUR)
    )
    terms = F.struct("email", "quota").alias("terms")
    hourly_changes = (
        get_latest_changes(changes.withColumn("timestamp", effective_hour), "timestamp")
        .withColumn("quota", F.when(~is_delete(), F.col("quota")))
        .select("id", "timestamp", terms)
    )
    timeline = (
        hourly_usage(records)
        .unionByName(hourly_changes, allowMissingColumns=True)
        .unionByName(
            deduplicate_users(users).select("id", terms), allowMissingColumns=True
        )
    )
    # Nulls sort first, so the initial state precedes all hours and changes precede same-hour usage.
    running_window = Window.partitionBy("id").orderBy("timestamp", "usage")
    return (
        timeline.withColumn(
            "terms", F.last("terms", ignorenulls=True).over(running_window)
        )
        .filter(F.col("usage") > F.col("terms.quota"))
        .select("id", "timestamp", "terms.email", "usage", "terms.quota")
    )


def user_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write every user's validity periods to a table and return it."""
    periods = validity_periods(
        read_users(spark, snapshot), read_changes(spark, snapshot)
    )
    return store(periods, new_folder(spark, "user-history"))


def over_quota_as_of(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the archive's hourly quota breaches, using point-in-time quotas."""
    users = read_users(spark, snapshot)
    changes = read_changes(spark, snapshot)
    return breaches_as_of(read_records(spark, snapshot), users, changes)
