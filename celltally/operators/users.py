"""Transformations on the user table, which has no constraints: ids may be null or duplicated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.operators.joins import join_lookup
from celltally.schemas import USER_SCHEMA
from celltally.sources.snapshot import read_records, read_users

USER_DETAILS = ("name", "email", "quota")


def is_delete() -> Column:
    """Return whether a change deletes its user. Any other operation is a full-row upsert."""
    return F.col("op") == "delete"


def distinct_user_ids(users: DataFrame) -> DataFrame:
    return users.filter(all_not_null("id")).select("id").distinct()


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep one row per id, deterministically choosing the minimum by email, name and quota."""
    min_row = F.min(F.struct("email", "name", "quota")).alias("row")
    return (
        users.filter(all_not_null("id"))
        .groupBy("id")
        .agg(min_row)
        .select("id", "row.*")[USER_SCHEMA.names]
    )


def min_quota_per_user(users: DataFrame) -> DataFrame:
    """Return the minimum quota for each id, or null if all of its quotas are null."""
    return (
        users.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.min("quota").alias("quota"))
    )


def count_user_rows(users: DataFrame, *group_cols: str) -> DataFrame:
    """Count user rows per id and `group_cols` as `copies`."""
    return (
        users.filter(all_not_null("id"))
        .groupBy("id", *group_cols)
        .agg(F.count("*").alias("copies"))
    )


def find_missing_or_duplicate_ids(records: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ids in `records` with zero or multiple user rows, with the count as `copies`."""
    id_counts = distinct_user_ids(records).join(count_user_rows(users), "id", "left")
    return id_counts.fillna({"copies": 0}).filter("copies != 1")


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per id and `group_cols`, by `changed_at` and then `change_id`."""
    latest = F.max(F.struct("changed_at", "change_id", "op", *USER_DETAILS)).alias(
        "change"
    )
    grouped = changes.filter(all_not_null("id")).groupBy("id", *group_cols).agg(latest)
    return grouped.select("id", *group_cols, "change.*")


def filter_known_users(records: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the records whose id is in the user table, without duplicating them."""
    return join_lookup(records, distinct_user_ids(users), how="left_semi")


def join_users(records: DataFrame, users: DataFrame) -> DataFrame:
    """Join on id to add name, email and quota, with one row per record and matching user row."""
    return join_lookup(records, users).select(*records.columns, *USER_DETAILS)


def weight_by_user_count(
    records: DataFrame, users: DataFrame, recent: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Multiply each record's bytes by its number of matching user rows.

    Totals match those of `join_users`, without join fan-out or user columns. For `recent`, see
    `join_lookup`.
    """
    joined = join_lookup(records, count_user_rows(users), recent=recent)
    return joined.withColumn("bytes", F.col("bytes") * F.col("copies")).drop("copies")


def enrich_telemetry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the archived records of known users, enriched with name, email and quota."""
    return join_users(read_records(spark, snapshot), read_users(spark, snapshot))
