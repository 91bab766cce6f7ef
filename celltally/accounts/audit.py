"""Data quality checks for user table issues that drop or overcount traffic in the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null, traffic_aggregates
from celltally.operators.joins import join_lookup
from celltally.operators.users import USER_DETAILS, count_user_rows, distinct_user_ids
from celltally.sources.snapshot import read_records, read_users


def unmatched_traffic(records: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate traffic for each id missing from the user table.

    `likely_id` is a known id that matches after trimming and lowercasing, if there is one.
    """
    known_ids = distinct_user_ids(users)
    normalized_id = F.lower(F.trim("id")).alias("spelling")
    likely_matches = known_ids.groupBy(normalized_id).agg(
        F.min("id").alias("likely_id")
    )
    return (
        records.groupBy("id")
        .agg(
            *traffic_aggregates(),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .join(known_ids.withColumn("is_known", F.lit(True)), "id", "left")
        # An anti join would be pushed below the aggregation and shuffle every record by id.
        .filter(F.col("is_known").isNull())
        .select("*", normalized_id)
        .join(likely_matches, "spelling", "left")
        .drop("spelling", "is_known")
    )


def flawed_users(users: DataFrame, records: DataFrame) -> DataFrame:
    """Find users with duplicate rows, a shared email or no quota, and their overcounted bytes."""
    variants = count_user_rows(users, *USER_DETAILS)
    shared_emails = (
        variants.filter(all_not_null("email"))
        .groupBy("email")
        .agg((F.min("id") != F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    usage = (
        records.filter(all_not_null("timestamp"))
        .groupBy("id")
        .agg(F.sum("bytes").alias("usage"))
    )
    return (
        join_lookup(variants, shared_emails, ["email"], "left")
        .groupBy("id")
        .agg(
            F.sum("copies").alias("user_rows"),
            F.count("*").alias("variants"),
            F.bool_or(F.col("is_shared").isNotNull()).alias("shares_email"),
            F.bool_or(F.col("quota").isNull()).alias("lacks_quota"),
        )
        .filter((F.col("user_rows") > 1) | F.col("shares_email") | F.col("lacks_quota"))
        .join(usage, "id", "left")
        .withColumn("overcounted_bytes", (F.col("user_rows") - 1) * or_zero("usage"))
        .drop("usage")
    )


def unknown_user_traffic(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return archived traffic excluded from all totals because its id is not in the user table."""
    return unmatched_traffic(read_records(spark, snapshot), read_users(spark, snapshot))


def user_table_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the snapshot's users with data quality issues that affect totals or alerts."""
    return flawed_users(read_users(spark, snapshot), read_records(spark, snapshot))
