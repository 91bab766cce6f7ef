"""Link users into groups, such as households and fleets, by shared current or past emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, sum_or_zero
from celltally.operators.components import connected_components
from celltally.operators.joins import join_lookup
from celltally.sources.snapshot import read_changes, read_records, read_users
from celltally.storage.workspace import materialize


def account_groups(
    users: DataFrame, changes: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each user id with the minimum id, size and total bytes of its linked group."""
    normalized_email = F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email")
    email_history = users.select("id", normalized_email).union(
        changes.select("id", normalized_email)
    )
    user_emails = materialize(email_history.filter(all_not_null("id")).distinct())
    # Linking to the minimum id per email connects all of its users with only one edge each.
    min_id_per_email = (
        user_emails.filter(all_not_null("email"))
        .groupBy("email")
        .agg(F.min("id").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = join_lookup(user_emails, min_id_per_email, ["email"]).select(
        F.col("id").alias("src"), "dst"
    )
    nodes = user_emails.select(F.col("id").alias("node")).distinct()
    members = connected_components(nodes, edges).withColumnRenamed("node", "id")
    usage = records.groupBy("id").agg(F.sum("bytes").alias("usage"))
    groups = materialize(
        members.join(usage, "id", "left")
        .groupBy("label")
        .agg(
            F.min("id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_or_zero("usage").alias("group_bytes"),
        )
    )
    return join_lookup(members, groups, ["label"]).drop("label")


def linked_accounts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group the snapshot's users by shared emails and total each group's archived traffic."""
    users = read_users(spark, snapshot)
    changes = read_changes(spark, snapshot)
    return account_groups(users, changes, read_records(spark, snapshot))
