"""User traffic ranking and sessionisation. Both reports include unknown users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import (
    has_traffic,
    ceil_div,
    count_distinct_small,
    all_not_null,
    traffic_aggregates,
)
from celltally.functions.time import MINUTE, add_seconds, slot
from celltally.operators.ordered import GlobalOrder
from celltally.session import shuffle_partitions
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# An inactivity gap longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def traffic_ranking(records: DataFrame) -> DataFrame:
    """Rank users by total bytes, descending, with their cumulative share of network traffic."""
    totals = records.filter(has_traffic("id")).groupBy("id").agg(F.sum("bytes"))
    traffic_order = GlobalOrder(
        totals.toDF("id", "total_bytes"), F.desc("total_bytes"), "id"
    )
    rank, user_count = traffic_order.running_sum(F.lit(1))
    cumulative_bytes, network_bytes = traffic_order.running_sum(F.col("total_bytes"))
    return traffic_order.rows.select(
        "id",
        "total_bytes",
        rank.alias("place"),
        ceil_div(rank * 100, user_count).cast("int").alias("percentile"),
        (cumulative_bytes / network_bytes).alias("cumulative_share"),
    )


def sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's records into sessions, split on inactivity longer than `gap` seconds.

    Records in the same `gap`-second period always share a session, so they are pre-aggregated by
    period, which bounds the rows per user regardless of traffic. Each period includes its antenna
    and app sets, so sessions are identified and aggregated in the same task.
    """
    periods = materialize(
        records.filter(all_not_null("id", "timestamp"))
        .groupBy("id", slot("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            *traffic_aggregates(),
            F.collect_set("antenna_id").alias("antennas"),
            F.collect_set("app").alias("apps"),
        )
    )
    user_window = Window.partitionBy("id").orderBy("period")
    continues_session = F.col("first") <= add_seconds(
        F.lag("last").over(user_window), gap
    )
    # arrays_zip pads shorter arrays with nulls, so a period's totals appear only on its first row.
    total_arrays = (F.array(name).alias(name) for name in ("records", "total_bytes"))
    return (
        periods.repartition(shuffle_partitions(records.sparkSession), "id")
        .withColumn(
            "opens_at", F.when(continues_session, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opens_at").over(user_window))
        .select(
            "id",
            "session_start",
            "last",
            F.inline(F.arrays_zip(*total_arrays, "antennas", "apps")),
        )
        .groupBy("id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("records").alias("records"),
            F.sum("total_bytes").alias("total_bytes"),
            count_distinct_small("antennas").alias("antennas"),
            count_distinct_small("apps").alias("apps"),
        )
    )


def usage_concentration(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the archive's users by traffic to show the share that the top users account for."""
    return traffic_ranking(read_records(spark, snapshot))


def user_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group the archive's records into user sessions."""
    return sessions(read_records(spark, snapshot))
