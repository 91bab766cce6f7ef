"""Per-user streaming jobs: sessions, month-to-date usage and quota alerts."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from celltally.functions.columns import all_not_null, sum_or_zero, traffic_aggregates
from celltally.functions.time import MINUTE, hour_start, month_start, slot
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import SlicedOrder
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import with_watermark
from celltally.operators.users import min_quota_per_user
from celltally.reports.users import SESSION_GAP
from celltally.schemas import MESSAGE_KEY, schema_of
from celltally.sources.replay import DailyReplay
from celltally.sources.snapshot import read_messages, read_users, stream_messages
from celltally.storage.database import Database, Table
from celltally.storage.hour_folders import collect_event_hours
from celltally.storage.hour_log import HourLog
from celltally.storage.parquet_database import ParquetDatabase
from celltally.storage.workspace import cached, new_folder
from celltally.streaming.job import (
    StreamJob,
    append_job,
    foreach_batch_writer,
    run_concurrently,
)

MONTHLY_USAGE = Table(
    "usage_this_month",
    schema_of(
        id=StringType(),
        month_start=DateType(),
        records=LongType(),
        total_bytes=LongType(),
        last_seen=TimestampType(),
        last_antenna_id=StringType(),
    ),
    key=("id", "month_start"),
    period="month_start",
)

LIVE_ALERTS = Table(
    "live_quota_alerts",
    schema_of(
        id=StringType(),
        timestamp=TimestampType(),
        usage=LongType(),
        quota=LongType(),
        alerted_at=TimestampType(),
    ),
    key=("id", "timestamp"),
)

# Merge each user's records into sessions within each input partition before the shuffle.
_MERGE_SESSIONS_EARLY = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sessions_job(messages: DataFrame, folder: str, gap: int = SESSION_GAP) -> StreamJob:
    """Build a job that sessionizes records by user.

    A session is written once the watermark is `gap` seconds past its last record.
    """
    sessions_df = (
        with_watermark(parse_messages(messages).filter(all_not_null("timestamp", "id")))
        .groupBy("id", F.session_window("event_time", f"{gap} seconds"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            *traffic_aggregates(),
        )
    )
    job = append_job(sessions_df.drop("session_window"), folder)
    return replace(job, settings=_MERGE_SESSIONS_EARLY)


def monthly_usage_job(
    messages: DataFrame, database: Database, folder: str
) -> StreamJob:
    """Build a job that upserts each user's monthly usage and last antenna into `MONTHLY_USAGE`.

    The upserted rows are running totals from Spark's state store, so replays are idempotent.
    """
    database.create(MONTHLY_USAGE)
    usage_df = (
        parse_messages(messages)
        .filter(all_not_null("timestamp", "id"))
        .groupBy("id", month_start().alias("month_start"))
        .agg(
            *traffic_aggregates(),
            F.max(F.struct("timestamp", "antenna_id")).alias("last"),
        )
        .withColumn("last_seen", F.col("last.timestamp"))
        .withColumn("last_antenna_id", F.col("last.antenna_id"))
        .select(*MONTHLY_USAGE.columns)
    )

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df):
            database.upsert(MONTHLY_USAGE, updates_df)

    writer = foreach_batch_writer(
        usage_df, f"{folder}/checkpoint", upsert_batch, "update"
    )
    return StreamJob(
        messages.sparkSession, writer, lambda: database.read(MONTHLY_USAGE)
    )


def quota_alerts_job(
    messages: DataFrame, users: Callable[[], DataFrame], database: Database, folder: str
) -> StreamJob:
    """Build a job that adds a row to `LIVE_ALERTS` when a user's hourly usage first exceeds quota.

    Each micro-batch's totals are stored by event hour. Later micro-batches read only the hours they
    have records for, regardless of age, and combine those totals with their own records to find
    the message that breaches the quota.
    """
    database.create(LIVE_ALERTS)
    records_df = (
        parse_messages(messages, "arrived_at", *MESSAGE_KEY)
        .filter(all_not_null("id", "timestamp", "bytes"))
        .select(
            "id", hour_start().alias("timestamp"), "bytes", "arrived_at", *MESSAGE_KEY
        )
    )
    totals_schema = records_df.select(*LIVE_ALERTS.key, "bytes").schema
    totals_log = HourLog(messages.sparkSession, f"{folder}/sums", totals_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = batch_df.groupBy(*LIVE_ALERTS.key).agg(
            F.sum("bytes").alias("bytes"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("rise"),
        )
        with cached(batch_df), cached(batch_totals_df):
            prior_totals_df = totals_log.read(
                collect_event_hours(batch_totals_df), batch_id
            )
            with cached(
                _hours_at_risk(batch_totals_df, prior_totals_df, users())
            ) as at_risk_df:
                database.insert_missing(
                    LIVE_ALERTS, _first_quota_breaches(batch_df, at_risk_df)
                )
            totals_log.add(batch_totals_df, batch_id)

    writer = foreach_batch_writer(records_df, f"{folder}/checkpoint", write_batch)
    return StreamJob(messages.sparkSession, writer, lambda: database.read(LIVE_ALERTS))


def _hours_at_risk(
    batch_totals_df: DataFrame, prior_totals_df: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the (user, hour) pairs that may exceed quota in this batch, with their prior usage."""
    return (
        prior_totals_df.unionByName(
            batch_totals_df.drop("bytes"), allowMissingColumns=True
        )
        .groupBy(*LIVE_ALERTS.key)
        .agg(sum_or_zero("bytes").alias("opening"), F.sum("rise").alias("rise"))
        .join(min_quota_per_user(users), "id")
        .filter(F.col("opening") + F.col("rise") > F.col("quota"))
        .drop("rise")
    )


def _first_quota_breaches(records_df: DataFrame, at_risk_df: DataFrame) -> DataFrame:
    time_bucket = slot("arrived_at", 5 * MINUTE)
    arrival_order = SlicedOrder(
        LIVE_ALERTS.key, ("arrived_at", *MESSAGE_KEY), time_bucket
    )
    cumulative_df = arrival_order.running_sums(
        join_lookup(records_df, at_risk_df, LIVE_ALERTS.key), added="bytes"
    )
    return (
        cumulative_df.withColumn("usage", F.col("opening") + F.col("added"))
        .filter(F.col("usage") > F.col("quota"))
        .groupBy(*LIVE_ALERTS.key, "quota")
        .agg(F.min(F.struct(*arrival_order.order, "usage")).alias("first"))
        .select(*LIVE_ALERTS.key, "first.usage", "quota", "first.arrived_at")
        .withColumnRenamed("arrived_at", "alerted_at")
    )


def stream_user_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the user sessions that have closed by the end of the topic snapshot."""
    return sessions_job(
        stream_messages(spark, snapshot), new_folder(spark, "sessions")
    ).catch_up()


def stream_running_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the topic snapshot one day at a time and return the monthly usage table."""
    folder = new_folder(spark, "running-usage")
    replay = DailyReplay(read_messages(spark, snapshot))
    job = monthly_usage_job(replay.stream, ParquetDatabase(spark, folder), folder)
    for _ in replay.deliveries():
        run_concurrently([job])
    return job.read()


def stream_quota_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the topic snapshot and return the resulting live quota alerts."""
    folder = new_folder(spark, "quota-alerts")
    messages = stream_messages(spark, snapshot)
    users = read_users(spark, snapshot)
    job = quota_alerts_job(
        messages, lambda: users, ParquetDatabase(spark, folder), folder
    )
    return job.catch_up()
