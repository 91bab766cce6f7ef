"""Streaming app metrics: top apps by traffic and active user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import has_traffic, all_not_null
from celltally.functions.time import HOUR
from celltally.operators.ordered import get_top_items_per_group
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import (
    LIVE_WINDOW,
    event_window,
    window_start,
    with_watermark,
)
from celltally.reports.sketches import user_sketch
from celltally.sources.snapshot import stream_messages
from celltally.storage.batch_log import BatchLog
from celltally.storage.workspace import cached, new_folder
from celltally.streaming.job import StreamJob, append_job, foreach_batch_writer


def top_apps_job(messages: DataFrame, folder: str, places: int = 3) -> StreamJob:
    """Build a job that writes the top apps by total bytes for each closed `LIVE_WINDOW`.

    The aggregation emits all of a window's rows in one micro-batch, so ranking per batch is safe.
    """
    totals_df = (
        with_watermark(parse_messages(messages).filter(has_traffic("timestamp", "app")))
        .groupBy(event_window(LIVE_WINDOW), "app")
        .agg(F.sum("bytes").alias("total_bytes"))
        .select(window_start().alias("window_start"), "app", "total_bytes")
    )

    def rank_apps(df: DataFrame) -> DataFrame:
        return get_top_items_per_group(df, ["window_start"], "app", places)

    ranking_log = BatchLog(
        messages.sparkSession, f"{folder}/rankings", rank_apps(totals_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            ranking_log.write(rank_apps(batch_df), batch_id)

    writer = foreach_batch_writer(totals_df, f"{folder}/checkpoint", process_batch)
    return StreamJob(messages.sparkSession, writer, ranking_log.read)


def active_users_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts records and approximate distinct users per app and closed hour."""
    hourly_df = (
        with_watermark(
            parse_messages(messages).filter(all_not_null("timestamp", "id", "app"))
        )
        .groupBy("app", event_window(HOUR))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(user_sketch()).alias("users"),
        )
        .select("app", window_start().alias("timestamp"), "records", "users")
    )
    return append_job(hourly_df, folder)


def stream_top_apps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return the top three apps for each closed 5-minute window."""
    return top_apps_job(
        stream_messages(spark, snapshot), new_folder(spark, "top-apps")
    ).catch_up()


def stream_approx_active_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return approximate distinct users per app and closed hour."""
    messages = stream_messages(spark, snapshot)
    return active_users_job(messages, new_folder(spark, "active-users")).catch_up()
