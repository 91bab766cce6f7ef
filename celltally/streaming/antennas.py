"""Streaming antenna metrics: sliding-window load, overload alerts and ping-pong handovers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import has_traffic, all_not_null, traffic_aggregates
from celltally.functions.time import HOUR, MINUTE, hour_of_day, add_seconds, utc_date
from celltally.operators.movement import (
    BOUNCE_SECONDS,
    SIGHTING_COLUMNS,
    find_bounces,
    get_distinct_sightings,
)
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import (
    ALLOWED_LATENESS,
    LIVE_WINDOW,
    event_window,
    window_start,
    with_watermark,
)
from celltally.reports.antennas import hourly_load
from celltally.sources.snapshot import read_records, stream_messages
from celltally.storage.batch_log import BatchLog
from celltally.storage.versioned import VersionedTable
from celltally.storage.workspace import cached, materialize, new_folder, empty_dataframe
from celltally.streaming.job import StreamJob, append_job, foreach_batch_writer


def sliding_load_job(
    messages: DataFrame, folder: str, seconds: int = 15 * MINUTE
) -> StreamJob:
    """Build a job that writes antenna load over windows of `seconds`, sliding by `LIVE_WINDOW`."""
    load_df = (
        with_watermark(
            parse_messages(messages).filter(all_not_null("timestamp", "antenna_id"))
        )
        .groupBy("antenna_id", event_window(seconds, every=LIVE_WINDOW))
        .agg(*traffic_aggregates())
        .select(
            "antenna_id", window_start().alias("window_start"), "records", "total_bytes"
        )
        .withColumn("bytes_per_second", F.col("total_bytes") / seconds)
    )
    return append_job(load_df, folder)


def baseline_loads(records: DataFrame) -> DataFrame:
    """Return total bytes per antenna and hour of day, with the number of `days` in the data."""
    hourly_df = hourly_load(records)
    num_days = hourly_df.agg(F.count_distinct(utc_date())).scalar()
    by_hour = hourly_df.groupBy("antenna_id", hour_of_day().alias("hour_of_day"))
    return by_hour.agg(F.sum("value").alias("usual_bytes")).withColumn("days", num_days)


def overload_job(
    messages: DataFrame, records: DataFrame, folder: str, factor: int = 3
) -> StreamJob:
    """Build a job that flags closed hours where antenna load exceeds `factor` times its baseline.

    Baselines are computed from the archived `records` once, when the job is built.
    """
    baseline = F.col("usual_bytes") / F.col("days")
    alerts_df = (
        with_watermark(
            parse_messages(messages).filter(has_traffic("timestamp", "antenna_id"))
        )
        .groupBy("antenna_id", event_window(HOUR))
        .agg(F.sum("bytes").alias("value"))
        .select("antenna_id", window_start().alias("timestamp"), "value")
        .withColumn("hour_of_day", hour_of_day())
        .join(materialize(baseline_loads(records)), ["antenna_id", "hour_of_day"])
        .filter(F.col("value") * F.col("days") > F.col("usual_bytes") * factor)
        .withColumns({"baseline": baseline, "ratio": F.col("value") / baseline})
        .select("antenna_id", "timestamp", "value", "baseline", "ratio")
    )
    return append_job(alerts_df, folder)


def ping_pong_job(
    messages: DataFrame, folder: str, lateness: int = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that detects users bouncing from one antenna to another and back.

    A bounce is emitted once the watermark passes it, since no intervening record can then arrive.
    Only the last few minutes of sightings are retained between micro-batches. They are stored in
    a table because per-user state would skew all of a heavy user's records into a single task.
    """
    spark = messages.sparkSession
    records = parse_messages(messages).select(*SIGHTING_COLUMNS)
    state_table = VersionedTable(spark, f"{folder}/recent", records.schema)
    bounce_log = BatchLog(
        spark,
        f"{folder}/bounces",
        find_bounces(empty_dataframe(spark, records.schema)).schema,
    )

    def get_watermark(df: DataFrame) -> Column:
        return add_seconds(df.agg(F.max("timestamp")).scalar(), -lateness)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(before=batch_id)

        def is_within_watermark(time_col: str) -> Column:
            return F.coalesce(F.col(time_col) >= get_watermark(state_df), F.lit(True))

        with cached(
            get_distinct_sightings(
                batch_df.filter(is_within_watermark("timestamp")).union(state_df)
            )
        ) as sightings_df:
            is_newly_final = is_within_watermark("returned_at") & (
                F.col("returned_at") < get_watermark(sightings_df)
            )
            bounce_log.write(
                find_bounces(sightings_df).filter(is_newly_final), batch_id
            )
            should_retain = F.col("timestamp") >= add_seconds(
                get_watermark(sightings_df), -BOUNCE_SECONDS
            )
            state_table.write(sightings_df.filter(should_retain), batch_id)

    return StreamJob(
        spark,
        foreach_batch_writer(records, f"{folder}/checkpoint", process_batch),
        bounce_log.read,
    )


def stream_sliding_antenna_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return antenna load over 15-minute windows sliding by 5 minutes."""
    messages = stream_messages(spark, snapshot)
    return sliding_load_job(messages, new_folder(spark, "sliding-load")).catch_up()


def stream_load_vs_baseline(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return hours where antenna load exceeds 3x its archived baseline."""
    messages = stream_messages(spark, snapshot)
    history_df = read_records(spark, snapshot)
    return overload_job(messages, history_df, new_folder(spark, "overload")).catch_up()


def stream_ping_pong(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return the ping-pong handovers between antennas."""
    messages = stream_messages(spark, snapshot)
    return ping_pong_job(messages, new_folder(spark, "ping-pong")).catch_up()
