"""Outage detection: track when antennas stop and resume reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampType

from celltally.functions.columns import all_not_null
from celltally.functions.time import HOUR, add_seconds, slot
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import ALLOWED_LATENESS
from celltally.schemas import schema_of
from celltally.sources.snapshot import stream_messages
from celltally.storage.batch_log import BatchLog
from celltally.storage.versioned import VersionedTable
from celltally.storage.workspace import cached, new_folder
from celltally.streaming.job import StreamJob, foreach_batch_writer

_SILENCE_SCHEMA = schema_of(
    antenna_id=StringType(), silent_since=TimestampType(), resumed_at=TimestampType()
)
_LAST_SEEN_SCHEMA = schema_of(
    antenna_id=StringType(), last=TimestampType(), reported=BooleanType()
)


def silence_job(
    messages: DataFrame,
    folder: str,
    seconds: int = HOUR,
    lateness: int = ALLOWED_LATENESS,
) -> StreamJob:
    """Build a job that records outages, where an antenna sends nothing for more than `seconds`.

    An outage is logged with a null `resumed_at` as soon as the watermark confirms it, and again
    when the antenna resumes reporting. The two events are merged on read. Records older than their
    antenna's latest record from an earlier micro-batch have no effect.
    """
    spark = messages.sparkSession
    last_seen_table = VersionedTable(spark, f"{folder}/last_heard", _LAST_SEEN_SCHEMA)
    event_log = BatchLog(spark, f"{folder}/silences", _SILENCE_SCHEMA)

    def is_outage(start: str, end: Column) -> Column:
        return end > add_seconds(start, seconds)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _activity_intervals(
                batch_df, last_seen_table.read(before=batch_id), seconds
            )
        ) as activity_df:
            watermark = add_seconds(activity_df.agg(F.max("last")).scalar(), -lateness)
            latest_df = activity_df.filter("is_latest").withColumn(
                "silent", is_outage("last", watermark)
            )
            ended_df = activity_df.filter(is_outage("heard_until", F.col("first")))
            started_df = latest_df.filter(F.col("silent") & ~F.col("reported"))
            events_df = ended_df.select("antenna_id", "heard_until", "first").union(
                started_df.select("antenna_id", "last", F.lit(None))
            )
            event_log.write(events_df.toDF(*_SILENCE_SCHEMA.names), batch_id)
            last_seen_table.write(
                latest_df.withColumn("reported", F.col("silent")), batch_id
            )

    def read_outages() -> DataFrame:
        events_by_outage = event_log.read().groupBy("antenna_id", "silent_since")
        return events_by_outage.agg(F.min("resumed_at").alias("resumed_at"))

    records_df = parse_messages(messages).select("antenna_id", "timestamp")
    writer = foreach_batch_writer(
        records_df.filter(all_not_null(*records_df.columns)),
        f"{folder}/checkpoint",
        write_batch,
    )
    return StreamJob(spark, writer, read_outages)


def _activity_intervals(
    records_df: DataFrame, last_seen_df: DataFrame, seconds: int
) -> DataFrame:
    """Return each antenna's activity intervals with the latest end time of the preceding ones.

    A time bucket of length `seconds` cannot contain an outage, so only its first and last
    timestamps are needed. This limits the window input to one row per bucket, even for hot keys.
    State from earlier micro-batches has a null `first` and sorts before all other rows, which
    prevents late records from creating false gaps.
    """
    intervals_df = (
        records_df.groupBy("antenna_id", slot("timestamp", seconds))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select("antenna_id", "first", "last", F.lit(False).alias("reported"))
        .unionByName(last_seen_df, allowMissingColumns=True)
    )
    antenna_window = Window.partitionBy("antenna_id")
    preceding_window = antenna_window.orderBy("first", "last").rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_first_window = antenna_window.orderBy(F.desc("last"), F.desc("reported"))
    return intervals_df.withColumns(
        {
            "heard_until": F.max("last").over(preceding_window),
            "is_latest": F.row_number().over(latest_first_window) == 1,
        }
    )


def stream_antenna_silence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the resolved and ongoing outages longer than an hour in the topic snapshot."""
    return silence_job(
        stream_messages(spark, snapshot), new_folder(spark, "silence")
    ).catch_up()
