"""Streaming ingestion jobs: validation, deduplication, late data capture and user enrichment."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from celltally import schemas
from celltally.accounts.sync import apply_user_changes
from celltally.functions.columns import all_not_null
from celltally.functions.time import add_seconds
from celltally.operators.joins import join_lookup
from celltally.operators.parsing import parse_messages, validate_messages
from celltally.operators.totals import ALLOWED_LATENESS, live_window_end
from celltally.operators.users import filter_known_users
from celltally.schemas import MESSAGE_KEY, RECORD_SCHEMA
from celltally.sources.replay import DailyReplay
from celltally.sources.snapshot import (
    read_changes,
    read_messages,
    read_users,
    stream_messages,
)
from celltally.storage.batch_log import BatchLog
from celltally.storage.database import Table
from celltally.storage.parquet_database import ParquetDatabase
from celltally.storage.quarantine import Quarantine
from celltally.storage.versioned import VersionedTable
from celltally.storage.warehouse import Warehouse
from celltally.storage.workspace import cached, new_folder
from celltally.streaming.job import StreamJob, foreach_batch_writer, run_concurrently

log = logging.getLogger(__name__)

_DISTINCT_RECORDS = Table("records", RECORD_SCHEMA, key=tuple(RECORD_SCHEMA.names))


def quarantine_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that routes valid records to `valid` and rejected payloads to `quarantine`.

    Counts per reason are logged for each micro-batch. The job's `read` returns rejected messages.
    """
    spark = messages.sparkSession
    validated_df = validate_messages(messages)
    quarantine = Quarantine(spark, folder)
    quarantine.recover()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts = dict(
                batch_df.groupBy(F.coalesce("reason", F.lit("valid"))).count().collect()
            )
            quarantine.valid.write(batch_df.filter(~all_not_null("reason")), batch_id)
            quarantine.rejected.write(batch_df.filter(all_not_null("reason")), batch_id)
        log.info("micro-batch %d: %s", batch_id, dict(sorted(counts.items())))

    def read_rejected() -> DataFrame:
        return quarantine.rejected.read().select(*MESSAGE_KEY, "reason", "value")

    pruned_df = validated_df.withColumn(
        "value", F.when(all_not_null("reason"), F.col("value"))
    )
    return StreamJob(
        spark,
        foreach_batch_writer(pruned_df, f"{folder}/checkpoint", process_batch),
        read_rejected,
    )


def dedup_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates records, however late they or their duplicates arrive.

    The output table serves as state: each micro-batch reads only its records' hour partitions.
    """
    database = ParquetDatabase(messages.sparkSession, folder)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        database.insert_missing(_DISTINCT_RECORDS, batch_df.distinct())

    records_df = parse_messages(messages).filter(all_not_null("timestamp"))
    writer = foreach_batch_writer(records_df, f"{folder}/checkpoint", process_batch)
    return StreamJob(
        messages.sparkSession, writer, lambda: database.read(_DISTINCT_RECORDS)
    )


def late_records_job(
    messages: DataFrame,
    users: Callable[[], DataFrame],
    folder: str,
    lateness: int = ALLOWED_LATENESS,
) -> StreamJob:
    """Build a job that captures known users' late records for reprocessing.

    A record is late if its window closed before it arrived. Spark drops such rows silently, so
    the job tracks the watermark in its own table.
    """
    spark = messages.sparkSession
    records_df = parse_messages(messages, *MESSAGE_KEY).filter(
        all_not_null("timestamp")
    )
    watermark_schema = schemas.schema_of(watermark=TimestampType())
    watermark_table = VersionedTable(spark, f"{folder}/watermark", watermark_schema)
    late_log = BatchLog(
        spark,
        f"{folder}/late",
        StructType(records_df.schema.fields + watermark_schema.fields),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark_df = watermark_table.read(before=batch_id)
        with cached(batch_df):
            matched_df = filter_known_users(batch_df, users())
            with_watermark_df = matched_df.withColumn(
                "watermark", watermark_df.scalar()
            )
            late_log.write(
                with_watermark_df.filter(live_window_end() <= F.col("watermark")),
                batch_id,
            )
            candidates_df = watermark_df.union(
                matched_df.select(add_seconds("timestamp", -lateness))
            )
            watermark_table.write(
                candidates_df.agg(F.max("watermark").alias("watermark")), batch_id
            )

    return StreamJob(
        spark,
        foreach_batch_writer(records_df, f"{folder}/checkpoint", process_batch),
        late_log.read,
    )


def enrichment_job(
    messages: DataFrame, users: Callable[[], DataFrame], folder: str
) -> StreamJob:
    """Build a job that enriches records with the user's email and quota as of processing time."""
    spark = messages.sparkSession
    records_df = parse_messages(messages, *MESSAGE_KEY).drop("antenna_id", "app")
    output_schema = StructType(
        [*records_df.schema, schemas.USER_SCHEMA["email"], schemas.USER_SCHEMA["quota"]]
    )
    enriched_log = BatchLog(spark, f"{folder}/enriched", output_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_log.write(
            join_lookup(batch_df, users().select("id", "email", "quota")), batch_id
        )

    return StreamJob(
        spark,
        foreach_batch_writer(records_df, f"{folder}/checkpoint", process_batch),
        enriched_log.read,
    )


def quarantine_bad_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return messages missing a required field, each with its reason."""
    messages = stream_messages(spark, snapshot)
    return quarantine_job(messages, new_folder(spark, "quarantine")).catch_up()


def stream_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return deduplicated records with non-null timestamps."""
    return dedup_job(
        stream_messages(spark, snapshot), new_folder(spark, "dedup")
    ).catch_up()


def stream_late_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the snapshot day by day and return records that arrive after their window closes."""
    replay = DailyReplay(read_messages(spark, snapshot))
    users_df = read_users(spark, snapshot)
    job = late_records_job(
        replay.stream, lambda: users_df, new_folder(spark, "late-records")
    )
    for _ in replay.deliveries():
        run_concurrently([job])
    return job.read()


def stream_live_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the snapshot, enriching messages from the user table as of the start of each day."""
    warehouse = Warehouse.with_users(read_users(spark, snapshot))
    replay = DailyReplay(read_messages(spark, snapshot))
    job = enrichment_job(
        replay.stream, warehouse.users, new_folder(spark, "live-users")
    )
    pending_changes_df = read_changes(spark, snapshot)
    for day in replay.deliveries():
        apply_user_changes(
            warehouse, pending_changes_df.filter(F.col("changed_at") < day)
        )
        pending_changes_df = read_changes(spark, snapshot).filter(
            F.col("changed_at") >= day
        )
        run_concurrently([job])
    return job.read()
