"""The speed layer: archive every message, and serve 5-minute totals as their windows close."""

import logging
import time
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.time import MINUTE, time_partition_columns
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import live_totals
from celltally.operators.users import count_user_rows, weight_by_user_count
from celltally.sources.replay import DailyReplay
from celltally.sources.snapshot import read_messages, read_users, stream_messages
from celltally.storage.database import Database
from celltally.storage.hour_folders import HourPartition
from celltally.storage.warehouse import Warehouse
from celltally.storage.workspace import cached
from celltally.streaming.job import StreamJob, foreach_batch_writer, run_concurrently
from celltally.streaming.late_count import LateRecordCount

log = logging.getLogger(__name__)

_PLAN_SECONDS = 10 * MINUTE
# Clock skew puts a few records in future hours, so the latest partition is rarely representative.
_RECENT_HOURS = 6


class _UserTableMonitor:
    """Detect when a running query needs to replan its join with the user table.

    A relational table is re-read on every micro-batch, but a Parquet table is pinned to the version
    the query started with. The table size and hot user keys that determine the join strategy are
    only measured at planning time, so plans also expire after a fixed interval.
    """

    def __init__(self, warehouse: Warehouse):
        self._version_now = partial(warehouse.database.version, warehouse.tables.users)
        self._version = self._version_now()
        self._expires = time.monotonic() + _PLAN_SECONDS

    def needs_new_plan(self) -> bool:
        return time.monotonic() > self._expires or self._version_now() != self._version


def archive_job(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that archives one row per message exactly once, without joins or cleaning."""
    archive = warehouse.archive().records
    checkpoint = warehouse.checkpoint("archive")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append_batch(batch_df, f"{checkpoint}/staged", batch_id)

    records_df = parse_messages(messages).withColumns(time_partition_columns())
    return StreamJob(
        warehouse.spark,
        foreach_batch_writer(records_df, checkpoint, write_batch),
        archive.read,
    )


def totals_job(
    messages: DataFrame, warehouse: Warehouse, late_counter: LateRecordCount
) -> StreamJob:
    """Build a job that appends antenna, user and app totals to the live table.

    Each window is written once, after it closes.
    """
    database = warehouse.database
    table = warehouse.tables.live_totals

    def write_batch(closed_windows_df: DataFrame, batch_id: int) -> None:
        database.insert_missing(table, closed_windows_df)
        late_counter.follow(batch_id)

    records_df = parse_messages(messages).filter(F.col("timestamp").isNotNull())
    read_recent = partial(_recent_records, messages, warehouse)
    totals_df = live_totals(
        late_counter.observe(
            weight_by_user_count(records_df, warehouse.users(), read_recent)
        )
    )
    writer = foreach_batch_writer(
        totals_df, warehouse.checkpoint("totals"), write_batch
    )
    return StreamJob(
        warehouse.spark, writer, lambda: database.read(table), on_progress=late_counter
    )


def _recent_records(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the largest of the archive's recent hourly partitions.

    An empty archive is first seeded with one micro-batch.
    """
    archive = warehouse.archive().records
    current_hour = HourPartition.of(datetime.now(UTC))
    if not archive.newest(1, current_hour):
        run_concurrently([archive_job(messages, warehouse)], until=lambda: True)
    return archive.read(
        sorted(archive.newest(_RECENT_HOURS, current_hour), key=archive.size)[-1:]
    )


def _cache_user_counts(warehouse: Warehouse) -> AbstractContextManager:
    """Cache the `weight_by_user_count` lookup table to avoid rebuilding it on every micro-batch.

    Only a user table pinned to a version can be cached. Unversioned tables must be re-read.
    """
    if warehouse.database.version(warehouse.tables.users) is None:
        return nullcontext()
    return cached(count_user_rows(warehouse.users()))


def run_speed_layer(
    messages: DataFrame, warehouse: Warehouse, interval: int | None = None
) -> int:
    """Resume the archive and totals jobs, and return the number of late records dropped.

    Runs indefinitely if a trigger `interval` in seconds is given. Otherwise, processes the
    available input and stops.
    """
    late_counter = LateRecordCount(warehouse.spark, warehouse.checkpoint("totals"))
    while True:
        user_monitor = _UserTableMonitor(warehouse)
        with _cache_user_counts(warehouse):
            jobs = [
                archive_job(messages, warehouse),
                totals_job(messages, warehouse, late_counter),
            ]
            if run_concurrently(jobs, interval, until=user_monitor.needs_new_plan):
                return late_counter.total
        log.info(
            "restarting from the checkpoints, to plan the join with the users anew"
        )


def stream_raw_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the topic snapshot into an empty archive and return the archived records."""
    return archive_job(
        stream_messages(spark, snapshot), Warehouse.empty(spark)
    ).catch_up()


def speed_layer_job(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Run the speed layer on the topic snapshot and return the resulting live totals."""
    warehouse = Warehouse.with_users(read_users(spark, snapshot), database)
    run_speed_layer(stream_messages(spark, snapshot), warehouse)
    return warehouse.database.read(warehouse.tables.live_totals)


def speed_layer_restart(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Restart the speed layer for each day's messages and return the resulting live totals."""
    warehouse = Warehouse.with_users(read_users(spark, snapshot), database)
    replay = DailyReplay(read_messages(spark, snapshot))
    for day in replay.deliveries():
        dropped_count = run_speed_layer(replay.stream, warehouse)
        log.info("%s: %d late records dropped", day.date(), dropped_count)
    return warehouse.database.read(warehouse.tables.live_totals)
