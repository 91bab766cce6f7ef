"""Data retention: replace expired records with daily rollups that contain no user ids."""

from collections.abc import Collection, Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from celltally.functions.columns import all_not_null, sum_or_zero, traffic_aggregates
from celltally.functions.time import utc_date
from celltally.schemas import RECORD_SCHEMA
from celltally.sources.snapshot import read_records
from celltally.storage.archive import (
    ORIGIN_COLUMN,
    Archive,
    Expiry,
    SandboxArchive,
    before_cutoffs,
)
from celltally.storage.hour_folders import (
    HourPartition,
    partition_day,
    collect_partitions,
)
from celltally.storage.workspace import cached

DEFAULT_CUTOFF = datetime(2022, 10, 17, tzinfo=UTC)


def daily_rollup(records: DataFrame, *extra_keys: Column) -> DataFrame:
    by_day = records.groupBy(
        *extra_keys, utc_date().alias("usage_date"), "antenna_id", "app"
    )
    return by_day.agg(*traffic_aggregates())


def expire(
    archive: Archive, cutoff: datetime, copied: Collection[str] | None = None
) -> None:
    """Roll up and delete the records older than `cutoff`, whichever partition they are in.

    For each day, the rollup, delete and archive history update form one journalled change, so an
    interruption cannot lose or double-count data. See `Expiry` for `copied`.
    """
    archive.recover()
    cutoff_micros = TimestampType().toInternal(cutoff)
    partitions = collect_partitions(archive.read().filter(F.col("timestamp") < cutoff))
    previous_cutoffs = archive.cutoffs()
    days = {partition.day_name for partition in partitions}
    cutoffs = {
        day: max(cutoff_micros, previous_cutoffs.get(day, cutoff_micros))
        for day in days
    }
    expire_partitions(archive, partitions, cutoffs, copied)


def expire_partitions(
    archive: Archive,
    partitions: Iterable[HourPartition],
    cutoffs: Mapping[str, int],
    copied: Collection[str] | None = None,
) -> None:
    """Expire the records in each partition that are older than the cutoff for its day."""
    for scan, partition_batch in archive.stretches(partitions):
        is_expired = before_cutoffs(
            {
                partition.day_name: cutoffs[partition.day_name]
                for partition in partition_batch
            }
        )
        # Null out retained records so that the same aggregation counts them as a single group.
        column_exprs = {ORIGIN_COLUMN: partition_day()} | {
            name: F.col(name) for name in RECORD_SCHEMA.names
        }
        masked = scan.withColumns(
            {name: F.when(is_expired, expr) for name, expr in column_exprs.items()}
        )
        with cached(daily_rollup(masked, F.col(ORIGIN_COLUMN))) as aggregated:
            retained_count = (
                aggregated.filter(~all_not_null(ORIGIN_COLUMN))
                .agg(sum_or_zero("records"))
                .first()[0]
            )
            retained = scan.filter(~is_expired) if retained_count else scan.limit(0)
            rollup = aggregated.filter(all_not_null(ORIGIN_COLUMN)).hint(
                "rebalance", ORIGIN_COLUMN
            )
            archive.rewrite(
                scan,
                partition_batch,
                retained,
                retained_count,
                Expiry(cutoffs, rollup, copied),
            )


def compute_daily_usage(archive: Archive) -> DataFrame:
    """Return record and byte totals per day, antenna, app and `store` (raw or rollup)."""
    raw = daily_rollup(archive.read()).withColumn("store", F.lit("raw"))
    return (
        raw.unionByName(archive.rollup.read().withColumn("store", F.lit("rollup")))
        .groupBy("usage_date", "antenna_id", "app", "store")
        .agg(*(F.sum(name).alias(name) for name in ("records", "total_bytes")))
    )


def archive_retention(
    spark: SparkSession, snapshot: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Expire old records in a sandbox copy of the archive and return its daily usage."""
    archive = SandboxArchive(read_records(spark, snapshot))
    expire(archive, cutoff)
    return compute_daily_usage(archive)
