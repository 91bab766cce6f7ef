"""Backfill of missing archive records from a topic replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, null_safe_equal
from celltally.functions.time import time_partition_columns
from celltally.operators.parsing import parse_messages
from celltally.schemas import RECORD_SCHEMA
from celltally.sources.snapshot import read_messages, read_records
from celltally.storage.archive import Archive, SandboxArchive
from celltally.storage.workspace import cached, materialize


def insert_new_records(archive: Archive, records: DataFrame) -> DataFrame:
    """Insert the distinct timestamped records missing from the archive, and return them.

    A record may be stored in the wrong partition, so all partitions are searched. The scan is
    filtered to the input's time range, which lets Parquet statistics skip most files.
    """
    archive.recover()
    with cached(
        records.filter(all_not_null("timestamp"))
        .select(*RECORD_SCHEMA.names)
        .distinct()
    ) as incoming:
        min_ts, max_ts = (
            incoming.agg(agg_fn("timestamp")).scalar() for agg_fn in (F.min, F.max)
        )
        in_range = archive.read().filter(F.col("timestamp").between(min_ts, max_ts))
        existing = in_range.select(*RECORD_SCHEMA.names).distinct()
        missing = incoming.join(
            existing,
            null_safe_equal(incoming, existing, RECORD_SCHEMA.names),
            "left_anti",
        )
        inserted = materialize(missing.withColumns(time_partition_columns()))
    archive.records.append(inserted)
    return inserted


def archive_merge_distinct(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge the topic snapshot into a sandbox copy of the archive and return the inserted rows."""
    archive = SandboxArchive(read_records(spark, snapshot))
    return insert_new_records(archive, parse_messages(read_messages(spark, snapshot)))
