"""Readers for a snapshot: a directory with the topic, archive, users and user changes as Parquet.

Each table is a file or directory named `<table>.parquet`. Schemas are explicit, so opening a table
reads no Parquet footers.
"""

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas

TABLES = {
    "device_messages": schemas.MESSAGE_SCHEMA,
    "telemetry_archive": schemas.ARCHIVED_RECORD_SCHEMA,
    "user_metadata": schemas.USER_SCHEMA,
    "user_changes": schemas.USER_CHANGE_SCHEMA,
}


def _read(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{snapshot_dir}/{table}.parquet")


def _stream(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    return spark.readStream.schema(TABLES[table]).parquet(
        f"{snapshot_dir}/{{{table}.parquet}}"
    )


def read_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return _read(spark, snapshot_dir, "device_messages")


def read_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return _read(spark, snapshot_dir, "telemetry_archive")


def read_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return _read(spark, snapshot_dir, "user_metadata")


def read_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return _read(spark, snapshot_dir, "user_changes")


def stream_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the stored topic messages in a single micro-batch."""
    return _stream(spark, snapshot_dir, "device_messages")


def stream_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the stored user changes in a single micro-batch."""
    return _stream(spark, snapshot_dir, "user_changes")
