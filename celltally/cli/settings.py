"""Build the warehouse and input sources from parsed CLI settings."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas
from celltally.sources.topic import Topic
from celltally.storage.database import Tables
from celltally.storage.hour_folders import HourPartition, hours_between
from celltally.storage.jdbc_database import JdbcDatabase
from celltally.storage.warehouse import Warehouse

# A password passed on the command line would be exposed in process lists and Spark's event log.
PASSWORD_ENV_VAR = "CELLTALLY_DATABASE_PASSWORD"


class SettingsError(ValueError):
    """Raised when the settings are invalid for the selected job."""


def open_warehouse(spark: SparkSession, settings: Namespace) -> Warehouse:
    tables = Tables.named(
        users=settings.users_table,
        live_totals=settings.live_table,
        hourly_totals=settings.hourly_table,
        alerts=settings.alerts_table,
    )
    if not settings.database:
        return Warehouse.at(spark, settings.root, tables=tables)
    credentials = {
        "user": settings.database_user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    options = {key: value for key, value in credentials.items() if value is not None}
    options.update(settings.database_option)
    database = JdbcDatabase(spark, settings.database, options, settings.connections)
    return Warehouse.at(spark, settings.root, database, tables)


def get_selected_partitions(settings: Namespace) -> list[HourPartition] | None:
    """Return the hourly partitions selected by `--hour` and `--until`, or None for all."""
    if settings.hour is None:
        if settings.until is not None:
            raise SettingsError("--until needs --hour")
        return None
    hours = hours_between(settings.hour, settings.until or settings.hour)
    if not hours:
        raise SettingsError("--until lies before --hour")
    return hours


def read_message_stream(spark: SparkSession, settings: Namespace) -> DataFrame:
    if settings.messages:
        return spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(
            settings.messages
        )
    return _build_topic(settings).stream(spark)


def read_message_batch(spark: SparkSession, settings: Namespace) -> DataFrame:
    if settings.messages:
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(settings.messages)
    return _build_topic(settings).download(spark)


def read_change_stream(spark: SparkSession, settings: Namespace) -> DataFrame:
    return spark.readStream.schema(schemas.USER_CHANGE_SCHEMA).parquet(
        _get_changes_folder(settings)
    )


def read_change_batch(spark: SparkSession, settings: Namespace) -> DataFrame:
    return spark.read.schema(schemas.USER_CHANGE_SCHEMA).parquet(
        _get_changes_folder(settings)
    )


def _build_topic(settings: Namespace) -> Topic:
    if not (settings.brokers and settings.topic):
        raise SettingsError("this job needs --brokers and --topic, or --messages")
    return Topic(settings.brokers, settings.topic, dict(settings.kafka_option))


def _get_changes_folder(settings: Namespace) -> str:
    if not settings.changes:
        raise SettingsError("this job needs --changes")
    return settings.changes
