"""The daily pipeline: archive messages, aggregate, update history and apply retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, sum_or_zero
from celltally.functions.time import time_partition_columns, hour_start
from celltally.maintenance.retention import expire
from celltally.operators.totals import ANTENNA_TOTAL, APP_TOTAL, USER_TOTAL
from celltally.plans.batch_layer import pending_hours, run_batch_layer
from celltally.sources.replay import DailyReplay
from celltally.sources.snapshot import read_messages, read_records, read_users
from celltally.storage.database import Database
from celltally.storage.hour_folders import list_input_files, list_non_null_partitions
from celltally.storage.warehouse import Warehouse
from celltally.streaming.job import run_concurrently
from celltally.streaming.speed_layer import archive_job


def run_daily_cycle(
    warehouse: Warehouse, messages: DataFrame, cutoff: datetime
) -> None:
    """Archive new messages, process changed hours and expire records older than `cutoff`.

    Each step derives its pending work from storage, so an interrupted cycle is safe to retry.
    """
    archive = warehouse.archive()
    archive.recover()
    run_concurrently([archive_job(messages, warehouse)])
    # Only files listed before the batch layer runs are guaranteed to be in the history afterwards.
    raw_records = archive.read()
    input_files = list_input_files(raw_records, list_non_null_partitions(raw_records))
    run_batch_layer(warehouse, pending_hours(warehouse))
    expire(archive, cutoff, copied=input_files)


def hourly_inventory(warehouse: Warehouse) -> DataFrame:
    """Summarize the historical store, raw archive, totals and alerts by hour."""
    tables = warehouse.tables
    read_table = warehouse.database.read
    datasets = {
        "historical_records": warehouse.historical().read(),
        "raw_records": warehouse.archive().read(),
        "alerts": read_table(tables.alerts),
    }
    combined = read_table(tables.hourly_totals).select("timestamp", "type", "value")
    for name, df in datasets.items():
        combined = combined.union(df.select("timestamp", F.lit(name), F.lit(None)))
    row_type = F.col("type")
    total_types = {
        "antenna_bytes": ANTENNA_TOTAL,
        "user_bytes": USER_TOTAL,
        "app_bytes": APP_TOTAL,
    }
    metrics = {
        name: F.count_if(row_type == name)
        for name in ("historical_records", "raw_records")
    }
    metrics["total_rows"] = F.count_if(row_type.isin(*total_types.values()))
    for name, total_type in total_types.items():
        metrics[name] = sum_or_zero(F.when(row_type == total_type, F.col("value")))
    metrics["alerts"] = F.count_if(row_type == "alerts")
    by_hour = combined.filter(all_not_null("timestamp")).groupBy(
        hour_start().alias("timestamp")
    )
    return by_hour.agg(*(metric.alias(name) for name, metric in metrics.items()))


def lambda_daily_cycle(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Bootstrap from the archive, replay the topic day by day and return the hourly inventory."""
    warehouse = Warehouse.with_users(read_users(spark, snapshot), database)
    warehouse.archive().records.load(
        read_records(spark, snapshot).withColumns(time_partition_columns())
    )
    run_batch_layer(warehouse)
    replay = DailyReplay(read_messages(spark, snapshot))
    for day in replay.deliveries():
        run_daily_cycle(warehouse, replay.stream, cutoff=day)
    return hourly_inventory(warehouse)
