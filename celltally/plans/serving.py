"""The serving layer: combines hourly batch totals with the speed layer's windowed totals."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import sum_or_zero
from celltally.functions.time import HOUR, slot_start
from celltally.operators.totals import USER_TOTAL
from celltally.operators.users import deduplicate_users
from celltally.plans.batch_layer import backfill_totals, run_batch_layer
from celltally.plans.provision import create_provisioned_warehouse
from celltally.sources.snapshot import read_records, read_users, stream_messages
from celltally.storage.database import Database
from celltally.storage.hour_folders import HourPartition
from celltally.storage.warehouse import Warehouse
from celltally.streaming.speed_layer import run_speed_layer

DEFAULT_CUTOVER = datetime(2022, 10, 31, tzinfo=UTC)


def current_totals(warehouse: Warehouse, cutover: datetime) -> DataFrame:
    """Sum bytes per antenna, user and app, switching from batch to live at the `cutover` hour.

    The speed layer keys users by id and the batch layer by email, so ids are mapped to emails here.
    """
    tables = warehouse.tables
    read_table = warehouse.database.read
    is_before_cutover = F.col("timestamp") < slot_start(
        F.lit(HourPartition.of(cutover).number).cast("long"), HOUR
    )
    batch_totals = (
        read_table(tables.hourly_totals)
        .filter(is_before_cutover)
        .select("type", "id", "value")
    )
    email_lookup = deduplicate_users(warehouse.users()).select(
        F.lit(USER_TOTAL).alias("type"), "id", "email", F.lit(True).alias("is_user")
    )
    speed_totals = (
        read_table(tables.live_totals)
        .filter(~is_before_cutover)
        .groupBy("type", "id")
        .agg(F.sum("value").alias("speed_value"))
        .join(email_lookup, ["type", "id"], "left")
        .filter(F.col("is_user") | (F.col("type") != USER_TOTAL))
        .withColumn(
            "id", F.when(F.col("is_user"), F.col("email")).otherwise(F.col("id"))
        )
    )
    return (
        batch_totals.unionByName(speed_totals, allowMissingColumns=True)
        .groupBy("type", "id")
        .agg(
            sum_or_zero("value").alias("batch_value"),
            sum_or_zero("speed_value").alias("speed_value"),
        )
        .withColumn("value", F.col("batch_value") + F.col("speed_value"))
    )


def serving_view(
    spark: SparkSession,
    snapshot: str,
    database: Database | None = None,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Backfill from the archive, stream the stored topic and return the current totals."""
    warehouse = create_provisioned_warehouse(read_users(spark, snapshot), database)
    backfill_records = read_records(spark, snapshot).filter(
        F.col("timestamp") < cutover
    )
    backfill_totals(warehouse, backfill_records, warehouse.users())
    run_speed_layer(stream_messages(spark, snapshot), warehouse)
    return current_totals(warehouse, cutover)


def lambda_end_to_end(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Provision, run the speed and batch layers on the stored topic and return the hourly totals."""
    warehouse = create_provisioned_warehouse(read_users(spark, snapshot), database)
    run_speed_layer(stream_messages(spark, snapshot), warehouse)
    run_batch_layer(warehouse)
    return warehouse.database.read(warehouse.tables.hourly_totals)
