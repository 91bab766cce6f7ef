"""Incremental upserts of new and late-arriving messages into the stored hourly totals."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.time import time_partition_columns
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import hourly_totals
from celltally.plans.batch_layer import backfill_totals, run_batch_layer
from celltally.schemas import FOLDER, MESSAGE_KEY, RECORD_SCHEMA, TOTAL_SCHEMA
from celltally.sources.snapshot import read_messages, read_records, read_users
from celltally.storage.batch_log import BatchLog
from celltally.storage.database import TOTAL_KEY, Database
from celltally.storage.hour_folders import HourPartition, collect_event_hours
from celltally.storage.journal import Details, Journal
from celltally.storage.warehouse import Warehouse
from celltally.storage.workspace import materialize


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Merge unprocessed messages into the hourly totals and return the totals that changed.

    The batch layer may already have counted an archived message, so its hour is recomputed. Other
    messages are added to the stored totals. A later batch run overwrites those totals from the
    archive, which contains the messages once the speed layer has caught up.

    Incrementing totals is not idempotent, so merged offsets are tracked. The offsets and new totals
    are committed atomically through the journal: after a failure, both are stored or neither is.
    """
    spark = warehouse.spark
    database = warehouse.database
    table = warehouse.tables.hourly_totals
    offsets = messages.select(*MESSAGE_KEY)
    offset_log = BatchLog(spark, f"{warehouse.root}/merged", offsets.schema)

    def apply_changes(staging_dir: str, details: Details) -> None:
        staged_hours = [
            HourPartition(*partition_values) for partition_values in details["hours"]
        ]
        database.replace_hours(
            table, spark.read.parquet(f"{staging_dir}/totals"), staged_hours
        )
        offset_log.move_in(f"{staging_dir}/offsets", details["batch"])

    journal = Journal(spark, f"{warehouse.root}/merged_journal", apply_changes)
    journal.recover()

    merged_offsets = offset_log.read().filter(
        F.col("msg_offset") >= offsets.agg(F.min("msg_offset")).scalar()
    )
    new_messages = messages.join(merged_offsets, list(MESSAGE_KEY), "left_anti")
    records = materialize(parse_messages(new_messages))
    hours = collect_event_hours(records)
    previous_totals = database.read_hours(table, hours)
    unarchived = records
    archived = warehouse.archive().read_with_expired(hours).select(*RECORD_SCHEMA.names)
    if hours_to_recompute := collect_event_hours(records.intersect(archived)):
        previous_totals = materialize(previous_totals)
        unarchived = materialize(records.exceptAll(archived))
        run_batch_layer(warehouse, hours_to_recompute)
    deltas = hourly_totals(unarchived, warehouse.users()).withColumns(
        time_partition_columns()
    )
    totals = materialize(
        _apply_deltas(previous_totals, database.read_hours(table, hours), deltas)
    )

    def stage_changes(staging_dir: str) -> Details:
        totals.drop("old_value", "action").write.parquet(f"{staging_dir}/totals")
        new_messages.select(*MESSAGE_KEY).write.parquet(f"{staging_dir}/offsets")
        return {"hours": hours, "batch": offset_log.next_batch_id()}

    journal.commit(stage_changes)
    return totals.filter(F.col("action").isNotNull()).drop(*FOLDER.names)


def _apply_deltas(
    previous_totals: DataFrame, stored_totals: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return all totals for the affected hours with deltas applied; `action` is null if unchanged."""
    old_rows = previous_totals.withColumnRenamed("value", "old_value").withColumn(
        "is_old", F.lit(True)
    )
    delta_rows = deltas.withColumn("is_gain", F.lit(True))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [old_rows, stored_totals, delta_rows],
    )
    value = F.sum("value")
    old_value = F.sum("old_value")
    is_changed = F.bool_or("is_gain") | ~value.eqNullSafe(old_value)
    action = F.when(F.count("is_old") == 0, "insert").when(is_changed, "update")
    return (
        combined.groupBy(*TOTAL_KEY, *FOLDER.names)
        .agg(value, old_value, action, F.count("*") > F.count("is_old"))
        .toDF(*TOTAL_KEY, *FOLDER.names, "value", "old_value", "action", "remains")
        .filter("remains")
        .select(*TOTAL_SCHEMA.names, "old_value", "action", *FOLDER.names)
    )


def late_rows_hourly_upsert(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Merge the stored topic into the archive's hourly totals and return the upserted rows."""
    warehouse = Warehouse.with_users(read_users(spark, snapshot), database)
    backfill_totals(warehouse, read_records(spark, snapshot), warehouse.users())
    return merge_messages(warehouse, read_messages(spark, snapshot))
