"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from celltally import catalog, schemas
from celltally.accounts.sync import apply_user_changes
from celltally.cli.settings import (
    SettingsError,
    read_change_stream,
    get_selected_partitions,
    read_message_stream,
    open_warehouse,
    read_change_batch,
    read_message_batch,
)
from celltally.maintenance import compaction, erasure, mending, merge, repair, retention
from celltally.operators.parsing import parse_messages
from celltally.plans import provision as provisioning
from celltally.plans.batch_layer import (
    backfill_alerts,
    backfill_totals,
    pending_hours,
    run_batch_layer,
)
from celltally.plans.daily_cycle import run_daily_cycle
from celltally.plans.late_merge import merge_messages
from celltally.plans.serving import current_totals
from celltally.storage.archive import Archive
from celltally.storage.quarantine import Quarantine
from celltally.streaming.job import run_concurrently
from celltally.streaming.speed_layer import run_speed_layer

log = logging.getLogger(__name__)

# Parsers for `--set` values, keyed by the type of the job parameter's default.
_PARAMETER_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: [int(item) for item in text.split(",")],
}


def provision(spark: SparkSession, settings: Namespace) -> None:
    """Create missing tables and insert missing users."""
    users = spark.read.schema(schemas.USER_SCHEMA).parquet(settings.users)
    provisioning.provision(open_warehouse(spark, settings), users)


def speed_layer(spark: SparkSession, settings: Namespace) -> None:
    """Archive the topic and store 5-minute totals per antenna, user and app."""
    messages = read_message_stream(spark, settings)
    warehouse = open_warehouse(spark, settings)
    dropped_count = run_speed_layer(messages, warehouse, settings.interval)
    log.info("caught up; %d late records are in the archive only", dropped_count)


def batch_layer(spark: SparkSession, settings: Namespace) -> None:
    """Store the totals, quota alerts and historical copy of archived hours."""
    warehouse, hours = open_warehouse(spark, settings), get_selected_partitions(
        settings
    )
    if settings.pending:
        hours = [
            hour for hour in pending_hours(warehouse) if hours is None or hour in hours
        ]
    run_batch_layer(warehouse, hours)


def daily_cycle(spark: SparkSession, settings: Namespace) -> None:
    """Archive new messages, process the hours that changed, and expire raw records."""
    messages = read_message_stream(spark, settings)
    run_daily_cycle(open_warehouse(spark, settings), messages, settings.cutoff)


def backfill(spark: SparkSession, settings: Namespace) -> None:
    """Recompute all hourly totals and alerts by event time, regardless of storage partition."""
    warehouse = open_warehouse(spark, settings)
    for recompute in (backfill_totals, backfill_alerts):
        recompute(warehouse, warehouse.archive().read(), warehouse.users())


def merge_late(spark: SparkSession, settings: Namespace) -> None:
    """Merge late messages into the hourly totals, counting each exactly once."""
    messages = read_message_batch(spark, settings)
    _write_or_show(merge_messages(open_warehouse(spark, settings), messages), settings)


def sync_users(spark: SparkSession, settings: Namespace) -> None:
    """Merge a batch of user changes into the user table."""
    apply_user_changes(
        open_warehouse(spark, settings), read_change_batch(spark, settings)
    )


def serve(spark: SparkSession, settings: Namespace) -> None:
    """Combine hourly totals before the cutover with live totals from the cutover onwards."""
    _write_or_show(
        current_totals(open_warehouse(spark, settings), settings.cutover), settings
    )


def monitor(spark: SparkSession, settings: Namespace) -> None:
    """Run a streaming monitor on the topic."""
    warehouse = open_warehouse(spark, settings)
    input_providers = {
        "messages": lambda: read_message_stream(spark, settings),
        "changes": lambda: read_change_stream(spark, settings),
        "records": lambda: warehouse.archive().read(),
        "users": lambda: warehouse.users,
        "database": lambda: warehouse.database,
        "folder": lambda: f"{warehouse.root}/monitors/{settings.name}",
    }
    job = _call_job(catalog.MONITORS[settings.name], input_providers, settings)
    run_concurrently([job], settings.interval)
    _write_or_show(job.read(), settings)


def report(spark: SparkSession, settings: Namespace) -> None:
    """Run a report or model."""
    warehouse = open_warehouse(spark, settings)
    hours = get_selected_partitions(settings)
    database = warehouse.database
    totals_table = warehouse.tables.hourly_totals
    input_providers = {
        "messages": lambda: read_message_batch(spark, settings),
        "changes": lambda: read_change_batch(spark, settings),
        "records": lambda: _open_archive(spark, settings).read(hours),
        "users": warehouse.users,
        "hourly": lambda: (
            database.read_hours(totals_table, hours)
            if hours
            else database.read(totals_table)
        ),
        "folder": lambda: f"{warehouse.root}/reports/{settings.name}",
    }
    _write_or_show(
        _call_job(catalog.REPORTS[settings.name], input_providers, settings), settings
    )


def compact(spark: SparkSession, settings: Namespace) -> None:
    """Compact small files in hourly partitions."""
    _write_or_show(
        compaction.compact(
            _open_archive(spark, settings), get_selected_partitions(settings)
        ),
        settings,
    )


def refile(spark: SparkSession, settings: Namespace) -> None:
    """Move misplaced records to the UTC hour partition that matches their timestamp."""
    _write_or_show(repair.refile(_open_archive(spark, settings)), settings)


def refill(spark: SparkSession, settings: Namespace) -> None:
    """Replay a topic and insert the records missing from the archive."""
    records = parse_messages(read_message_batch(spark, settings))
    _write_or_show(
        merge.insert_new_records(_open_archive(spark, settings), records), settings
    )


def expire(spark: SparkSession, settings: Namespace) -> None:
    """Replace records older than the cutoff with daily totals per antenna and app."""
    retention.expire(_open_archive(spark, settings), settings.cutoff)


def erase(spark: SparkSession, settings: Namespace) -> None:
    """Purge deleted users' records from an archive."""
    deleted_ids = erasure.get_deleted_user_ids(read_change_batch(spark, settings))
    _write_or_show(erasure.erase(_open_archive(spark, settings), deleted_ids), settings)


def mend(spark: SparkSession, settings: Namespace) -> None:
    """Repair quarantined messages and restore those that pass validation to the valid records."""
    quarantine_dir = (
        f"{open_warehouse(spark, settings).root}/monitors/quarantine_bad_messages"
    )
    _write_or_show(
        mending.replay_quarantine(Quarantine(spark, quarantine_dir)), settings
    )


def query(spark: SparkSession, settings: Namespace) -> None:
    """Run any job on a snapshot of the four input tables without affecting a deployment."""
    _write_or_show(
        catalog.snapshot_queries()[settings.name](spark, settings.snapshot), settings
    )


def _open_archive(spark: SparkSession, settings: Namespace) -> Archive:
    warehouse = open_warehouse(spark, settings)
    return warehouse.historical() if settings.historical else warehouse.archive()


def _call_job(
    job: Callable, input_providers: Mapping[str, Callable[[], Any]], settings: Namespace
) -> Any:
    """Call a job, injecting its inputs by parameter name and applying `--set` overrides."""
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.default is not param.empty
    }
    overrides = {}
    for name, raw_value in settings.parameters:
        if name not in defaults:
            raise SettingsError(
                f"{settings.name} has no {name}; its parameters are {defaults}"
            )
        try:
            overrides[name] = _PARAMETER_PARSERS[type(defaults[name])](raw_value)
        except ValueError as error:
            raise SettingsError(f"{name}: {error}") from error
    return job(
        **{
            name: input_providers[name]() for name in parameters if name not in defaults
        },
        **overrides,
    )


def _write_or_show(df: DataFrame, settings: Namespace) -> None:
    if settings.output:
        df.write.parquet(settings.output)
    else:
        df.show(truncate=40)
