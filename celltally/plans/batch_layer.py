"""The batch layer: exact hourly totals and quota alerts from the archive, including late records.

A regular run stores results by source partition, so a record in the wrong partition produces a
separate row. A backfill instead reassigns that record to its event hour and logs the reassignment.
Later runs honor that log, so every record is counted once however runs and backfills interleave.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltally.functions.columns import all_not_null, null_safe_equal
from celltally.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    time_partition_columns,
    is_in_wrong_partition,
)
from celltally.maintenance.retention import expire_partitions
from celltally.operators.totals import (
    hourly_sums,
    hourly_network_totals,
    quota_alerts,
    totals_of_sums,
)
from celltally.operators.users import find_missing_or_duplicate_ids
from celltally.schemas import FOLDER, RECORD_SCHEMA
from celltally.sources.snapshot import read_records, read_users
from celltally.storage.archive import Archive
from celltally.storage.database import Database, Table
from celltally.storage.hour_folders import (
    HourPartition,
    collect_partitions,
    collect_event_hours,
    in_partitions,
    list_non_null_partitions,
)
from celltally.storage.versioned import VersionedTable
from celltally.storage.warehouse import Warehouse
from celltally.storage.workspace import cached

log = logging.getLogger(__name__)

DEFAULT_HOUR = datetime(2022, 10, 23, 10, tzinfo=UTC)

# A source partition, and the start of the event hour to which a backfill reassigned its records.
_MISFILED_HOUR_SCHEMA = StructType([*FOLDER, RECORD_SCHEMA["timestamp"]])

# Computes a table's rows from hourly sums, users and additional grouping columns.
_Calculation = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def run_batch_layer(
    warehouse: Warehouse, hours: Collection[HourPartition] | None = None
) -> None:
    """Write the totals, alerts and historical copy for the given hour partitions (default: all).

    Each write overwrites earlier output for the same partition, so an interrupted run is safe to
    retry. Expired records are read from the historical store, so a late record adds to its hour's
    totals. Hours with no records are skipped.
    """
    archive = warehouse.archive()
    tables = warehouse.tables
    records = archive.read_with_expired(hours).filter(all_not_null(*FOLDER.names))
    user_sums = hourly_sums(
        records.drop("antenna_id", "app"), FOLDER.names
    ).repartition("id")
    with cached(user_sums) as sums:
        partitions = collect_partitions(sums)
        # A partition with no sums may still contain records with a null timestamp.
        if remaining := set(
            list_non_null_partitions(records) if hours is None else hours
        ).difference(partitions):
            partitions += collect_partitions(records.filter(in_partitions(remaining)))
        if not partitions:
            log.warning("the archive has no records for the hours asked for")
            return
        with (
            cached(warehouse.users()) as users,
            cached(find_missing_or_duplicate_ids(sums, users)) as irregular_ids,
        ):
            totals = totals_of_sums(sums, users, FOLDER.names)
            totals = totals.union(
                hourly_network_totals(records, irregular_ids, FOLDER.names)
            )
            alerts = quota_alerts(sums, users, FOLDER.names)
            _overwrite_hours(
                warehouse,
                tables.hourly_totals,
                totals,
                totals_of_sums,
                users,
                partitions,
            )
            _overwrite_hours(
                warehouse, tables.alerts, alerts, quota_alerts, users, partitions
            )
    _update_history(archive, records, partitions)


def pending_hours(warehouse: Warehouse) -> list[HourPartition]:
    """List the partitions changed since their historical copy, the batch layer's final step."""
    archive = warehouse.archive()
    records = archive.read()
    return archive.uncopied(records, sorted(list_non_null_partitions(records)))


def copy_to_historical(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite only the historical store partitions that appear in `records`."""
    warehouse.historical().records.replace(records.filter(all_not_null(*FOLDER.names)))


def backfill_totals(warehouse: Warehouse, records: DataFrame, users: DataFrame) -> None:
    """Recompute totals by event time from all unexpired `records` plus the expired ones."""
    records = warehouse.archive().with_expired(records)
    _backfill(warehouse, warehouse.tables.hourly_totals, totals_of_sums, records, users)


def backfill_alerts(warehouse: Warehouse, records: DataFrame, users: DataFrame) -> None:
    """Recompute alerts by event time from all unexpired `records` plus the expired ones."""
    records = warehouse.archive().with_expired(records).drop("antenna_id", "app")
    _backfill(warehouse, warehouse.tables.alerts, quota_alerts, records, users)


def _overwrite_hours(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    compute_rows: _Calculation,
    users: DataFrame,
    hours: Collection[HourPartition],
) -> None:
    """Overwrite the rows for `hours` and for any hours their records were reassigned to.

    The rows are recomputed if a backfill reassigned records to any of these hours.
    """
    reassignment_table = _misfiled_hours_table(warehouse, table)
    if reassignment_table.latest_version() is not None:
        reassignments = reassignment_table.read()
        hours = {
            *hours,
            *collect_event_hours(reassignments.filter(in_partitions(hours))),
        }
        with_source = reassignments.select(
            F.struct(*FOLDER.names).alias("lender"), "timestamp"
        )
        incoming = with_source.withColumns(time_partition_columns()).filter(
            in_partitions(hours)
        )
        if source_partitions := collect_partitions(incoming.select("lender.*")):
            records = warehouse.archive().read_with_expired(
                {*hours, *source_partitions}
            )
            sums = _reassign_misfiled_sums(
                hourly_sums(records, FOLDER.names), reassignments
            )
            rows = compute_rows(sums, users, FOLDER.names)
    hours = _filter_unexpired_hours(warehouse, hours)
    warehouse.database.replace_hours(table, rows.filter(in_partitions(hours)), hours)


def _reassign_misfiled_sums(sums: DataFrame, reassignments: DataFrame) -> DataFrame:
    join_condition = null_safe_equal(sums, reassignments, _MISFILED_HOUR_SCHEMA.names)
    reassigned = sums.join(reassignments, join_condition, "left_semi").withColumns(
        time_partition_columns()
    )
    return sums.join(reassignments, join_condition, "left_anti").union(reassigned)


def _backfill(
    warehouse: Warehouse,
    table: Table,
    compute_rows: _Calculation,
    records: DataFrame,
    users: DataFrame,
) -> None:
    warehouse.database.create(table)
    reassignment_table = _misfiled_hours_table(warehouse, table)
    with (
        cached(hourly_sums(records, FOLDER.names)) as sums,
        cached(sums.select(*_MISFILED_HOUR_SCHEMA.names).distinct()) as event_hours,
    ):
        reassignment_table.write(
            event_hours.filter(is_in_wrong_partition())
            .union(reassignment_table.read())
            .distinct()
        )
        # Overwrite source partitions too: an earlier run may have written rows that are now reassigned.
        affected = event_hours.filter(all_not_null(*FOLDER.names)).union(
            event_hours.withColumns(time_partition_columns())
        )
        hours = _filter_unexpired_hours(warehouse, collect_partitions(affected))
        rows = compute_rows(sums, users, ()).withColumns(time_partition_columns())
        warehouse.database.replace_hours(
            table, rows.filter(in_partitions(hours)), hours
        )


def _misfiled_hours_table(warehouse: Warehouse, table: Table) -> VersionedTable:
    return VersionedTable(
        warehouse.spark,
        f"{warehouse.root}/backfilled/{table.name}",
        _MISFILED_HOUR_SCHEMA,
    )


def _filter_unexpired_hours(
    warehouse: Warehouse, hours: Iterable[HourPartition]
) -> list[HourPartition]:
    """Exclude hours before the historical store's retention cutoff, as their rows are final."""
    cutoff = max(warehouse.historical().cutoffs().values(), default=None)
    if cutoff is None:
        return list(hours)
    return [hour for hour in hours if hour.number * HOUR * MICROS_PER_SECOND >= cutoff]


def _update_history(
    archive: Archive, records: DataFrame, partitions: Collection[HourPartition]
) -> None:
    """Update the historical store, using the journal where it holds the only copy of any records."""
    cutoffs = archive.cutoffs()
    expired = [partition for partition in partitions if partition.day_name in cutoffs]
    archive.history.records.replace(
        records.filter(~in_partitions(expired)), rebalance=False
    )
    if expired:
        with_raw_records = list_non_null_partitions(archive.read(expired)).intersection(
            expired
        )
        expire_partitions(archive, with_raw_records, cutoffs, copied=())


def batch_layer_job(
    spark: SparkSession,
    snapshot: str,
    database: Database | None = None,
    hour: datetime = DEFAULT_HOUR,
) -> DataFrame:
    """Run the batch layer for one hour of the snapshot and return the union of totals and alerts.

    Alert rows use the email as `id`, the usage as `value` and the alerts table name as `type`.
    """
    warehouse = Warehouse.with_users(read_users(spark, snapshot), database)
    hours = [HourPartition.of(hour)]
    warehouse.archive().records.create(
        read_records(spark, snapshot).filter(in_partitions(hours))
    )
    run_batch_layer(warehouse, hours)
    tables = warehouse.tables
    read_table = warehouse.database.read
    alerts = read_table(tables.alerts).withColumnsRenamed(
        {"email": "id", "usage": "value"}
    )
    alerts = alerts.withColumn("type", F.lit(tables.alerts.name))
    return read_table(tables.hourly_totals).unionByName(
        alerts, allowMissingColumns=True
    )


def batch_backfill(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Backfill hourly totals from the full archive and return the resulting table."""
    warehouse = Warehouse.empty(spark, database)
    backfill_totals(
        warehouse, read_records(spark, snapshot), read_users(spark, snapshot)
    )
    return warehouse.database.read(warehouse.tables.hourly_totals)


def users_over_quota(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Backfill quota alerts from the full archive and return the resulting table."""
    warehouse = Warehouse.empty(spark, database)
    backfill_alerts(
        warehouse, read_records(spark, snapshot), read_users(spark, snapshot)
    )
    return warehouse.database.read(warehouse.tables.alerts)


def historical_store(
    spark: SparkSession, snapshot: str, hour: datetime = DEFAULT_HOUR
) -> DataFrame:
    """Return the historical store after copying all hours except `hour`, then `hour` twice."""
    warehouse = Warehouse.empty(spark)
    records = read_records(spark, snapshot)
    in_hour = in_partitions([HourPartition.of(hour)])
    for partition_filter in (~in_hour, in_hour, in_hour):
        copy_to_historical(warehouse, records.filter(partition_filter))
    return warehouse.historical().read()
