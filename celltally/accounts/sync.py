"""Merge the user change data capture (CDC) feed into the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.operators.users import is_delete, get_latest_changes
from celltally.plans.provision import create_provisioned_warehouse
from celltally.schemas import USER_CHANGE_SCHEMA
from celltally.sources.snapshot import read_changes, read_users
from celltally.storage.database import Database, Table
from celltally.storage.warehouse import Warehouse
from celltally.storage.workspace import materialize


def apply_user_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a batch of changes idempotently. Batches may arrive out of order or be replayed.

    A state table tracks each user's latest change, including deletes, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted user.
    """
    database = warehouse.database
    users_table = warehouse.tables.users
    last_change_table = Table(
        f"{users_table.name}_last_change", USER_CHANGE_SCHEMA, users_table.key
    )
    database.create(last_change_table)
    previous_changes = database.read(last_change_table).join(
        changes.select("id").distinct(), "id", "left_semi"
    )
    latest_changes = materialize(
        get_latest_changes(changes.unionByName(previous_changes))
    )
    database.upsert(last_change_table, latest_changes)
    database.upsert(
        users_table, latest_changes.filter(~is_delete()), keys=latest_changes
    )


def user_upsert(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Provision the user table, apply the change log in two batches and return the result."""
    warehouse = create_provisioned_warehouse(read_users(spark, snapshot), database)
    changes = read_changes(spark, snapshot)
    is_first_half = F.col("change_id") <= changes.agg(F.avg("change_id")).first()[0]
    for batch_filter in (is_first_half, ~is_first_half):
        apply_user_changes(warehouse, changes.filter(batch_filter))
    return warehouse.users()
