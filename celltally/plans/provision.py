"""Provisioning of a deployment's tables and users."""

from pyspark.sql import DataFrame, SparkSession

from celltally.operators.users import deduplicate_users
from celltally.sources.snapshot import read_users
from celltally.storage.database import Database
from celltally.storage.warehouse import Warehouse


def provision(warehouse: Warehouse, users: DataFrame) -> None:
    """Create any missing tables and insert any missing users, deduplicated by id.

    A duplicate user row would double-count that user's bytes in every total.
    """
    warehouse.create_tables()
    warehouse.database.insert_missing(warehouse.tables.users, deduplicate_users(users))


def create_provisioned_warehouse(
    users: DataFrame, database: Database | None = None
) -> Warehouse:
    """Create a warehouse in the shared directory and provision it with `users`."""
    warehouse = Warehouse.empty(users.sparkSession, database)
    provision(warehouse, users)
    return warehouse


def provision_tables(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Provision the snapshot's users twice to simulate a retry, and return the user table."""
    users = read_users(spark, snapshot)
    warehouse = create_provisioned_warehouse(users, database)
    provision(warehouse, users)
    return warehouse.users()
