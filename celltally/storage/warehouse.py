"""Access to a deployment's archives, checkpoints and serving tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from celltally.storage.archive import Archive
from celltally.storage.database import Database, Tables
from celltally.storage.parquet_database import ParquetDatabase
from celltally.storage.workspace import new_folder


@dataclass(frozen=True)
class Warehouse:
    """A storage root for records and checkpoints, and a database for the serving tables."""

    spark: SparkSession
    root: str
    database: Database
    tables: Tables

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        database: Database | None = None,
        tables: Tables | None = None,
    ) -> Self:
        """Open the warehouse at `root`. The database defaults to Parquet tables under `root`."""
        root = root.rstrip("/")
        database = database or ParquetDatabase(spark, f"{root}/tables")
        return cls(spark, root, database, tables or Tables())

    @classmethod
    def empty(cls, spark: SparkSession, database: Database | None = None) -> Self:
        """Create a warehouse at a new path in the shared directory."""
        return cls.at(spark, new_folder(spark, "warehouse"), database)

    @classmethod
    def with_users(cls, users_df: DataFrame, database: Database | None = None) -> Self:
        """Create a new warehouse and seed its user table with `users_df`, without deduplicating."""
        warehouse = cls.empty(users_df.sparkSession, database)
        warehouse.create_tables()
        warehouse.database.append(warehouse.tables.users, users_df)
        return warehouse

    def create_tables(self) -> None:
        for table in vars(self.tables).values():
            self.database.create(table)

    def archive(self) -> Archive:
        """Return the raw archive, written by the speed layer and read by the batch layer."""
        return Archive(self.spark, f"{self.root}/data", history=self.historical())

    def historical(self) -> Archive:
        """Return the long-term archive of all hours processed by the batch layer."""
        return Archive(self.spark, f"{self.root}/historical")

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoint/{stream_name}"

    def users(self) -> DataFrame:
        return self.database.read(self.tables.users)
