"""Parquet storage backend for trial runs and data volumes too large for a database server."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.time import time_partition_columns
from celltally.storage.bucketed import BucketedTable
from celltally.storage.database import Database, Table
from celltally.storage.files import FileSystem
from celltally.storage.hour_folders import HourPartition, HourPartitionedTable
from celltally.storage.versioned import VersionedTable


class ParquetDatabase(Database):
    """Partitions timed tables by hour, buckets tables with a period and fully rewrites the rest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, table: Table) -> None:
        FileSystem(self.spark, self.path).make_folder(f"{self.path}/{table.name}")

    def read(self, table: Table) -> DataFrame:
        if table.is_timed:
            return self._hours(table).read().select(*table.columns)
        return (self._buckets(table) if table.period else self._versions(table)).read()

    def read_hours(self, table: Table, hours: Collection[HourPartition]) -> DataFrame:
        return self._hours(table).read(hours)

    def append(self, table: Table, df: DataFrame) -> None:
        if table.is_timed:
            self._hours(table).append(df.withColumns(time_partition_columns()))
        elif table.period:
            self._buckets(table).upsert(df, df.limit(0))
        elif not df.isEmpty():
            self._versions(table).write(
                self.read(table).union(df.select(*table.columns))
            )

    def replace_hours(
        self, table: Table, df: DataFrame, hours: Collection[HourPartition]
    ) -> None:
        self._hours(table).replace(df, hours)

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        keys = df if keys is None else keys
        if table.period:
            self._buckets(table).upsert(df, keys)
        else:
            unchanged_df = self.read(table).join(keys, list(table.key), "left_anti")
            self._versions(table).write(
                unchanged_df.unionByName(df.select(*table.columns))
            )

    def version(self, table: Table) -> int | None:
        return self._versions(table).latest_version()

    def _hours(self, table: Table) -> HourPartitionedTable:
        return HourPartitionedTable(
            self.spark, f"{self.path}/{table.name}", table.schema
        )

    def _buckets(self, table: Table) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.path}/{table.name}", table)

    def _versions(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{table.name}", table.schema)
