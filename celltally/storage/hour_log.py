"""Permanent streaming state, partitioned by hour so that a stream reads only the hours it needs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from celltally.functions.time import time_partition_columns
from celltally.storage.hour_folders import HourPartition, HourPartitionedTable


class HourLog:
    """Timestamped rows tagged with their micro-batch ID, so a replayed batch reads the same state."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._names = schema.names
        schema_with_batch = StructType([*schema, StructField("batch", LongType())])
        self._rows = HourPartitionedTable(spark, path, schema_with_batch)

    def add(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumns(
            {"batch": F.lit(batch_id).cast("long"), **time_partition_columns()}
        )
        self._rows.append_batch(batch_df, f"{self._rows.path}_staged", batch_id)

    def read(self, hours: Collection[HourPartition], before: int) -> DataFrame:
        """Read the rows in the given hours whose micro-batch ID is less than `before`."""
        return (
            self._rows.read(hours).filter(F.col("batch") < before).select(*self._names)
        )
