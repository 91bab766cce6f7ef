"""A Parquet table partitioned by batch ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from celltally.storage.files import FileSystem
from celltally.storage.workspace import empty_dataframe


class BatchLog:
    """Stores each batch in its own partition, so a retry overwrites it without adding duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def next_batch_id(self) -> int:
        batch_paths = self._files.glob(f"{self.path}/batch=*")
        return max(
            (int(path.rpartition("=")[2]) + 1 for path in batch_paths), default=0
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.path}/batch={batch_id}")

    def move_in(self, staging_dir: str, batch_id: int) -> None:
        """Publish a staged directory as the given batch, unless an earlier attempt already did."""
        if self._files.exists(staging_dir):
            self._files.move(staging_dir, f"{self.path}/batch={batch_id}")

    def read(self, condition: str = "true") -> DataFrame:
        """Read all batches, optionally filtered by a SQL condition on the `batch` column."""
        if not self._files.exists(self.path):
            return empty_dataframe(self.spark, self.schema)
        schema_with_batch = StructType([*self.schema, StructField("batch", LongType())])
        return (
            self.spark.read.schema(schema_with_batch)
            .parquet(self.path)
            .filter(condition)
            .drop("batch")
        )
