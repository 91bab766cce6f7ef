"""A keyed Parquet table whose upserts rewrite only the affected buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from celltally.storage.database import Table
from celltally.storage.files import FileSystem
from celltally.storage.journal import Details, Journal
from celltally.storage.workspace import empty_dataframe

_BUCKETS_PER_PERIOD = 32


class BucketedTable:
    """A table with one partition per period and hash bucket of the key."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._spark = spark
        self._path = path
        self._table = table
        self._files = FileSystem(spark, path)
        self._journal = Journal(spark, f"{path}_journal", self._publish)

    def read(self) -> DataFrame:
        return self._scan(self._files.glob(f"{self._path}/bucket=*"))

    def upsert(self, df: DataFrame, keys: DataFrame) -> None:
        """Delete the rows matching `keys` and insert `df` in a single journal commit."""
        self._journal.recover()
        key_cols = list(self._table.key)
        bucket_id = F.pmod(F.xxhash64(*key_cols), _BUCKETS_PER_PERIOD)
        bucket = F.concat_ws("_", self._table.period, bucket_id).alias("bucket")
        affected_buckets = (
            df.select(bucket).union(keys.select(bucket)).distinct().collect()
        )
        if not affected_buckets:
            return
        paths = (f"{self._path}/bucket={row.bucket}" for row in affected_buckets)
        unchanged_df = self._scan(list(filter(self._files.exists, paths))).join(
            keys, key_cols, "left_anti"
        )
        merged_df = unchanged_df.unionByName(df.select(*self._table.columns)).select(
            "*", bucket
        )

        def stage_rows(staging_dir: str) -> Details:
            merged_df.hint("rebalance", "bucket").write.parquet(f"{staging_dir}/rows")
            return {}

        self._journal.commit(stage_rows)

    def _publish(self, staging_dir: str, _: Details) -> None:
        schema = StructType([*self._table.schema, StructField("bucket", StringType())])
        writer = (
            self._spark.read.schema(schema)
            .parquet(f"{staging_dir}/rows")
            .write.mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(self._path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._table.schema)
        return self._spark.read.schema(self._table.schema).parquet(*paths)
