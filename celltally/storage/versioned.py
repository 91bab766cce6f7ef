"""Versioned Parquet table whose next version can be computed from the current one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celltally.storage.files import FileSystem
from celltally.storage.workspace import empty_dataframe

# One slot each for the version being written, the current version and in-flight readers.
_VERSION_SLOTS = 3
_MARKER = "_VERSION_"


class VersionedTable:
    """Rotates versions through a fixed set of directories, committing each with a marker file.

    A write never overwrites the version it reads, and an interrupted write is never visible.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def latest_version(self, before: int | None = None) -> int | None:
        markers = self._files.glob(f"{self.path}/copy-*/{_MARKER}*")
        versions = (int(marker.rpartition(_MARKER)[2]) for marker in markers)
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest version (below `before`, if given), or an empty DataFrame if none."""
        version = self.latest_version(before)
        if version is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version. Streams pass their batch ID to make replays idempotent."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        version_path = self._folder(version)
        df.select(*self.schema.names).write.mode("overwrite").parquet(version_path)
        self._files.write_text(f"{version_path}/{_MARKER}{version}")

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % _VERSION_SLOTS}"
