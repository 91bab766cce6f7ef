"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltally.session import is_single_process, session_settings
from celltally.storage.files import StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTING = "spark.celltally.scratchFolder"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide shared directory configured for the session.

    If none is configured, only single-process sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="celltally-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    parent = (
        spark.conf.get(_SCRATCH_SETTING, None) or f"{shared_folder(spark)}/celltally"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place the block's `new_folder` paths in a temporary directory that is deleted on exit."""
    scratch = StagingFolder(spark, f"{shared_folder(spark)}/celltally")
    try:
        with session_settings(spark, {_SCRATCH_SETTING: scratch.path}):
            yield
    finally:
        scratch.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory to compute it once and truncate its lineage."""
    return store(rows, new_folder(rows.sparkSession, "stage"))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)
