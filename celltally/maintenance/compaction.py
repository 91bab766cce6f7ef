"""Compaction of the small files that micro-batches write to hourly partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from celltally.functions.columns import nested_lit, traffic_aggregates
from celltally.schemas import FOLDER
from celltally.session import session_settings
from celltally.storage.archive import Archive
from celltally.storage.hour_folders import DEFAULT_FILE_BYTES, HourPartition
from celltally.storage.workspace import materialize

# Rows are redistributed in contiguous runs of this length to roughly preserve time order.
_RUN_ROWS = 1024

# A task is assigned no more output files once it reaches this many rows or files.
_TASK_ROWS = 500_000
_TASK_FILES = 8

# Concurrent writers let a task stream rows to all its open files. Without them, Spark first sorts
# the uncompressed rows by partition, and it falls back to sorting once this limit is reached.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(_TASK_FILES + 1)}


def summarise_partitions(records: DataFrame) -> DataFrame:
    """Return the record count, traffic bytes, file count and total file size per partition."""
    partition_key = F.struct(*FOLDER.names).alias("folder")
    per_file = records.groupBy(
        partition_key, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        per_file.agg(*traffic_aggregates())
        .groupBy("folder")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "total_bytes", "file_size")
            ),
            F.count("*").alias("files"),
        )
    )


def compact(
    archive: Archive,
    partitions: Collection[HourPartition] | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with too many files for their size and return stats for all scanned."""
    archive.recover()
    stats_before = materialize(summarise_partitions(archive.read(partitions)))
    target_files = F.greatest(F.floor(F.col("file_size") / file_bytes + 0.5), F.lit(1))
    fragmented = stats_before.withColumn("wanted", target_files).filter(
        F.col("files") > F.col("wanted")
    )
    plan = {HourPartition(*row.folder): row for row in fragmented.collect()}
    for scan, partition_batch in archive.stretches(plan):
        repartitioned = _assign_tasks(
            scan, [plan[partition] for partition in partition_batch]
        )
        with session_settings(scan.sparkSession, _UNSORTED_WRITES):
            archive.rewrite(
                scan,
                partition_batch,
                repartitioned,
                sum(plan[partition].records for partition in partition_batch),
            )
    return (
        summarise_partitions(archive.read(partitions))
        .join(
            stats_before.select("folder", F.col("files").alias("files_before")),
            "folder",
        )
        .select("folder.*", "records", "total_bytes", "files_before", "files")
        .withColumnRenamed("files", "files_after")
    )


def _assign_tasks(records: DataFrame, plan: Sequence[Row]) -> DataFrame:
    """Distribute each hourly partition's rows across consecutive tasks, one per target file.

    Small partitions are bin-packed into shared tasks by row count, since compressed file size is a
    poor estimate of shuffle size. `plan` has one row per hourly partition in a single batch of
    days, which bounds the size of the broadcast.
    """
    spark = records.sparkSession
    rows_per_core = (
        sum(entry.records for entry in plan) / spark.sparkContext.defaultParallelism
    )
    task_capacity = min(rows_per_core, _TASK_ROWS)
    task_offset = 0.0
    assignments = []
    for entry in plan:
        assignments.append(
            {
                "folder": entry.folder.asDict(),
                "first": int(task_offset),
                "wanted": entry.wanted,
            }
        )
        task_fraction = max(entry.records / task_capacity, 1 / _TASK_FILES)
        task_offset += entry.wanted if entry.wanted > 1 else min(task_fraction, 1)
    n_tasks = assignments[-1]["first"] + assignments[-1]["wanted"]
    schema = f"array<struct<folder: {FOLDER.simpleString()}, first: int, wanted: int>>"
    task_lookup = spark.range(1, numPartitions=1).select(
        F.inline(nested_lit(assignments, schema))
    )
    run_hash = F.xxhash64(
        "_metadata.file_name", F.floor(F.col("_metadata.row_index") / _RUN_ROWS)
    )
    task_id = F.col("first") + F.pmod("run", "wanted")
    return (
        records.select(
            "*", F.struct(*FOLDER.names).alias("folder"), run_hash.alias("run")
        )
        .join(F.broadcast(task_lookup), "folder")
        .select(*records.columns, task_id.cast("int").alias("task"))
        .repartitionById(n_tasks, "task")
    )
