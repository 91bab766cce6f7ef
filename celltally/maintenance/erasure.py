"""Erasure of records belonging to deleted user accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero
from celltally.operators.joins import join_lookup
from celltally.operators.users import is_delete, get_latest_changes
from celltally.schemas import FOLDER
from celltally.sources.snapshot import read_changes, read_records
from celltally.storage.archive import Archive, ArchiveCheckError, SandboxArchive
from celltally.storage.hour_folders import HourPartition
from celltally.storage.workspace import materialize


def get_deleted_user_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of users whose latest change is a delete."""
    return get_latest_changes(changes).filter(is_delete()).select("id")


def erase(archive: Archive, user_ids: DataFrame) -> DataFrame:
    """Delete all records for `user_ids`, verify none remain, and return per-partition counts."""
    archive.recover()
    ids_to_erase = materialize(
        user_ids.select("id").distinct().withColumn("erased", F.lit(True))
    )
    partition_key = F.struct(*FOLDER.names).alias("folder")
    removed_counts = materialize(
        join_lookup(archive.read(), ids_to_erase, how="left_semi")
        .groupBy(partition_key)
        .agg(
            F.count("*").alias("rows_removed"),
            F.count_distinct("id").alias("users_removed"),
        )
    )
    removed_by_partition = {
        HourPartition(*row.folder): row.rows_removed for row in removed_counts.collect()
    }
    for scan, partition_batch in archive.stretches(removed_by_partition):
        retained = join_lookup(scan, ids_to_erase, how="left_anti")
        archive.rewrite(
            scan,
            partition_batch,
            retained,
            scan.count()
            - sum(removed_by_partition[partition] for partition in partition_batch),
        )

    remaining_counts = materialize(
        join_lookup(archive.read(removed_by_partition), ids_to_erase, how="left")
        .groupBy(partition_key)
        .agg(F.count("*").alias("rows_left"), F.count("erased").alias("survivors"))
    )
    if not remaining_counts.filter(F.col("survivors") > 0).isEmpty():
        raise ArchiveCheckError("records of erased users are still in the archive")
    return removed_counts.join(remaining_counts, "folder", "left").select(
        "folder.*",
        "rows_removed",
        "users_removed",
        or_zero("rows_left").alias("rows_left"),
    )


def erase_deleted_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Erase deleted users from a sandbox copy of the archive and return per-partition counts."""
    archive = SandboxArchive(read_records(spark, snapshot))
    return erase(archive, get_deleted_user_ids(read_changes(spark, snapshot)))
