"""The raw archive of usage records, with crash-safe partition rewrites."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from celltally import schemas
from celltally.functions.columns import nested_lit
from celltally.session import session_settings
from celltally.storage.batch_log import BatchLog
from celltally.storage.files import FileSystem, StagingFolder
from celltally.storage.hour_folders import (
    HourPartition,
    HourPartitionedTable,
    list_input_files,
    partition_day,
    collect_partitions,
    in_partitions,
    list_partitions,
    write_settings,
)
from celltally.storage.journal import Details, Journal
from celltally.storage.workspace import new_folder

# Daily aggregates retained for expired records.
ROLLUP_SCHEMA = schemas.schema_of(
    usage_date=DateType(),
    antenna_id=StringType(),
    app=StringType(),
    records=LongType(),
    total_bytes=LongType(),
)

# A staged row's source partition day, which determines the commit that publishes it.
ORIGIN_COLUMN = "origin"
_CHUNK_DAYS = 32


@dataclass(frozen=True)
class Expiry:
    """New retention cutoffs per day, and the rollup of the records that a rewrite drops.

    `rollup` has the `ROLLUP_SCHEMA` columns plus `ORIGIN_COLUMN`.

    `copied` optionally lists the files already in the history, as returned by `list_input_files`.
    If given, partitions containing any other file are recopied and no records are compared.
    """

    cutoffs: Mapping[str, int]
    rollup: DataFrame
    copied: Collection[str] | None = None


class ArchiveCheckError(RuntimeError):
    """Raised when the archive or a staged rewrite does not contain the expected rows."""


class Archive:
    """Hour-partitioned records under `path`, with a journal and rollup in sibling directories.

    Only one maintenance job may run at a time, but the speed layer can append files concurrently.

    If the archive has a `history`, records expire only after being copied to it. A cutoff is stored
    per partition day: history rows before the cutoff have been removed from the archive, while
    archive rows before it are late arrivals that aren't in the history yet.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: "Archive | None" = None
    ):
        path = path.rstrip("/")
        self.records = HourPartitionedTable(spark, path, schemas.RECORD_SCHEMA)
        self.rollup = BatchLog(spark, f"{path}_rollup", ROLLUP_SCHEMA)
        self.history = history
        self._spark = spark
        self._files = FileSystem(spark, path)
        # Expiring records also modifies the history, so the two share a journal.
        journal_path = f"{history.records.path if history else path}_journal"
        self._journal = Journal(spark, journal_path, self._publish)

    def read(self, partitions: Collection[HourPartition] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Raise if a pending rewrite covers their days."""
        days = (
            None
            if partitions is None
            else {partition.day_name for partition in partitions}
        )
        for change in map(self._journal.details, self._journal.unfinished()):
            if self.records.path in change["tables"] and (
                days is None or change["day"] in days
            ):
                raise ArchiveCheckError(
                    "a rewrite is half published: wait, or run its job again"
                )
        return self.records.read(partitions)

    def read_with_expired(
        self, partitions: Collection[HourPartition] | None = None
    ) -> DataFrame:
        """Like `read`, but include expired records from the history without double counting."""
        return self.with_expired(self.read(partitions), partitions)

    def with_expired(
        self, scan: DataFrame, partitions: Collection[HourPartition] | None = None
    ) -> DataFrame:
        """Union a scan of some or all partitions with their expired records from the history."""
        cutoffs = self.cutoffs() if self.history else {}
        if not cutoffs:
            return scan
        if partitions is not None:
            partitions = [
                partition for partition in partitions if partition.day_name in cutoffs
            ]
        return scan.union(self.history.read(partitions).filter(before_cutoffs(cutoffs)))

    def cutoffs(self) -> dict[str, int]:
        """Return the cutoff, in epoch microseconds, of each partition day with expired records."""
        markers = self._files.glob(f"{self.records.path}_cutoffs/*=*")
        day_cutoffs = (marker.rpartition("/")[2].split("=") for marker in markers)
        return dict(sorted((day, int(micros)) for day, micros in day_cutoffs))

    def uncopied(
        self, scan: DataFrame, partitions: Collection[HourPartition]
    ) -> list[HourPartition]:
        """Return the scanned partitions whose copy in the history is missing or stale."""
        history_df = self.history.read(partitions)
        copied_partitions = list_partitions(history_df).intersection(partitions)
        missing = [
            partition for partition in partitions if partition not in copied_partitions
        ]
        if not copied_partitions:
            return missing
        if cutoffs := self.cutoffs():
            # Expired records exist only in the history, so exclude them from the comparison.
            history_df = history_df.filter(~before_cutoffs(cutoffs))
        fields = schemas.RECORD_SCHEMA.names
        checksum = F.hash(*fields, *map(F.isnull, fields)).cast("long") * F.col("sign")
        archive_df = scan.filter(in_partitions(copied_partitions))
        signed_df = archive_df.withColumn("sign", F.lit(1)).union(
            history_df.withColumn("sign", F.lit(-1))
        )
        differs = ((F.sum("sign") != 0) | (F.sum(checksum) != 0)).alias("differs")
        stale_df = (
            signed_df.groupBy(*schemas.FOLDER.names).agg(differs).filter("differs")
        )
        return missing + collect_partitions(stale_df)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Every maintenance job calls this first."""
        self._journal.recover()

    def stretches(
        self, partitions: Iterable[HourPartition]
    ) -> Iterator[tuple[DataFrame, list[HourPartition]]]:
        """Scan the partitions in multi-week chunks to limit how much is listed and staged at once."""
        days = list(_group_by_day(partitions).values())
        for start in range(0, len(days), _CHUNK_DAYS):
            chunk = list(chain.from_iterable(days[start : start + _CHUNK_DAYS]))
            yield self.read(chunk), chunk

    def rewrite(
        self,
        scan: DataFrame,
        partitions: Collection[HourPartition],
        df: DataFrame,
        expected_rows: int,
        expiry: Expiry | None = None,
    ) -> None:
        """Replace the input files of `scan` in `partitions` with the rows of `df`.

        The rows are staged once, next to the archive, and their count is validated. They are then
        published in one journal commit per day; files added after the scan are preserved. A row
        that moves to another day must give its source day in `ORIGIN_COLUMN`. There is no shuffle:
        each Spark partition of `df` writes one file per hour partition that it has rows for.
        """
        old_files = {self.records.path: list_input_files(scan, partitions)}
        if not old_files[self.records.path]:
            raise ArchiveCheckError(
                "the scan names no files to replace; it must not be cached"
            )
        staging = StagingFolder(self._spark, f"{self.records.path}_staged")
        try:
            staged_df = self._stage(df, staging.path)
            counts = staged_df.groupBy(*schemas.FOLDER.names).count().collect()
            if (row_count := sum(count for *_, count in counts)) != expected_rows:
                raise ArchiveCheckError(
                    f"{row_count} rows staged, expected {expected_rows}"
                )
            if expiry:
                expiry.rollup.write.partitionBy(ORIGIN_COLUMN).parquet(
                    f"{staging.path}/rollup"
                )
            if (
                expiry
                and self.history
                and (stale := self._to_copy(scan, partitions, expiry))
            ):
                old_files[self.history.records.path] = list_input_files(
                    self.history.read(stale), stale
                )
                history_df = self.with_expired(scan.filter(in_partitions(stale)), stale)
                self.history._stage(history_df, staging.path)
        except Exception:
            staging.discard()
            raise
        self._commit_days(staging.path, old_files, expiry)
        staging.discard()
        if (
            row_count := self.read(
                [HourPartition(*hour) for *hour, _ in counts]
            ).count()
        ) < expected_rows:
            raise ArchiveCheckError(
                f"{row_count} rows in the rewritten folders, not {expected_rows}"
            )

    def _to_copy(
        self, scan: DataFrame, partitions: Collection[HourPartition], expiry: Expiry
    ) -> Collection[HourPartition]:
        if expiry.copied is None:
            return self.uncopied(scan, partitions)
        new_files = list_input_files(scan, partitions).difference(expiry.copied)
        return {HourPartition.at(file.rpartition("/")[0]) for file in new_files}

    def _stage(self, df: DataFrame, staging_dir: str) -> DataFrame:
        path = _staged_path(staging_dir, self.records.path)
        if ORIGIN_COLUMN not in df.columns:
            df = df.withColumn(ORIGIN_COLUMN, partition_day())
        df = df.select(*self.records.schema.names, ORIGIN_COLUMN)
        with session_settings(self._spark, write_settings(self._spark)):
            df.write.partitionBy(ORIGIN_COLUMN, *schemas.FOLDER.names).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _commit_days(
        self,
        staging_dir: str,
        old_files: Mapping[str, Iterable[str]],
        expiry: Expiry | None,
    ) -> None:
        files_by_day = defaultdict(lambda: {table_path: [] for table_path in old_files})
        for table_path, files in old_files.items():
            for file in files:
                files_by_day[HourPartition.at(file.rpartition("/")[0]).day_name][
                    table_path
                ].append(file)
        first_batch_id = self.rollup.next_batch_id()
        for offset, day in enumerate(sorted(files_by_day)):
            change = {"staging": staging_dir, "day": day, "tables": files_by_day[day]}
            if expiry:
                change["rollup"] = [self.rollup.path, first_batch_id + offset]
                change["marker"] = (
                    f"{self.records.path}_cutoffs/{day}={expiry.cutoffs[day]}"
                )
            self._journal.commit(lambda _, change=change: change)

    def _publish(self, entry_path: str, change: Details) -> None:
        staging_dir = change["staging"]
        origin_dir = f"{ORIGIN_COLUMN}={change['day']}"
        for table, files in change["tables"].items():
            staged = f"{_staged_path(staging_dir, table)}/{origin_dir}"
            change_id = entry_path.rpartition("/")[2]
            HourPartitionedTable(self._spark, table, schemas.RECORD_SCHEMA).swap(
                files, staged, change_id
            )
        if "rollup" in change:
            path, batch_id = change["rollup"]
            BatchLog(self._spark, path, ROLLUP_SCHEMA).move_in(
                f"{staging_dir}/rollup/{origin_dir}", batch_id
            )
            self._files.write_text(change["marker"])


def before_cutoffs(cutoffs: Mapping[str, int]) -> Column:
    """Return a non-null predicate for records older than their partition day's cutoff."""
    cutoff = nested_lit(dict(cutoffs), "map<string, long>")[partition_day()]
    return (F.unix_micros("timestamp") < cutoff).eqNullSafe(True)


def _group_by_day(
    partitions: Iterable[HourPartition],
) -> dict[str, list[HourPartition]]:
    partitions_by_day = defaultdict(list)
    for partition in sorted(partitions, key=lambda partition: partition.path):
        partitions_by_day[partition.day_name].append(partition)
    return partitions_by_day


def _staged_path(staging_dir: str, table_path: str) -> str:
    return f"{staging_dir}/tables/{table_path.rpartition('/')[2]}"


class SandboxArchive(Archive):
    """A scratch archive of the given records in the shared workspace, for maintenance trial runs.

    All of its files are created by this run, so files replaced by a rewrite need no backup.
    """

    def __init__(self, records: DataFrame, *, rebalance: bool = True):
        spark = records.sparkSession
        self._folder = StagingFolder(spark, new_folder(spark, "archive"))
        super().__init__(spark, f"{self._folder.path}/data")
        self.records.create(records, rebalance=rebalance)

    def _publish(self, entry_path: str, change: Details) -> None:
        super()._publish(entry_path, change)
        self._folder.discard_child(self.records.replaced_path.rpartition("/")[2])
