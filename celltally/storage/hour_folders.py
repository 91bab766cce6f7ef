"""Parquet tables with Hive-style `year=/month=/day=/hour=` partitioning."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import islice
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltally.functions.columns import all_not_null
from celltally.functions.time import time_partition_columns, hour_start
from celltally.schemas import FOLDER
from celltally.session import session_settings
from celltally.storage.files import FileSystem, StagingFolder
from celltally.storage.workspace import empty_dataframe

log = logging.getLogger(__name__)

FILE_SIZE_SETTING = "spark.celltally.fileBytes"
DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_GLOB = "/".join(f"{name}=*" for name in FOLDER.names)
_FILE_THREADS = 8

# List up to this many hour partitions individually; beyond that, list their day directories.
_MAX_INDIVIDUAL_LISTINGS = 24

# Write tasks sort rows by partition. Parquet splits of this size keep that sort in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Rows count as clustered by hour if output files / (partitions + tasks) is at most this ratio.
_GROUPED_FILES = 4

# Length of the Gregorian calendar cycle, used to map any year into the range that `date` supports.
_CYCLE_YEARS, _CYCLE_DAYS = 400, 146_097
_EPOCH = date(1970, 1, 1)


class HourPartition(NamedTuple):
    """An hour partition. A faulty clock can produce any year, even outside the `datetime` range."""

    year: int | None
    month: int | None
    day: int | None
    hour: int | None

    @classmethod
    def of(cls, timestamp: datetime) -> Self:
        """Return the UTC partition of a timestamp in any time zone. Naive values are taken as UTC."""
        utc = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        return cls(utc.year, utc.month, utc.day, utc.hour)

    @classmethod
    def at(cls, path: str) -> Self:
        values = (
            part.partition("=")[2] for part in path.split("/")[-len(cls._fields) :]
        )
        return cls(
            *(None if value == _NULL_PARTITION_NAME else int(value) for value in values)
        )

    @property
    def number(self) -> int:
        """The number of hours since the Unix epoch."""
        cycles, years = divmod(self.year - _EPOCH.year, _CYCLE_YEARS)
        days = (date(_EPOCH.year + years, self.month, self.day) - _EPOCH).days
        return (cycles * _CYCLE_DAYS + days) * 24 + self.hour

    def later(self, hours: int) -> Self:
        days, hour = divmod(self.number + hours, 24)
        cycles, days = divmod(days, _CYCLE_DAYS)
        day = date.fromordinal(_EPOCH.toordinal() + days)
        return type(self)(day.year + cycles * _CYCLE_YEARS, day.month, day.day, hour)

    @property
    def day_name(self) -> str:
        """The day key, matching `partition_day` for the rows in this partition."""
        return "_".join("null" if part is None else str(part) for part in self[:3])

    @property
    def path(self) -> str:
        parts = self._asdict().items()
        return "/".join(
            f"{name}={_NULL_PARTITION_NAME if value is None else value}"
            for name, value in parts
        )


def collect_partitions(df: DataFrame) -> list[HourPartition]:
    return [
        HourPartition(*row) for row in df.select(*FOLDER.names).distinct().collect()
    ]


def collect_event_hours(df: DataFrame) -> list[HourPartition]:
    """Return the distinct event-time hours in `df`."""
    hours_df = (
        df.filter(all_not_null("timestamp"))
        .select(hour_start().alias("timestamp"))
        .distinct()
    )
    return [
        HourPartition(*row)
        for row in hours_df.select(*time_partition_columns().values()).collect()
    ]


def partition_day() -> Column:
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in FOLDER.names[:3]
    )
    return F.concat_ws("_", *parts)


def list_input_files(
    scan: DataFrame, partitions: Collection[HourPartition]
) -> set[str]:
    """Return a scan's input files in the given partitions, relative to the table root."""
    partition_set = set(partitions)
    files = map(_relative_path, scan.inputFiles())
    return {
        unquote(file)
        for file in files
        if HourPartition.at(file.rpartition("/")[0]) in partition_set
    }


def list_partitions(scan: DataFrame) -> set[HourPartition]:
    """Return the partitions of a scan's input files, ignoring its filters. No file is opened."""
    return {HourPartition.at(file.rpartition("/")[0]) for file in scan.inputFiles()}


def list_non_null_partitions(scan: DataFrame) -> set[HourPartition]:
    """Like `list_partitions`, but exclude partitions with a null value."""
    return {partition for partition in list_partitions(scan) if None not in partition}


def hours_between(start_time: datetime, end_time: datetime) -> list[HourPartition]:
    """Return the hour partitions from `start_time` to `end_time`, inclusive."""
    start = HourPartition.of(start_time)
    return [
        start.later(offset)
        for offset in range(HourPartition.of(end_time).number - start.number + 1)
    ]


def in_partitions(partitions: Collection[HourPartition]) -> Column:
    """Build a predicate on the partition columns only, so Spark can apply partition pruning.

    It is never null, so it is safe to negate.
    """
    if not partitions:
        return F.lit(False)
    values = [
        ["null" if part is None else f"{part:d}" for part in partition]
        for partition in partitions
    ]
    if len(values) == 1:
        # Simple comparisons also skip row groups when the partition columns are stored in the files.
        return F.expr(" AND ".join(map("{} <=> {}".format, FOLDER.names, values[0])))
    in_list = ", ".join(
        f"'{'/'.join(partition_values)}'" for partition_values in values
    )
    column_exprs = ", ".join(
        f"coalesce(string({name}), 'null')" for name in FOLDER.names
    )
    return F.expr(f"concat_ws('/', {column_exprs}) IN ({in_list})")


class HourPartitionedTable:
    """A plain partitioned table, without a metadata log, that any Parquet reader can open.

    Input DataFrames must have the four partition columns in addition to those of `schema`. Writes
    shuffle by these columns unless `rebalance` is off, which suits data just read from hour
    partitions: each task then writes one file per hour that it has rows for. Files removed from
    the table are backed up under `replaced_path`, which the table's owner must clean up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.replaced_path = f"{path}_replaced"
        self.schema = StructType(schema.fields + FOLDER.fields)
        self._files = FileSystem(spark, path)

    def read(self, partitions: Collection[HourPartition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without a full table listing."""
        if partitions is None:
            # Given the root path, Spark would trust any metadata log left there by a streaming sink.
            return self._scan(self._files.glob(f"{self.path}/year=*"))
        roots = {partition.path for partition in partitions}
        if len(roots) > _MAX_INDIVIDUAL_LISTINGS:
            roots = {path.rpartition("/")[0] for path in roots}
        df = self._scan([f"{self.path}/{root}" for root in sorted(roots)])
        return df.filter(in_partitions(partitions))

    def newest(self, limit: int, until: HourPartition) -> list[HourPartition]:
        """Return the latest `limit` partitions at or before `until`, without a full table listing."""

        def walk_descending(
            path: str, parts: tuple[int, ...]
        ) -> Iterator[HourPartition]:
            if len(parts) == len(FOLDER):
                yield HourPartition(*parts)
                return
            name = FOLDER.names[len(parts)]
            subdirs = self._files.glob(f"{path}/{name}=[0-9]*")
            for value in sorted(
                (int(subdir.rpartition("=")[2]) for subdir in subdirs), reverse=True
            ):
                if (*parts, value) <= until:
                    yield from walk_descending(
                        f"{path}/{name}={value}", (*parts, value)
                    )

        return list(islice(walk_descending(self.path, ()), limit))

    def size(self, partition: HourPartition) -> int:
        return self._files.size(f"{self.path}/{partition.path}")

    def create(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Create the table from `df`. Fails if it already exists."""
        self._write(df, self.path, rebalance=rebalance)

    def load(self, scan: DataFrame) -> None:
        """Create the table from a file scan, shuffling only if it isn't already clustered by hour."""
        with session_settings(scan.sparkSession, _SMALL_SPLITS):
            files_df = scan.select(
                F.struct(*FOLDER.names), F.spark_partition_id()
            ).distinct()
            count_exprs = F.count("*"), F.count_distinct("folder") + F.count_distinct(
                "task"
            )
            file_count, partition_and_task_count = (
                files_df.toDF("folder", "task").agg(*count_exprs).first()
            )
            self.create(
                scan, rebalance=file_count > _GROUPED_FILES * partition_and_task_count
            )

    def append(self, df: DataFrame) -> None:
        """Append rows through a staging directory, publishing files only once all are written.

        Spark's append mode would also commit files that a crashed job left under `_temporary`.
        """
        staging = StagingFolder(self.spark, f"{self.path}/_staging")
        try:
            self._write(df, f"{staging.path}/rows")
            self.move_in(f"{staging.path}/rows")
        finally:
            staging.discard()

    def append_batch(self, df: DataFrame, staging_dir: str, batch_id: int) -> None:
        """Append a micro-batch exactly once. A replay only publishes files still in `staging_dir`."""
        marker = f"{staging_dir}/_BATCH_{batch_id}"
        if not self._files.exists(marker):
            self._write(df, staging_dir, overwrite="static")
            self._files.write_text(marker)
        self.move_in(staging_dir)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[HourPartition] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions in `df`; back up and clear any `partitions` that get no rows."""
        old_files = list_input_files(self.read(partitions), partitions)
        self._write(df, self.path, overwrite="dynamic", rebalance=rebalance)
        if old_files:
            self.set_aside(
                old_files & list_input_files(self.read(partitions), partitions)
            )

    def set_aside(self, files: Collection[str]) -> None:
        """Move files, as returned by `list_input_files`, to `replaced_path`. Idempotent."""

        def move(file: str) -> None:
            if self._files.exists(f"{self.path}/{file}"):
                self._files.move(f"{self.path}/{file}", f"{self.replaced_path}/{file}")

        _run_in_parallel(move, files)
        if files:
            log.info(
                "%d replaced files are now under %s", len(files), self.replaced_path
            )

    def move_in(self, staging_dir: str) -> None:
        """Move the files of a staged hour-partitioned table into this table. Idempotent."""

        def move(file: str) -> None:
            self._files.move(file, f"{self.path}/{_relative_path(file)}")

        _run_in_parallel(
            move, self._files.glob(f"{staging_dir}/{_PARTITION_GLOB}/part-*")
        )

    def swap(self, files: Collection[str], staging_dir: str, change_id: str) -> None:
        """Replace `files` with those in `staging_dir`, backing them up under `change_id`.

        Whole partition directories are moved; only files added concurrently are moved
        individually, back into their partition. Idempotent.
        """
        old_files = set(files)

        def swap_partition(partition: str) -> None:
            live_dir = f"{self.path}/{partition}"
            backup_dir = f"{self.replaced_path}/{change_id}/{partition}"
            if not self._files.exists(backup_dir):
                self._files.move(live_dir, backup_dir)
            if self._files.exists(
                f"{staging_dir}/{partition}"
            ) and not self._files.exists(live_dir):
                self._files.move(f"{staging_dir}/{partition}", live_dir)
            # If a writer recreated the directory just before that move, ours is now nested inside it.
            nested_files = self._files.glob(f"{live_dir}/hour=*/part-*")
            for file in (*self._files.glob(f"{backup_dir}/part-*"), *nested_files):
                name = file.rpartition("/")[2]
                if f"{partition}/{name}" not in old_files:
                    self._files.move(file, f"{live_dir}/{name}")

        _run_in_parallel(
            swap_partition, {file.rpartition("/")[0] for file in old_files}
        )
        self.move_in(staging_dir)

    def _scan(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if self._files.exists(path)]
        if not existing_paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        overwrite: str | None = None,
        rebalance: bool = True,
    ) -> None:
        df = df.select(*self.schema.names)
        if rebalance:
            # Write one file per small partition, and split large ones across as many tasks as needed.
            df = df.hint("rebalance", *FOLDER.names)
        writer = df.write.partitionBy(*FOLDER.names)
        if overwrite:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite
            )
        with session_settings(df.sparkSession, write_settings(df.sparkSession)):
            writer.parquet(path)


def _relative_path(file: str) -> str:
    return "/".join(file.split("/")[-len(FOLDER) - 1 :])


def write_settings(spark: SparkSession) -> dict[str, str]:
    file_bytes = spark.conf.get(FILE_SIZE_SETTING, str(DEFAULT_FILE_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        # Creating a file has a fixed overhead, so don't coalesce small partitions into one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
        # Unlike the default INT96, this encoding has statistics that let time filters skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }


def _run_in_parallel(file_operation: Callable, items: Iterable) -> None:
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        list(pool.map(file_operation, items))
