"""Serving table definitions and the storage backend interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltally import schemas
from celltally.functions.columns import null_safe_equal
from celltally.functions.time import time_partition_columns
from celltally.storage.hour_folders import HourPartition
from celltally.storage.workspace import cached


@dataclass(frozen=True)
class Table:
    """A table's name, schema and key.

    A `replaced_by_hour` table is written by `replace_hours`. For an unbounded table written by
    `upsert`, `period` names the key column by which it can be partitioned.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    replaced_by_hour: bool = False
    period: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_timed(self) -> bool:
        return "timestamp" in self.columns


TOTAL_KEY = ("timestamp", "type", "id")


@dataclass(frozen=True)
class Tables:
    """The four tables of a deployment. The default names are those that dashboards expect."""

    users: Table = Table("user_metadata", schemas.USER_SCHEMA, ("id",))
    live_totals: Table = Table("bytes", schemas.TOTAL_SCHEMA, TOTAL_KEY)
    hourly_totals: Table = Table(
        "bytes_hourly", schemas.TOTAL_SCHEMA, TOTAL_KEY, replaced_by_hour=True
    )
    alerts: Table = Table(
        "user_quota_limit", schemas.QUOTA_ALERT_SCHEMA, replaced_by_hour=True
    )

    @classmethod
    def named(cls, **names: str) -> Self:
        """Return the default tables with the given name overrides."""
        return cls(
            **{
                role: replace(getattr(cls, role), name=name)
                for role, name in names.items()
            }
        )


class Database(ABC):
    """A storage backend. All writes except `append` are idempotent; assumes one writer per table."""

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def read_hours(self, table: Table, hours: Collection[HourPartition]) -> DataFrame:
        """Read the given hour partitions of a timestamped table, including the partition columns."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append the rows without deduplication."""

    @abstractmethod
    def replace_hours(
        self, table: Table, df: DataFrame, hours: Collection[HourPartition]
    ) -> None:
        """Overwrite the given hour partitions with `df`, leaving other hours unchanged.

        A row's partition columns determine its hour, which may differ from that of its timestamp:
        records in the wrong partition produce totals for other hours, and a rerun must replace
        those without affecting the output of the other hours' own runs.
        """

    @abstractmethod
    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace rows matching `keys` (default: the keys of `df`) in a non-timestamped table."""

    def version(self, table: Table) -> int | None:
        """Return a version that changes when `read` must be called again to see new rows.

        None means that reads never need refreshing.
        """
        return None

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet.

        For a timestamped table, only the time range of `df` is read. For windows that have just
        closed, that range is empty unless the micro-batch is being replayed.
        """
        with cached(df):
            if table.is_timed:
                micros = F.unix_micros("timestamp")
                by_hour = df.withColumns(time_partition_columns()).groupBy(
                    F.struct(*HourPartition._fields)
                )
                time_ranges = by_hour.agg(F.min(micros), F.max(micros)).collect()
                if not time_ranges:
                    return
                hours, min_micros, max_micros = zip(*time_ranges)
                start, end = (
                    F.timestamp_micros(F.lit(bound))
                    for bound in (min(min_micros), max(max_micros))
                )
                existing_df = self.read_hours(
                    table, [HourPartition(*hour) for hour in hours]
                )
                existing_df = existing_df.filter(F.col("timestamp").between(start, end))
            else:
                existing_df = self.read(table)
            self.append(
                table,
                df.join(
                    existing_df,
                    null_safe_equal(df, existing_df, table.key),
                    "left_anti",
                ),
            )
