"""Helpers for small inline test tables. All users, emails and traffic are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltally import schemas
from tests.support.session import shared_session

DAY = "2022-10-23"


def at(time: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to `DAY`."""
    return datetime.fromisoformat(time if "-" in time else f"{DAY}T{time}").replace(
        tzinfo=UTC
    )


class Record(NamedTuple):
    timestamp: datetime | None
    id: str | None = "u1"
    antenna_id: str | None = "A"
    bytes: int | None = 1
    app: str | None = "chat"

    def filed(self, under: datetime | None = None) -> tuple:
        """Return the record with partition columns from `under`, or else from its own timestamp."""
        time = under or self.timestamp
        return (
            *self,
            *((time.year, time.month, time.day, time.hour) if time else [None] * 4),
        )


def record(time: str | None, size: int | None = 1, **fields: str | None) -> Record:
    return Record(at(time) if time else None, bytes=size, **fields)


def user(
    user_id: str | None, quota: int | None = None, email: str | None = None
) -> tuple:
    return (user_id, f"Name of {user_id}", email or f"{user_id}@example.com", quota)


def change(
    change_id: int, time: str, user_id: str, quota: int | None = None, op="upsert"
) -> tuple:
    return (change_id, at(time), op, *user(user_id, quota))


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def write_table(path: Path, schema: StructType, rows: Iterable[tuple]) -> str:
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def make_df(schema: StructType | str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return shared_session().createDataFrame(arrow_table(schema, rows), schema)


def make_archive_df(*records: Record | tuple) -> DataFrame:
    """Build an archive DataFrame. A plain `Record` gets partition columns from its timestamp."""
    rows = (rec.filed() if isinstance(rec, Record) else rec for rec in records)
    return make_df(schemas.ARCHIVED_RECORD_SCHEMA, rows)


def users(*rows: tuple) -> DataFrame:
    return make_df(schemas.USER_SCHEMA, rows)


def changes(*rows: tuple) -> DataFrame:
    return make_df(schemas.USER_CHANGE_SCHEMA, rows)


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with UTC timestamps regardless of the session or system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_multiset(data: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        collect_tuples(data, *columns) if isinstance(data, DataFrame) else data
    )
