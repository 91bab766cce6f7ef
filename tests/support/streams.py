"""Helpers for feeding test streams one batch at a time and simulating crashes."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql.types import StructType

from celltally import schemas
from tests.support.rows import Record, at, write_table
from tests.support.session import shared_session


def payload(record: Record) -> bytes:
    return json.dumps(
        record._asdict(), separators=(",", ":"), default=datetime.isoformat
    ).encode()


def message(offset: int, content: Record | bytes | None) -> tuple:
    """Build a message on partition 0. Arrival times are one second apart, in offset order."""
    value = payload(content) if isinstance(content, Record) else content
    return (0, offset, at("10:00") + timedelta(seconds=offset), value)


class FileStreamSource:
    """A directory of Parquet files that simulates the message topic or the user change feed."""

    def __init__(self, path: Path, schema: StructType = schemas.MESSAGE_SCHEMA):
        path.mkdir()
        self.path = path
        self.stream = shared_session().readStream.schema(schema).parquet(str(path))
        self._schema = schema
        self._files = count()
        self._offsets = count()

    def deliver_rows(self, *rows: tuple) -> None:
        staging_path = self.path / "_unfinished"
        write_table(staging_path, self._schema, rows)
        staging_path.rename(self.path / f"{next(self._files)}.parquet")

    def deliver(self, *contents: Record | bytes | None) -> None:
        self.deliver_rows(
            *(message(next(self._offsets), content) for content in contents)
        )


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash just after the last micro-batch was written."""
    commits = Path(checkpoint_dir, "commits").glob("[0-9]*")
    max(commits, key=lambda path: int(path.name)).unlink()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_once(
    monkeypatch, target: object, method_name: str, *, after_calls: int = 0
) -> None:
    """Patch a method to succeed `after_calls` times, then raise once without executing."""
    original = getattr(target, method_name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise SimulatedCrash(method_name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
