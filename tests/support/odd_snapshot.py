"""Generate a small snapshot of mostly edge cases. Users and corrupt payloads are synthetic.

Timestamps fall on a coarse grid or one microsecond off it, so ties and boundary values are common.
The data is skewed, with a third of the rows belonging to one user, and has many nulls, duplicates
and near-identical strings.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from celltally.sources.snapshot import TABLES
from tests.support.rows import Record, at, write_table

_KNOWN_IDS = [f"u{number}" for number in range(10)]
_IDS = ["gateway"] * 8 + _KNOWN_IDS + ["U1", " u1", "roamer", "7", "", None]
_APPS = (
    ["chat"] * 4 + ["video"] * 3 + ["Chat", "chat ", "", "é", "😀", "～", 'a"\tb', None]
)
_SIZES = [None, -40, 0, 1, 10, 10, 10, 20, 20, 50, 50, 100, 5_000_000_000]
_EMAILS = [None, "", "home@example.com", " HOME@example.com"]
_EMAILS += [f"{name}@example.com" for name in _KNOWN_IDS]
_QUOTAS = [None, 0, 20, 50, 100, 6_000_000_000]
_CORRUPT_PAYLOADS = [
    None,
    b"",
    b"plain text",
    b"[1]",
    b"null",
    b"{}",
    b'{"id":"u1"',
    b"\xff\xfe{}",
]
_MISTYPED_VALUES = {
    "timestamp": ["soon", True],
    "id": [7, False],
    "bytes": ["12", 1.5, 2**63],
}

_ARCHIVE_DAYS = ["2022-09-30", *(f"2022-10-{day}" for day in range(15, 26))]
_TOPIC_DAYS = ["2022-10-31", "2022-11-01", "2022-11-02"]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    records = _with_duplicates(
        rng, [_random_record(rng, _ARCHIVE_DAYS) for _ in range(1500)]
    )
    tables = {
        "telemetry_archive": [_random_archive_row(rng, record) for record in records],
        "device_messages": _random_messages(rng, rng.sample(records, 15)),
        "user_metadata": _with_duplicates(rng, _random_users(rng)),
        "user_changes": _with_duplicates(
            rng, [_random_change(rng, change_id) for change_id in range(90)]
        ),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", TABLES[name], rows)


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random, days: list[str]) -> datetime:
    return at(rng.choice(days)) + timedelta(
        hours=rng.choice([0, 10, 10, 23]),
        minutes=rng.randrange(0, 61, rng.choice([1, 5, 30])),
        microseconds=rng.choice([-1, 0, 0, 0, 0, 0, 1]),
    )


def _random_record(rng: Random, days: list[str]) -> Record:
    user_id = rng.choice(_IDS)
    antenna_ids = {"u8": "XY", "u9": "XY", "roamer": "YZ"}.get(user_id, "AAABBCd")
    return Record(
        _random_timestamp(rng, days) if rng.random() > 0.03 else None,
        user_id,
        rng.choice(antenna_ids) if rng.random() > 0.05 else None,
        rng.choice(_SIZES),
        rng.choice(_APPS if user_id in ("gateway", "u1", "u2") else _APPS[:9]),
    )


def _random_archive_row(rng: Random, record: Record) -> tuple:
    draw = rng.random()
    if draw < 0.01:
        return (*record.filed()[:-1], None)
    return record.filed(at("10:00") if draw < 0.05 else None)


def _random_payload(rng: Random, record: Record) -> bytes | None:
    if rng.random() < 0.04:
        return rng.choice(_CORRUPT_PAYLOADS)
    fields = record._asdict()
    if event_time := record.timestamp:
        offset_iso = event_time.astimezone(timezone(timedelta(hours=-3.5))).isoformat()
        naive_iso = event_time.replace(tzinfo=None).isoformat(" ")
        fields["timestamp"] = rng.choice(
            [offset_iso, naive_iso, int(event_time.timestamp())]
        )
    if rng.random() < 0.08:
        name = rng.choice(list(_MISTYPED_VALUES))
        fields[name] = rng.choice(_MISTYPED_VALUES[name])
    if rng.random() < 0.2:
        return json.dumps(
            {"radio": rng.choice([{"id": "x"}, [1], 2.5]), **fields}
        ).encode()
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()


def _random_messages(rng: Random, replayed: list[Record]) -> list[tuple]:
    records = _with_duplicates(
        rng, [_random_record(rng, _TOPIC_DAYS) for _ in range(900)]
    )
    min_arrival = at(_TOPIC_DAYS[0])
    max_arrival = at(f"{_TOPIC_DAYS[-1]}T23:59")
    offsets, messages = [65_400, 0], []
    for record in records + replayed:
        delay = timedelta(
            minutes=rng.choices([0, 1, 7, 1500, -2, -120], [80, 9, 5, 4, 1, 1])[0]
        )
        arrival = min(
            max((record.timestamp or min_arrival) + delay, min_arrival), max_arrival
        )
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choices([1, 2, 200_000], [200, 4, 1])[0]
        messages.append(
            (partition, offsets[partition], arrival, _random_payload(rng, record))
        )
    return messages


def _details(rng: Random) -> tuple:
    return rng.choice(["Ann", "Ånn", None]), rng.choice(_EMAILS), rng.choice(_QUOTAS)


def _random_users(rng: Random) -> list[tuple]:
    ids = ["gateway", "idle", "7", "", None, "u1", "u1", "u2", *_KNOWN_IDS]
    duplicates = [("u3", "Twin", "twin@example.com", 20)] * 2
    return [(user_id, *_details(rng)) for user_id in ids] + duplicates


def _random_change(rng: Random, change_id: int) -> tuple:
    metadata = (change_id, _random_timestamp(rng, _ARCHIVE_DAYS[-3:] + _TOPIC_DAYS))
    op = rng.choice(["upsert", "upsert", "DELETE", "delete"])
    default_details = ("Ann", "home@example.com", 50)
    details = (
        [None] * 3 if op == "delete" else rng.choice([default_details, _details(rng)])
    )
    return (*metadata, op, rng.choice(_IDS), *details)
