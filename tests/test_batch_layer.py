from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest

from celltally import schemas
from celltally.functions.time import time_partition_columns
from celltally.maintenance.retention import compute_daily_usage, expire
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import USER_TOTAL
from celltally.plans.batch_layer import (
    backfill_alerts,
    backfill_totals,
    run_batch_layer,
)
from celltally.plans.late_merge import merge_messages
from celltally.plans.provision import provision
from celltally.storage.batch_log import BatchLog
from celltally.storage.files import FileSystem
from celltally.storage.hour_folders import HourPartition, hours_between
from celltally.storage.warehouse import Warehouse
from tests.support.rows import (
    make_archive_df,
    at,
    collect_multiset,
    make_df,
    record,
    collect_tuples,
    user,
    users,
)
from tests.support.streams import SimulatedCrash, crash_once, message

EIGHT = HourPartition.of(at("08:00"))
TEN = HourPartition.of(at("10:00"))


def user_totals(warehouse: Warehouse) -> list[tuple]:
    totals = collect_tuples(warehouse.database.read(warehouse.tables.hourly_totals))
    return sorted(
        (start, value)
        for start, _, value, total_type in totals
        if total_type == USER_TOTAL
    )


def alerts(warehouse: Warehouse) -> list[tuple]:
    return collect_tuples(warehouse.database.read(warehouse.tables.alerts))


def test_hour_partition_accepts_any_utc_offset():
    assert HourPartition.of(datetime.fromisoformat("2022-10-23T16:15+05:30")) == TEN
    assert hours_between(at("2022-10-31T23:59"), at("2022-11-01T00:00")) == [
        (2022, 10, 31, 23),
        (2022, 11, 1, 0),
    ]


def test_reads_only_requested_partitions(spark, folder):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1")))
    warehouse.archive().records.create(
        make_archive_df(record("08:00"), record("10:00", 7))
    )
    for file in Path(folder, "data", EIGHT.path).glob("*.parquet"):
        file.write_bytes(b"corrupted for the test")
    run_batch_layer(warehouse, [TEN])
    assert user_totals(warehouse) == [(at("10:00"), 7)]


def test_rerun_after_crash_between_writes_stores_rows_exactly_once(
    warehouse, monkeypatch
):
    provision(warehouse, users(user("u1", quota=5)))
    records = [record("10:00", 6), record("10:30", id="stranger")]
    warehouse.archive().records.create(make_archive_df(*records))
    crash_once(monkeypatch, warehouse.database, "replace_hours", after_calls=1)
    with pytest.raises(SimulatedCrash):
        run_batch_layer(warehouse, [TEN])
    run_batch_layer(warehouse, [TEN])
    assert user_totals(warehouse) == [(at("10:00"), 6)]
    assert alerts(warehouse) == [("u1@example.com", 6, 5, at("10:00"))]
    assert collect_multiset(warehouse.historical().records.read()) == collect_multiset(
        rec.filed() for rec in records
    )


def test_rerun_counts_late_records_retracts_alerts_and_preserves_other_partitions(
    warehouse,
):
    provision(warehouse, users(user("u1", quota=5)))
    mispartitioned = record("08:30", 2).filed(under=at("10:00"))
    warehouse.archive().records.create(
        make_archive_df(record("08:00", 2), mispartitioned, record("10:00", 6))
    )
    run_batch_layer(warehouse)
    assert len(alerts(warehouse)) == 1

    warehouse.archive().records.append(make_archive_df(record("10:59", -1)))
    run_batch_layer(warehouse, [TEN])
    assert user_totals(warehouse) == [
        (at("08:00"), 2),
        (at("08:00"), 2),
        (at("10:00"), 5),
    ]
    assert alerts(warehouse) == []
    assert warehouse.historical().records.read().count() == 4


def test_backfill_is_idempotent(warehouse):
    records_df = make_archive_df(
        record("08:00", 2), record("08:30", 4).filed(under=at("10:00"))
    )
    for job in (backfill_totals, backfill_alerts) * 2:
        job(warehouse, records_df, users(user("u1", quota=5)))
    assert user_totals(warehouse) == [(at("08:00"), 6)]
    assert alerts(warehouse) == [("u1@example.com", 6, 5, at("08:00"))]


def test_late_messages_are_merged_exactly_once_after_crash_and_replay(
    warehouse, monkeypatch
):
    provision(warehouse, users(user("u1")))
    backfill_totals(
        warehouse,
        make_archive_df(record("08:00", 1), record("10:00", 2)),
        warehouse.users(),
    )
    first_batch = [message(0, record("10:30", 4))]
    crash_once(monkeypatch, BatchLog, "move_in")
    with pytest.raises(SimulatedCrash):
        merge_messages(warehouse, make_df(schemas.MESSAGE_SCHEMA, first_batch))

    overlapping_df = make_df(
        schemas.MESSAGE_SCHEMA, [*first_batch, message(1, record("11:00", 8))]
    )
    changed_df = merge_messages(warehouse, overlapping_df)
    assert set(collect_tuples(changed_df, "timestamp", "value", "action")) == {
        (at("11:00"), 8, "insert")
    }
    assert merge_messages(warehouse, overlapping_df).isEmpty()
    assert user_totals(warehouse) == [
        (at("08:00"), 1),
        (at("10:00"), 6),
        (at("11:00"), 8),
    ]


def backfill(warehouse: Warehouse) -> None:
    for job in (backfill_totals, backfill_alerts):
        job(warehouse, warehouse.archive().read(), warehouse.users())


def test_late_record_adds_to_totals_of_expired_partition(warehouse):
    provision(warehouse, users(user("u1", quota=300)))
    records = [record("08:00", 100), record("08:10", 200), record("08:20", 1)]
    warehouse.archive().records.create(make_archive_df(*records[:2]))
    run_batch_layer(warehouse)
    expire(warehouse.archive(), at("09:00"))
    warehouse.archive().records.append(make_archive_df(records[2]))
    for job in (backfill, run_batch_layer, run_batch_layer):
        job(warehouse)
        assert user_totals(warehouse) == [(at("08:00"), 301)]
        assert alerts(warehouse) == [("u1@example.com", 301, 300, at("08:00"))]
    assert collect_multiset(warehouse.historical().read()) == collect_multiset(
        rec.filed() for rec in records
    )


@pytest.mark.parametrize("moves", range(5))
def test_records_are_copied_to_history_before_expiry(spark, folder, monkeypatch, moves):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1")))
    records = [record("08:00", 1), record("08:00", 1), record("08:40", 4)]
    warehouse.archive().records.create(make_archive_df(records[0]))
    run_batch_layer(warehouse)
    warehouse.archive().records.append(make_archive_df(*records[1:]))
    crash_once(monkeypatch, FileSystem, "move", after_calls=moves)
    with pytest.raises(SimulatedCrash):
        expire(warehouse.archive(), at("08:30"))
    expire(warehouse.archive(), at("08:30"))
    for df in (warehouse.historical().read(), warehouse.archive().read_with_expired()):
        assert collect_multiset(df) == collect_multiset(rec.filed() for rec in records)
    usage_df = compute_daily_usage(warehouse.archive())
    assert collect_multiset(usage_df, "store", "total_bytes") == collect_multiset(
        [("rollup", 2), ("raw", 4)]
    )


def test_totals_are_final_after_archive_and_history_expire(spark, folder):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1")))
    warehouse.archive().records.create(make_archive_df(record("08:00", 300)))
    run_batch_layer(warehouse)
    for archive in (warehouse.archive(), warehouse.historical()):
        expire(archive, at("09:00"))
    warehouse.archive().records.append(make_archive_df(record("08:20", 1)))
    for job in (backfill, run_batch_layer):
        job(warehouse)
        assert user_totals(warehouse) == [(at("08:00"), 300)]


def test_bytes_are_counted_once_regardless_of_job_order(warehouse):
    provision(warehouse, users(user("u1", quota=5)))
    mispartitioned = record("08:30", 4).filed(under=at("10:00"))
    warehouse.archive().records.create(
        make_archive_df(record("08:00", 2), mispartitioned)
    )
    messages = []
    jobs = {
        "hour": lambda: run_batch_layer(warehouse, [TEN]),
        "backfill": lambda: backfill(warehouse),
        "merge": lambda: merge_messages(
            warehouse, make_df(schemas.MESSAGE_SCHEMA, messages)
        ),
    }
    job_order = "hour backfill merge hour backfill hour merge backfill hour".split()
    assert set(permutations(jobs)) <= set(zip(job_order, job_order[1:], job_order[2:]))
    run_batch_layer(warehouse, [EIGHT])
    for name in job_order:
        messages.append(message(len(messages), late_record := record("10:15", 100)))
        warehouse.archive().records.append(make_archive_df(late_record))
        jobs[name]()
        *earlier, latest = user_totals(warehouse)
        assert (sum(value for _, value in earlier), latest) == (
            6,
            (at("10:00"), 100 * len(messages)),
        )
    assert sorted(usage for _, usage, *_ in alerts(warehouse)) == [6, 900]


def test_backfill_handles_min_and_max_years(warehouse):
    timestamps = (
        "0000-06-01T00:00:00Z",
        "2022-10-23T10:00:00Z",
        "9999-12-31T23:30:00Z",
    )
    payloads = (
        f'{{"timestamp":"{ts}","id":"u1","bytes":1}}'.encode() for ts in timestamps
    )
    messages_df = make_df(
        schemas.MESSAGE_SCHEMA, (message(*args) for args in enumerate(payloads))
    )
    records_df = parse_messages(messages_df).withColumns(time_partition_columns())
    for _ in range(2):
        backfill_totals(warehouse, records_df, users(user("u1")))
    assert warehouse.database.read(warehouse.tables.hourly_totals).count() == 9
