"""Test that the daily cycle limits record scans while still handling late and malformed data."""

import pytest

from celltally.maintenance.retention import compute_daily_usage
from celltally.plans import daily_cycle
from celltally.plans.batch_layer import pending_hours, run_batch_layer
from celltally.plans.daily_cycle import hourly_inventory, run_daily_cycle
from celltally.storage.hour_folders import HourPartition
from celltally.storage.warehouse import Warehouse
from tests.support.rows import (
    make_archive_df,
    at,
    collect_multiset,
    record,
    collect_tuples,
    user,
    users,
)
from tests.support.shuffles import count_shuffled

RECORDS = [record(f"{hour:02}:00", size) for hour in (8, 9) for size in range(500)]


@pytest.fixture
def warehouse() -> Warehouse:
    return Warehouse.with_users(
        users(user("u1"), user("twice"), user("twice"), user(None))
    )


def test_new_partitions_are_scanned_only_for_totals_and_historical_copy(warehouse):
    warehouse.archive().records.create(make_archive_df(*RECORDS))
    with count_shuffled() as metrics:
        run_batch_layer(warehouse, pending_hours(warehouse))
    assert collect_multiset(warehouse.historical().read()) == collect_multiset(
        row.filed() for row in RECORDS
    )
    assert metrics.input_rows // len(RECORDS) <= 3


def test_cycle_reconciles_and_rolls_up_expiring_records_once(warehouse, topic):
    warehouse.archive().records.create(make_archive_df(*RECORDS))
    run_batch_layer(warehouse)
    with count_shuffled() as metrics:
        run_daily_cycle(warehouse, topic.stream, at("10:00"))
    assert collect_tuples(
        compute_daily_usage(warehouse.archive()), "store", "records"
    ) == [("rollup", 1000)]
    assert collect_multiset(warehouse.historical().read()) == collect_multiset(
        row.filed() for row in RECORDS
    )
    assert metrics.input_rows // len(RECORDS) <= 4


def test_record_archived_just_before_expiry_is_copied_to_history(
    warehouse, topic, monkeypatch
):
    initial_record = record("08:00", 1)
    late_record = record("08:30", 2)

    def run_batch_then_append_late_record(*args):
        run_batch_layer(*args)
        warehouse.archive().records.append(make_archive_df(late_record))

    monkeypatch.setattr(
        daily_cycle, "run_batch_layer", run_batch_then_append_late_record
    )
    topic.deliver(initial_record)
    run_daily_cycle(warehouse, topic.stream, at("09:00"))
    assert warehouse.archive().read().isEmpty()
    assert collect_multiset(warehouse.historical().read()) == collect_multiset(
        [initial_record.filed(), late_record.filed()]
    )


def test_cycle_preserves_null_duplicate_and_mispartitioned_records(warehouse, topic):
    duplicate = record("08:00", 3, id="twice")
    null_record = record("08:10", None, id=None, app=None)
    null_hour_row = (*record("08:20", 4), 2022, 10, 23, None)
    expired_rows = [
        duplicate.filed(),
        duplicate.filed(),
        null_record.filed(),
        null_hour_row,
    ]
    retained_rows = [record(None).filed(under=at("08:00")), record("08:40", 5).filed()]
    warehouse.archive().records.create(make_archive_df(*expired_rows, *retained_rows))
    run_daily_cycle(warehouse, topic.stream, at("08:30"))

    retained_rows.append(record(None).filed(under=at("07:00")))
    warehouse.archive().records.append(make_archive_df(retained_rows[-1]))
    assert pending_hours(warehouse) == [HourPartition.of(at("07:00"))]
    run_daily_cycle(warehouse, topic.stream, at("08:30"))
    assert pending_hours(warehouse) == []
    assert collect_multiset(warehouse.archive().read()) == collect_multiset(
        retained_rows
    )
    assert collect_multiset(warehouse.historical().read()) == collect_multiset(
        expired_rows + retained_rows
    )
    rollup_df = warehouse.archive().rollup.read()
    assert collect_multiset(
        rollup_df, "app", "records", "total_bytes"
    ) == collect_multiset([("chat", 3, 10), (None, 1, 0)])
    assert collect_tuples(hourly_inventory(warehouse)) == [
        (at("08:00"), 5, 1, 4, 17, 17, 17, 0)
    ]


def test_cycle_writes_nothing_for_empty_input(warehouse, topic):
    run_daily_cycle(warehouse, topic.stream, at("09:00"))
    assert hourly_inventory(warehouse).isEmpty()
