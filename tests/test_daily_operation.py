"""Tests for the recurring jobs that a deployment runs against persistent storage."""

import pytest

from celltally.maintenance.mending import replay_quarantine
from celltally.plans.batch_layer import pending_hours
from celltally.plans.daily_cycle import hourly_inventory, run_daily_cycle
from celltally.plans.provision import provision
from celltally.storage.files import FileSystem
from celltally.storage.hour_folders import HourPartitionedTable
from celltally.storage.quarantine import Quarantine
from celltally.storage.warehouse import Warehouse
from celltally.streaming.intake import quarantine_job
from tests.support.rows import at, collect_multiset, record, collect_tuples, user, users
from tests.support.streams import (
    SimulatedCrash,
    crash_once,
    remove_last_commit,
    payload,
)


@pytest.mark.parametrize(
    ("step", "calls"), [("replace", 0), ("replace", 2), ("swap", 1)]
)
def test_daily_cycle_recovers_after_crash(
    spark, topic, folder, monkeypatch, step, calls
):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1", quota=5)))
    topic.deliver(record("08:00", 3), record("10:00", 1))
    run_daily_cycle(warehouse, topic.stream, at("09:00"))

    topic.deliver(record("08:00", 3), record("2022-10-24T01:00", 2))
    crash_once(monkeypatch, HourPartitionedTable, step, after_calls=calls)
    with pytest.raises(SimulatedCrash):
        run_daily_cycle(warehouse, topic.stream, at("2022-10-24"))
    for _ in range(2):
        run_daily_cycle(warehouse, topic.stream, at("2022-10-24"))
    assert sorted(collect_tuples(hourly_inventory(warehouse))) == [
        (at("08:00"), 2, 0, 3, 6, 6, 6, 1),
        (at("10:00"), 1, 0, 3, 1, 1, 1, 0),
        (at("2022-10-24T01:00"), 1, 1, 3, 2, 2, 2, 0),
    ]
    assert pending_hours(warehouse) == []


@pytest.mark.parametrize("moves", range(3))
def test_repaired_messages_are_replayed_once_and_not_used_to_repair_others(
    spark, topic, folder, monkeypatch, moves
):
    # These malformed payloads are synthetic.
    quoted_bytes = payload(record("09:00", 77)).replace(b":77", b':"-12.9"')
    outside_lookback = record("10:06", antenna_id=None)
    valid = [record("10:00", antenna_id=antenna_id) for antenna_id in "AB"]
    topic.deliver(
        *valid,
        record("10:05", antenna_id=None),
        record(None),
        quoted_bytes,
        outside_lookback,
        b"{",
    )
    job = quarantine_job(topic.stream, folder)
    quarantine = Quarantine(spark, folder)
    job.catch_up()
    crash_once(monkeypatch, FileSystem, "move", after_calls=moves)
    with pytest.raises(SimulatedCrash):
        replay_quarantine(quarantine)
    remove_last_commit(f"{folder}/checkpoint")
    job.catch_up()
    for _ in range(2):
        replay_quarantine(quarantine)
    repaired = [
        record("10:05", antenna_id="B"),
        record("10:00:03"),
        record("09:00", -12),
    ]
    assert [row[2:] for row in sorted(collect_tuples(quarantine.valid.read()))] == [
        *valid,
        *repaired,
    ]
    assert collect_multiset(job.read(), "value") == collect_multiset(
        [(payload(outside_lookback),), (b"{",)]
    )
