import time
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from threading import Thread

import pytest
from pyspark.errors import StreamingQueryException

from celltally.functions.time import time_partition_columns
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import ANTENNA_TOTAL
from celltally.plans.provision import provision
from celltally.schemas import FOLDER, MESSAGE_SCHEMA
from celltally.session import session_settings
from celltally.storage.files import FileSystem
from celltally.storage.warehouse import Warehouse
from celltally.streaming.job import run_concurrently
from celltally.streaming.late_count import LateRecordCount
from celltally.streaming.speed_layer import archive_job, run_speed_layer, totals_job
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import (
    Record,
    at,
    collect_multiset,
    record,
    collect_tuples,
    user,
    users,
)
from tests.support.streams import FileStreamSource, crash_once, remove_last_commit


def antenna_totals(warehouse: Warehouse) -> list[tuple]:
    totals = collect_tuples(warehouse.database.read(warehouse.tables.live_totals))
    return sorted(total[:3] for total in totals if total[3] == ANTENNA_TOTAL)


def wait_for(condition, timeout_seconds: int = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


def test_windows_survive_restarts_emit_once_and_drop_late_records(topic, warehouse):
    def process_records(*records: Record) -> int:
        topic.deliver(*records)
        return run_speed_layer(topic.stream, warehouse)

    provision(warehouse, users(user("u1")))
    unknown_user_record = record("11:00", 100, id="u2")
    assert (
        process_records(
            record("10:00:01", 1),
            record("10:05", 4),
            record("10:05:59", 8),
            unknown_user_record,
        )
        == 0
    )
    assert antenna_totals(warehouse) == []

    assert process_records(record("10:04:59", 2), record("10:06", 32)) == 0
    assert antenna_totals(warehouse) == [(at("10:00"), "A", 3)]

    provision(warehouse, users(user("u2")))
    new_user_record = record("10:12", 256, id="u2", antenna_id="B")
    assert (
        process_records(
            record("10:03", 64), record("10:03", 64), new_user_record, record("10:20")
        )
        == 2
    )
    assert antenna_totals(warehouse) == [
        (at("10:00"), "A", 3),
        (at("10:05"), "A", 44),
        (at("10:10"), "B", 256),
    ]
    assert warehouse.archive().records.read().count() == 10


def test_micro_batch_replay_is_idempotent(topic, warehouse):
    provision(warehouse, users(user("u1")))
    topic.deliver(record("10:00", 5, app=None), record("10:30"))
    run_speed_layer(topic.stream, warehouse)
    for stream_name in ("archive", "totals"):
        remove_last_commit(warehouse.checkpoint(stream_name))
    run_speed_layer(topic.stream, warehouse)
    totals_df = warehouse.database.read(warehouse.tables.live_totals)
    assert collect_multiset(totals_df, "id", "value") == collect_multiset(
        [("A", 5), ("u1", 5), (None, 5)]
    )
    assert warehouse.archive().records.read().count() == 2


def test_archive_recovers_from_crash_between_file_moves(
    spark, topic, folder, monkeypatch
):
    records = [
        record("09:59:59"),
        record("10:00"),
        record("10:00"),
        record("2022-11-01T00:00"),
    ]
    topic.deliver(*records, b"made-up garbage")
    job = archive_job(topic.stream, Warehouse.at(spark, folder))
    crash_once(monkeypatch, FileSystem, "move", after_calls=1)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert collect_multiset(job.catch_up()) == collect_multiset(
        [*(row.filed() for row in records), (None,) * 9]
    )
    assert Path(folder, "data/year=2022/month=11/day=1/hour=0").is_dir()


def test_archive_job_appends_to_existing_file_sink_output(
    spark, topic, tmp_path, folder
):
    initial_source = FileStreamSource(tmp_path / "earlier")
    initial_source.deliver(record("09:00"))
    records_df = parse_messages(initial_source.stream).withColumns(
        time_partition_columns()
    )
    writer = records_df.writeStream.partitionBy(*FOLDER.names).trigger(
        availableNow=True
    )
    writer.start(
        f"{folder}/data", checkpointLocation=f"{folder}/checkpoint"
    ).awaitTermination()

    topic.deliver(record("10:00"))
    archive_df = archive_job(topic.stream, Warehouse.at(spark, folder)).catch_up()
    assert sorted(collect_tuples(archive_df, "hour")) == [(9,), (10,)]


def test_sink_failure_stops_all_queries(spark, topic, folder, monkeypatch):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1")))
    topic.deliver(record("10:00"))
    crash_once(monkeypatch, warehouse.database, "insert_missing")
    with pytest.raises(StreamingQueryException, match="insert_missing"):
        run_speed_layer(topic.stream, warehouse, interval=1)
    assert spark.streams.active == []


def test_micro_batch_completes_when_restart_condition_is_always_true(
    spark, topic, folder
):
    topic.deliver(record("10:00"))
    job = archive_job(topic.stream, Warehouse.at(spark, folder))
    assert not run_concurrently([job], interval=1, until=lambda: True)
    assert job.read().count() == 1


def test_running_speed_layer_picks_up_new_users(spark, topic, warehouse):
    event_times = (at("10:00") + timedelta(minutes=10 * step) for step in count())

    def send_and_check_total(user_id: str) -> bool:
        """Send a record with the user ID as its antenna ID and return whether a total exists."""
        topic.deliver(Record(next(event_times), user_id, antenna_id=user_id))
        return any(antenna == user_id for _, antenna, _ in antenna_totals(warehouse))

    def try_stop_speed_layer() -> bool:
        for query in spark.streams.active:
            query.stop()
        return not speed_layer_thread.is_alive()

    provision(warehouse, users(user("u1")))
    speed_layer_thread = Thread(
        target=run_speed_layer, args=(topic.stream, warehouse, 1), daemon=True
    )
    speed_layer_thread.start()
    try:
        wait_for(lambda: send_and_check_total("u1"))
        provision(warehouse, users(user("u2")))
        wait_for(lambda: send_and_check_total("u2"))
    finally:
        wait_for(try_stop_speed_layer)


def test_late_record_count_is_exact_across_micro_batches(spark, topic, folder):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(user("u1")))
    past_year_records = [
        Record(at("09:00") - timedelta(minutes=5 * n)) for n in range(105_000)
    ]
    # Windows are finalised at the end of a micro-batch, so the first 10:30 record is not late.
    batches = [record("1969-07-20T20:17", 5), record("11:00")], [record("10:30", 2)]
    for batch in (*batches, [record("10:30"), record("10:59"), *past_year_records]):
        topic.deliver(*batch)
        time.sleep(0.1)
    single_file_reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    late_counter = LateRecordCount(spark, warehouse.checkpoint("totals"))
    totals_job(
        single_file_reader.parquet(str(topic.path)), warehouse, late_counter
    ).catch_up()
    assert antenna_totals(warehouse) == [
        (at("1969-07-20T20:15"), "A", 5),
        (at("10:30"), "A", 2),
    ]
    assert late_counter.total == 105_001


def test_replay_replicates_only_hot_keys_of_large_user_table(spark, topic, folder):
    warehouse = Warehouse.at(spark, folder)
    provision(warehouse, users(*(user(f"u{n}") for n in range(100))))
    topic.deliver(*[record("10:00")] * 50, record("10:00", id="u2"), record("10:30"))
    with session_settings(spark, NO_BROADCASTS):
        late_counter = LateRecordCount(spark, warehouse.checkpoint("totals"))
        query = totals_job(topic.stream, warehouse, late_counter).start()
        query.awaitTermination()
    with redirect_stdout(StringIO()) as plan:
        query.explain(extended=True)
    hot_key_hash, cold_key_hash = spark.sql(
        "SELECT xxhash64('u1'), xxhash64('u2')"
    ).first()
    assert str(hot_key_hash) in plan.getvalue()
    assert str(cold_key_hash) not in plan.getvalue()
    assert antenna_totals(warehouse) == [(at("10:00"), "A", 51)]
