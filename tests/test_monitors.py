"""Test the streaming monitors across micro-batches, with a restart and replay after each."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from celltally import schemas
from celltally.storage.parquet_database import ParquetDatabase
from celltally.streaming.antennas import overload_job, ping_pong_job, sliding_load_job
from celltally.streaming.apps import active_users_job, top_apps_job
from celltally.streaming.changes import usage_after_change_job
from celltally.streaming.intake import (
    dedup_job,
    enrichment_job,
    late_records_job,
    quarantine_job,
)
from celltally.streaming.job import StreamJob, run_concurrently
from celltally.streaming.silence import silence_job
from celltally.streaming.usage import monthly_usage_job, quota_alerts_job, sessions_job
from tests.support.rows import (
    make_archive_df,
    at,
    collect_multiset,
    change,
    record,
    collect_tuples,
    user,
    users,
)
from tests.support.streams import FileStreamSource, remove_last_commit, payload


@pytest.fixture
def deliver(topic, folder):
    """Return a helper that runs a job on a new batch, then drops the last commit and replays it."""

    def run_and_replay(job: StreamJob, *contents) -> DataFrame:
        topic.deliver(*contents)
        job.catch_up()
        remove_last_commit(f"{folder}/checkpoint")
        return job.catch_up()

    return run_and_replay


def test_each_message_is_either_valid_or_quarantined(
    spark, topic, folder, deliver, caplog
):
    caplog.set_level("INFO", "celltally")
    job = quarantine_job(topic.stream, folder)
    malformed = b"\xff made up"
    deliver(job, record("10:00"), malformed)
    rejected_df = deliver(job, None, record("10:01"))
    assert collect_multiset(rejected_df) == collect_multiset(
        [(0, 1, "not_an_object", malformed), (0, 2, "no_payload", None)]
    )
    assert collect_multiset(
        spark.read.parquet(f"{folder}/valid"), "msg_offset"
    ) == collect_multiset([(0,), (3,)])
    assert "{'no_payload': 1, 'valid': 1}" in caplog.text


def test_dedup_drops_duplicates_after_restart_and_keeps_old_records(
    topic, folder, deliver
):
    job = dedup_job(topic.stream, folder)
    first = record("10:00", app=None)
    other = record("10:00", 2)
    old = record("2022-01-01")
    deliver(job, first, first)
    assert collect_multiset(deliver(job, first, other, old)) == collect_multiset(
        [first, other, old]
    )


def test_late_records_watermark_survives_restart(topic, folder, deliver):
    users_df = users(user("u1"), user("u1"))
    job = late_records_job(topic.stream, lambda: users_df, folder)
    assert deliver(
        job, record("10:06"), record("09:00"), record("12:00", id="stranger")
    ).isEmpty()
    late_df = deliver(job, record("10:04:59"), record("10:05"))
    assert collect_tuples(late_df, "timestamp", "watermark") == [
        (at("10:04:59"), at("10:05"))
    ]


def test_quota_alert_is_emitted_once_in_breaching_batch(
    topic, folder, database, deliver
):
    users_df = users(user("u1", 10))
    job = quota_alerts_job(topic.stream, lambda: users_df, database, folder)
    assert deliver(job, record("10:10", 10), record("2022-11-30")).isEmpty()
    expected = [("u1", at("10:00"), 12, 10, at("10:00:03"))]
    assert (
        collect_tuples(deliver(job, *(record("10:05", size) for size in (-3, 5, -9))))
        == expected
    )
    assert collect_tuples(deliver(job, record("10:20", 100))) == expected


def test_monthly_usage_is_idempotent_on_replay(topic, folder, database, deliver):
    job = monthly_usage_job(topic.stream, database, folder)
    deliver(job, record("10:00", 1, antenna_id="B"), record("10:00", 4, id="u2"))
    usage_df = deliver(
        job, record("09:00", 2, antenna_id="C"), record("10:00", None, antenna_id=None)
    )
    assert sorted(collect_tuples(usage_df)) == [
        ("u1", date(2022, 10, 1), 3, 3, at("10:00"), "B"),
        ("u2", date(2022, 10, 1), 1, 4, at("10:00"), "A"),
    ]


def test_open_session_survives_restart(topic, folder, deliver):
    job = sessions_job(topic.stream, folder)
    assert deliver(job, record("10:00", 1)).isEmpty()
    closed_sessions_df = deliver(job, record("10:30", 2), record("11:01", id="u2"))
    assert collect_tuples(closed_sessions_df) == [
        ("u1", at("10:00"), at("10:30"), 2, 3)
    ]


def test_antenna_silence_is_reported_while_ongoing_then_closed(topic, folder, deliver):
    job = silence_job(topic.stream, folder)
    assert deliver(job, record("10:00"), record("11:01", antenna_id="B")).isEmpty()
    assert collect_tuples(deliver(job, record("11:02", antenna_id="B"))) == [
        ("A", at("10:00"), None)
    ]
    assert collect_tuples(deliver(job, record("11:30"))) == [
        ("A", at("10:00"), at("11:30"))
    ]


def test_ping_pong_handover_is_detected_across_batches(topic, folder, deliver):
    job = ping_pong_job(topic.stream, folder)
    assert deliver(job, record("10:00"), record("10:02")).isEmpty()
    expected = [("u1", at("10:00"), "A", "B", at("10:02"))]
    assert (
        collect_tuples(
            deliver(job, record("10:01", antenna_id="B"), record("10:03:01"))
        )
        == expected
    )
    assert collect_tuples(deliver(job, record("10:10"))) == expected


def test_record_is_counted_in_three_sliding_windows(topic, folder, deliver):
    job = sliding_load_job(topic.stream, folder)
    deliver(job, record("10:00", 900), record("10:06", antenna_id="B"))
    loads_df = deliver(job, record("11:00")).filter("antenna_id = 'A'")
    window_starts = ("09:50", "09:55", "10:00")
    assert collect_multiset(loads_df) == collect_multiset(
        ("A", at(start), 1, 900, 1.0) for start in window_starts
    )


def test_top_apps_are_ranked_after_window_closes(topic, folder, deliver):
    job = top_apps_job(topic.stream, folder, places=1)
    deliver(job, record("10:00", 1))
    ranking_df = deliver(job, record("10:04", 3, app="video"), record("10:06"))
    assert collect_tuples(ranking_df) == [(at("10:00"), 1, "video", 3, 0.75)]


def test_overload_requires_load_strictly_above_three_times_baseline(
    topic, folder, deliver
):
    history_df = make_archive_df(
        *(record("2022-10-01T10:30", 10, antenna_id=antenna) for antenna in "AB")
    )
    job = overload_job(topic.stream, history_df, folder)
    alerts_df = deliver(
        job, record("10:00", 31), record("10:00", 30, antenna_id="B"), record("11:01")
    )
    assert collect_tuples(alerts_df) == [("A", at("10:00"), 31, 10.0, 3.1)]


def test_changes_join_usage_regardless_of_arrival_order(
    tmp_path, topic, folder, deliver
):
    change_source = FileStreamSource(tmp_path / "changes", schemas.USER_CHANGE_SCHEMA)
    job = usage_after_change_job(topic.stream, change_source.stream, folder)
    assert deliver(
        job, record("09:59:59", 100), record("10:00", 1), record("10:40", 2)
    ).isEmpty()
    change_source.deliver_rows(change(1, "10:00", "u1"))
    deliver(job, record("10:40", 4))
    change_source.deliver_rows(change(1, "10:00", "u1"), change(2, "10:30", "u1"))
    totals_df = deliver(job, record("10:59:59", 8), record("11:00", 16))
    assert collect_multiset(
        totals_df, "change_id", "records", "total_bytes"
    ) == collect_multiset([(1, 4, 15), (2, 4, 30)])


def test_arbitrarily_late_changes_and_records_are_counted(
    tmp_path, topic, folder, deliver
):
    change_source = FileStreamSource(tmp_path / "changes", schemas.USER_CHANGE_SCHEMA)
    job = usage_after_change_job(topic.stream, change_source.stream, folder)
    change_source.deliver_rows(change(1, "2022-11-30", "u2"))
    deliver(job, record("10:05", 1), record("10:40", 2), record("2022-11-30"))
    change_source.deliver_rows(change(2, "09:50", "u1"))
    assert collect_tuples(
        deliver(job, record("2022-12-01")), "records", "total_bytes"
    ) == [(2, 3)]
    assert collect_tuples(
        deliver(job, record("10:10", 4)), "records", "total_bytes"
    ) == [(3, 7)]


def test_records_from_lagging_partition_are_stored_once(topic, folder):
    job = dedup_job(topic.stream, folder)
    events = [(0, "20:00"), (0, "20:01"), (1, "10:00"), (1, "10:00")]
    for offset, (partition, event_time) in enumerate(events):
        topic.deliver_rows(
            (partition, offset, at(event_time), payload(record(event_time)))
        )
        job.catch_up()
    assert collect_multiset(job.read()) == collect_multiset(
        map(record, ("20:00", "20:01", "10:00"))
    )


def test_late_records_do_not_trigger_false_silence(topic, folder, deliver):
    job = silence_job(topic.stream, folder)
    deliver(
        job,
        *(
            record(f"{hour:02}:{minute:02}")
            for hour in range(8, 12)
            for minute in (0, 30)
        ),
    )
    assert deliver(job, record("05:00"), record("08:15")).isEmpty()


def test_late_records_do_not_trigger_false_ping_pong(topic, folder, deliver):
    job = ping_pong_job(topic.stream, folder)
    deliver(job, record("10:00"), record("10:01"), record("10:02:30"))
    assert deliver(job, record("10:00:30", antenna_id="B"), record("11:00")).isEmpty()


def test_late_record_is_enriched_and_passes_validation(spark, topic, folder):
    users_df = users(user("u1"))
    job = enrichment_job(topic.stream, lambda: users_df, f"{folder}/a")
    for event_time in ("10:00", "2022-01-01"):
        topic.deliver(record(event_time))
        job.catch_up()
        quarantine_job(topic.stream, f"{folder}/b").catch_up()
    assert job.read().count() == spark.read.parquet(f"{folder}/b/valid").count() == 2


def overloads(messages: DataFrame, folder: str) -> StreamJob:
    return overload_job(messages, make_archive_df(record("10:00", 1)), folder)


@pytest.mark.parametrize(
    ("monitor", "start"),
    [
        (active_users_job, "timestamp"),
        (overloads, "timestamp"),
        (sessions_job, "session_start"),
        (sliding_load_job, "window_start"),
        (top_apps_job, "window_start"),
    ],
)
def test_pre_epoch_window_is_stored_then_closed(topic, folder, deliver, monitor, start):
    job = monitor(topic.stream, folder)
    pre_epoch_record = record("1969-07-20T10:00", 9)
    stored_df = deliver(job, pre_epoch_record, record("10:00"))
    assert (pre_epoch_record.timestamp,) in collect_tuples(stored_df, start)
    rows_before = collect_multiset(stored_df)
    assert collect_multiset(deliver(job, pre_epoch_record)) == rows_before


def test_late_record_does_not_rewrite_other_partitions(spark, topic, folder):
    database = ParquetDatabase(spark, f"{folder}/tables")
    users_df = users(user("u1", 10))
    monthly_job = monthly_usage_job(topic.stream, database, f"{folder}/monthly")
    alerts_job = quota_alerts_job(
        topic.stream, lambda: users_df, database, f"{folder}/alerts"
    )

    def ingest_and_list_files(*records) -> set[Path]:
        topic.deliver(*records)
        run_concurrently([monthly_job, alerts_job])
        return set(Path(folder).rglob("part-*"))

    other_rows = [
        record(day, id=f"u{n}")
        for day in ("2022-01-09", "2022-10-09")
        for n in range(9)
    ]
    files_before = ingest_and_list_files(record("2022-01-05", 8), *other_rows)
    files_after = ingest_and_list_files(record("2022-01-05", 4))
    assert [file.parent.name[:17] for file in files_before - files_after] == [
        "bucket=2022-01-01"
    ]
    assert len(files_after - files_before) == 3
    assert collect_tuples(alerts_job.read(), "usage") == [(12,)]
    assert monthly_job.read().groupBy().sum("total_bytes").first()[0] == 30
