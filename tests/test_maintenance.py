from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from celltally.maintenance.compaction import compact
from celltally.maintenance.erasure import erase
from celltally.maintenance.merge import insert_new_records
from celltally.maintenance.retention import compute_daily_usage, expire
from celltally.storage.archive import Archive, ArchiveCheckError, SandboxArchive
from celltally.storage.files import FileSystem
from celltally.storage.hour_folders import HourPartition
from tests.support.rows import (
    make_archive_df,
    at,
    collect_multiset,
    make_df,
    record,
    collect_tuples,
)
from tests.support.streams import SimulatedCrash, crash_once

NINE = HourPartition.of(at("09:00"))
TEN = HourPartition.of(at("10:00"))


@pytest.fixture
def archive(spark, folder) -> Archive:
    return Archive(spark, folder)


def files(archive: Archive, partition: HourPartition) -> list[str]:
    return sorted(archive.records.read([partition]).inputFiles())


def test_compaction_preserves_rows_and_skips_compacted_partitions(archive):
    batch = [
        record("10:00", 5),
        record("10:00", 5),
        record("10:01", None),
        record(None, id=None),
    ]
    for rows in (batch, batch, [record("09:00")]):
        archive.records.append(make_archive_df(*rows))
    rows_before = collect_multiset(archive.records.read())
    compacted_files = files(archive, NINE)
    assert collect_multiset(compact(archive)) == collect_multiset(
        [(*NINE, 1, 1, 1, 1), (*TEN, 6, 20, 2, 1), (None, None, None, None, 2, 2, 2, 1)]
    )
    assert collect_multiset(archive.records.read()) == rows_before
    assert files(archive, NINE) == compacted_files


def test_compaction_splits_large_partition_into_files_near_target_size(archive):
    sequence_col = F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    df = make_archive_df(record("10:00")).withColumn(
        "bytes", sequence_col.alias("bytes")
    )
    df = df.withColumns(
        {"id": F.md5(F.hex("bytes")), "bytes": F.col("bytes").cast("long")}
    )
    archive.records.create(df.repartition(12), rebalance=False)
    target_bytes = (
        sum(file.stat().st_size for file in Path(archive.records.path).rglob("part-*"))
        // 3
    )
    report = compact(archive, file_bytes=target_bytes)
    assert collect_tuples(report, "records", "files_before", "files_after") == [
        (60_000, 12, 3)
    ]
    sizes = [file.stat().st_size for file in Path(archive.records.path).rglob("part-*")]
    assert sizes == pytest.approx([target_bytes] * 3, rel=0.5)


def test_merge_deduplicates_across_partitions(archive):
    existing = record("08:00", app=None)
    new = record("08:00", id=None)
    archive.records.create(make_archive_df(existing.filed(under=at("10:00"))))
    incoming_df = make_archive_df(existing, new, new, record(None))
    assert collect_tuples(insert_new_records(archive, incoming_df)) == [new.filed()]
    assert insert_new_records(archive, incoming_df).isEmpty()
    assert archive.records.read().count() == 2


@pytest.mark.parametrize("moves", range(4))
def test_expiry_recovers_from_crash_without_loss_or_duplicates(
    spark, archive, monkeypatch, moves
):
    rows = [
        record("2022-10-01", 1),
        record("10:00", 2),
        record("10:30", 4, app="video"),
    ]
    archive.records.create(make_archive_df(*rows))
    crash_once(monkeypatch, FileSystem, "move", after_calls=moves)
    with pytest.raises(SimulatedCrash):
        expire(archive, at("10:30"))
    reopened = Archive(spark, archive.records.path)
    with pytest.raises(ArchiveCheckError, match="half published"):
        reopened.read()
    expire(reopened, at("10:30"))
    assert sorted(
        collect_tuples(
            compute_daily_usage(reopened), "usage_date", "store", "total_bytes"
        )
    ) == [
        (date(2022, 10, 1), "rollup", 1),
        (date(2022, 10, 23), "raw", 4),
        (date(2022, 10, 23), "rollup", 2),
    ]


def test_rewrite_rejects_row_count_mismatch(archive):
    archive.records.create(make_archive_df(record("10:00"), record("10:01")))
    files_before = files(archive, TEN)
    with pytest.raises(ArchiveCheckError, match="1 rows staged"):
        archive.rewrite(
            archive.read(), [TEN], make_archive_df(record("10:00")), expected_rows=2
        )
    assert files(archive, TEN) == files_before


def test_rewrite_preserves_concurrently_appended_record(archive):
    archive.records.create(make_archive_df(record("10:00", 1)))
    snapshot_df = archive.read()
    archive.records.append(make_archive_df(record("10:00", 2)))
    archive.rewrite(snapshot_df, [TEN], snapshot_df, expected_rows=1)
    assert sorted(collect_tuples(archive.read(), "bytes")) == [(1,), (2,)]


def test_erasure_retains_replaced_files_for_owner_cleanup(archive):
    archive.records.create(
        make_archive_df(record("09:00"), record("10:00"), record("10:00", id=None))
    )
    report = erase(archive, make_df("id string", [("u1",)]))
    assert sorted(collect_tuples(report)) == [(*NINE, 1, 1, 0), (*TEN, 1, 1, 1)]
    assert collect_tuples(archive.records.read(), "id") == [(None,)]
    assert len(list(Path(archive.records.replaced_path).rglob("part-*"))) == 2


def test_sandbox_archive_deletes_replaced_files():
    sandbox = SandboxArchive(make_archive_df(record("09:00")))
    erase(sandbox, make_df("id string", [("u1",)]))
    assert list(Path(sandbox.records.path).parent.rglob("part-*")) == []


def test_partially_published_day_does_not_block_other_days(archive, monkeypatch):
    daily_records = [record(f"2022-10-{day}") for day in (21, 22, 23)]
    for _ in range(2):
        archive.records.append(make_archive_df(*daily_records))
    published, interrupted, pending = (
        HourPartition.of(row.timestamp) for row in daily_records
    )
    crash_once(monkeypatch, FileSystem, "move", after_calls=3)
    with pytest.raises(SimulatedCrash):
        compact(archive)
    with pytest.raises(ArchiveCheckError, match="half published"):
        archive.read([interrupted])
    assert archive.read([published, pending]).count() == 4
    assert [len(files(archive, partition)) for partition in (published, pending)] == [
        1,
        2,
    ]
    assert collect_multiset(compact(archive), "records", "files_after") == {(2, 1): 3}
