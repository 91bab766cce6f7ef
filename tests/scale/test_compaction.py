from celltally.maintenance import compaction
from celltally.storage.archive import Archive
from tests.support.rows import make_archive_df, collect_multiset, record
from tests.support.shuffles import count_shuffled


def test_compaction_task_count_scales_with_row_count(spark, folder, monkeypatch):
    monkeypatch.setattr(compaction, "_TASK_ROWS", 200, raising=False)
    rows = [record(f"{hour:02}:00", size) for hour in range(12) for size in range(50)]
    archive = Archive(spark, folder)
    for _ in range(2):
        archive.records.append(make_archive_df(*rows))
    with count_shuffled() as metrics:
        report = collect_multiset(
            compaction.compact(archive), "records", "files_before", "files_after"
        )
    assert report == collect_multiset([(100, 2, 1)] * 12)
    assert collect_multiset(archive.read()) == collect_multiset(
        row.filed() for row in rows * 2
    )
    assert metrics.most_in_one_task <= 200


def test_writes_rows_without_sorting_regardless_of_partition_count(spark, folder):
    small_partition_rows = [record(f"{hour:02}:00") for hour in range(23)]
    hot_partition_rows = [record("23:00", size) for size in range(500)]
    null_rows = [
        record(None),
        record("05:00", None, id=None, antenna_id=None, app=None),
    ]
    rows = small_partition_rows + hot_partition_rows + null_rows
    archive = Archive(spark, folder)
    for _ in range(2):
        archive.records.append(make_archive_df(*rows))
    with count_shuffled() as metrics:
        report = collect_multiset(
            compaction.compact(archive), "files_before", "files_after"
        )
    assert report == {(2, 1): 25}
    assert collect_multiset(archive.read()) == collect_multiset(
        row.filed() for row in rows * 2
    )
    # Only the inventory (one row per partition) is buffered before it is written.
    assert metrics.buffered_output_rows <= 25
