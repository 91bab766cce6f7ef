from celltally.reports.rollups import traffic_cube
from tests.support.rows import make_archive_df, collect_multiset, record
from tests.support.shuffles import count_shuffled


def test_user_ids_are_not_shuffled_per_grouping_level():
    rows = [
        record("10:00", id=user_id)
        for user_id in (None, *(f"u{n}" for n in range(1000)))
    ]
    with count_shuffled() as metrics:
        actual = collect_multiset(
            traffic_cube(make_archive_df(*rows)), "level", "records", "users"
        )
    assert actual == collect_multiset((level, 1001, 1000) for level in range(8))
    assert metrics.rows < 3 * len(rows)
