from celltally.operators.movement import handovers
from tests.support.rows import make_archive_df, collect_multiset, record
from tests.support.shuffles import count_shuffled


def test_records_of_non_skewed_users_are_shuffled_once():
    user_ids = [f"u{n}" for n in range(20)]
    rows = [
        record(f"10:00:{second:02}", id=user_id, antenna_id="AB"[second // 30])
        for user_id in user_ids
        for second in (*range(60), 29, 30)
    ]
    with count_shuffled() as metrics:
        actual = collect_multiset(handovers(make_archive_df(*rows)))
    assert actual == collect_multiset((user_id, "A", "B") for user_id in user_ids)
    assert metrics.rows < 1.2 * len(rows)
