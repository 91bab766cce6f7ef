from celltally.reports.release import anonymised_usage
from tests.support.rows import make_archive_df, at, record, collect_tuples
from tests.support.shuffles import count_shuffled


def test_user_rows_are_not_reshuffled_per_generalisation_level():
    rows = [record("10:00", id=f"u{n}", app=f"app{n}") for n in range(1000)]
    with count_shuffled() as metrics:
        actual = collect_tuples(anonymised_usage(make_archive_df(*rows)))
    assert actual == [(1, at("10:00"), "A", None, 1000, 1000, 1000)]
    assert metrics.rows < 2.5 * len(rows)
