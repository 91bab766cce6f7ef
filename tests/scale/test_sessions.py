from celltally.reports.users import sessions
from tests.support.rows import make_archive_df, at, record, collect_tuples
from tests.support.shuffles import count_shuffled


def test_shuffles_one_row_per_time_bucket_regardless_of_antennas_and_apps():
    rows = [
        record(time, 2, antenna_id=f"A{antenna}", app=f"app{app}")
        for time in ("10:20", "10:40")
        for antenna in range(10)
        for app in range(20)
    ]
    rows.append(record("11:05", None, antenna_id=None, app=None))
    with count_shuffled() as metrics:
        actual = collect_tuples(sessions(make_archive_df(*rows)))
    assert actual == [("u1", at("10:20"), at("11:05"), 401, 800, 10, 20)]
    assert metrics.rows < 20
