from celltally.operators.joins import BROADCAST_LIMIT_SETTING
from celltally.reports.outages import outage_impact
from celltally.session import session_settings
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import make_archive_df, at, record, collect_tuples
from tests.support.shuffles import count_shuffled


def test_records_are_not_shuffled_when_affected_users_exceed_broadcast_limit(spark):
    user_ids = [f"u{n}" for n in range(20)]
    antenna_b_times = [
        "08:10",
        "08:11",
        *(f"09:{minute:02}" for minute in range(60)),
        "10:49",
        "10:50",
    ]
    rows = [
        record(time, id=user_id, antenna_id="B")
        for user_id in user_ids
        for time in antenna_b_times * 3
    ]
    rows += [
        record(time, id=user_id) for user_id in user_ids for time in ("08:10", "10:50")
    ]
    settings = NO_BROADCASTS | {BROADCAST_LIMIT_SETTING: "3000"}
    with session_settings(spark, settings), count_shuffled() as metrics:
        actual = collect_tuples(outage_impact(make_archive_df(*rows)))
    assert actual == [("A", at("08:10"), at("10:50"), 20, 20, 20 * 62 * 3, "B")]
    assert metrics.rows < len(rows) / 2
