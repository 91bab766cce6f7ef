"""Boundary and tie-breaking tests for each report, with hand-calculated expected results.

The default date for test rows is Sunday, 23 October 2022.
"""

from datetime import date

from pyspark.sql import DataFrame

from celltally import schemas
from celltally.accounts import audit, history, linking
from celltally.reports import (
    antennas,
    apps,
    delays,
    lateness,
    outages,
    quotas,
    release,
    rollups,
    whereabouts,
)
from celltally.reports.users import sessions, traffic_ranking
from tests.support.rows import (
    make_archive_df,
    at,
    collect_multiset,
    change,
    changes,
    make_df,
    record,
    user,
    users,
)
from tests.support.streams import payload

SUNDAY = date(2022, 10, 23)
OCTOBER = date(2022, 10, 1)


def october(day: int) -> date:
    return date(2022, 10, day)


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    assert collect_multiset(actual_df) == collect_multiset(expected)


def make_messages_df(*messages: tuple) -> DataFrame:
    """Build a DataFrame of partition 0 messages from (arrival time, record or payload) pairs."""
    values = (
        (at(time), body if isinstance(body, bytes) else payload(body))
        for time, body in messages
    )
    return make_df(
        schemas.MESSAGE_SCHEMA,
        ((0, offset, *fields) for offset, fields in enumerate(values)),
    )


def test_top_users_break_ties_by_id_and_compute_share_of_daily_total():
    bytes_by_user = {"b": 4, "a": 4, "B": 4, "c": 4, "refund": -9, None: 50}
    records_df = make_archive_df(
        *(record("10:00", size, id=user_id) for user_id, size in bytes_by_user.items())
    )
    assert_rows(
        antennas.heaviest_users(records_df, places=2),
        ("A", SUNDAY, 1, "B", 4, 0.25),
        ("A", SUNDAY, 2, "a", 4, 0.25),
    )


def test_busy_hour_is_earliest_peak_window_within_day():
    records_df = make_archive_df(
        record("10:00", 5), record("11:00", 5), record("2022-10-24T00:10", 1)
    )
    assert_rows(
        antennas.busiest_hours(records_df),
        ("A", SUNDAY, at("09:05"), 5, 10, 0.5),
        ("A", october(24), at("2022-10-24T00:00"), 1, 1, 1.0),
    )


def test_load_percentiles_include_empty_windows():
    # With 20 windows, the requested percentiles fall at ranks 19 and 20.
    records_df = make_archive_df(
        record("10:00", 7), record("10:05", 3), record("11:39", 9, antenna_id="B")
    )
    assert_rows(
        antennas.load_percentiles(records_df),
        ("A", 20, 2, 3, 7, 7),
        ("B", 20, 1, 0, 9, 9),
    )


def test_anomaly_requires_seven_samples_and_score_strictly_above_six():
    baseline = [9, 9, 10, 10, 11, 11]
    loads = {"A": [*baseline, 17], "B": [*baseline, 16], "C": [*baseline[1:], 99]}
    records = (
        record(f"2022-10-{day}T10:00", size, antenna_id=antenna)
        for antenna, sizes in loads.items()
        for day, size in enumerate(sizes, 17)
    )
    assert_rows(
        antennas.load_anomalies(make_archive_df(*records)),
        ("A", at("10:00"), 17, 10, 1, 7),
    )


def test_peak_concurrency_expires_user_at_exactly_five_minutes():
    events = [
        ("10:00", "a"),
        ("10:05", "b"),
        ("10:06", "b"),
        ("10:10:59", "c"),
        ("10:12", "a"),
    ]
    records_df = make_archive_df(
        *(record(time, id=user_id) for time, user_id in events)
    )
    assert_rows(antennas.peak_concurrency(records_df), ("A", 2, at("10:10:59"), 3))


def test_weekly_growth_is_null_after_week_without_traffic():
    records_df = make_archive_df(
        record("2022-10-09", 4), record("23:59:59", 2), record("2022-10-24", 3)
    )
    assert_rows(
        apps.weekly_growth(records_df),
        ("chat", october(3), 4, 1.0, None, None),
        ("chat", october(10), 0, None, 4, -1.0),
        ("chat", october(17), 2, 1.0, 0, None),
        ("chat", october(24), 3, 1.0, 2, 0.5),
    )


def test_weekly_active_users_include_previous_six_days():
    records = (record(f"2022-10-{day}", None, id=f"u{day}") for day in (16, 17, 23, 23))
    assert_rows(
        apps.active_users(make_archive_df(*records)),
        ("chat", october(16), 1, 1, 1.0),
        ("chat", october(17), 1, 2, 0.5),
        ("chat", SUNDAY, 1, 2, 0.5),
    )


def test_cohort_retention_counts_user_returning_after_inactive_week():
    records_df = make_archive_df(
        record("2022-10-10"), record("2022-10-16", id="u2"), record("2022-10-24")
    )
    cohort = ("chat", october(10))
    assert_rows(
        apps.cohort_retention(records_df),
        (*cohort, 0, 2, 2, 1.0),
        (*cohort, 2, 2, 1, 0.5),
    )


def test_frequent_app_sets_require_three_users():
    apps_by_user = {"u1": "abc", "u2": "abc", "u3": "aab", "u4": "c"}
    records = (
        record(None, id=user_id, app=app)
        for user_id, user_apps in apps_by_user.items()
        for app in user_apps
    )
    app_sets = apps.common_app_sets(make_archive_df(*records)).collect()
    assert list(map(tuple, app_sets)) == [(["a", "b"], 2, 3, 0.75)]


def test_message_is_late_or_early_only_beyond_one_minute():
    event_times = ["09:59", "09:58:59", "10:01", "10:01:01", None]
    messages_df = make_messages_df(*(("10:00", record(time)) for time in event_times))
    assert_rows(
        delays.partition_delays(messages_df), (0, at("10:00"), 5, 1, 1, 1, 61.0)
    )


def test_clock_skew_is_reported_only_for_known_users():
    messages_df = make_messages_df(
        ("10:00", record("10:02")),
        ("10:05", record("10:06")),
        ("10:00", record("10:01", id="u2")),
        ("10:00", record("12:00", id="stranger")),
    )
    clock_skew_df = delays.fast_clocks(
        messages_df, users(user("u1"), user("u1"), user("u2"))
    )
    assert_rows(clock_skew_df, ("u1", 2, 1, 120.0, at("10:00")))


def test_late_data_loss_uses_watermark_from_earlier_arrival_minutes():
    messages_df = make_messages_df(
        ("10:06:00", record("10:06", 1)),
        ("10:06:59", record("10:04", 2)),
        ("10:06:59", record("23:00", id="stranger")),
        ("10:07:00", record("10:04", 4)),
    )
    loss_df = lateness.loss_by_allowance(
        messages_df, users(user("u1"), user("u1")), minutes=(1, 2)
    )
    assert_rows(loss_df, (1, 3, 1, 4), (2, 3, 0, 0))


def test_speed_layer_omits_late_records_and_open_windows():
    messages_df = make_messages_df(
        ("12:00", record("10:00", 1)),
        ("12:00", record("10:06", 2)),
        ("2022-10-24", record("10:04:59", 4)),
        ("2022-10-24", record("11:00", 8)),
    )
    differences_df = lateness.layer_differences(
        messages_df, users(user("u1"), user("u1"))
    )
    assert_rows(
        differences_df, (at("10:00"), "A", 6, 14, 8), (at("11:00"), "A", 0, 16, 16)
    )


def test_rolling_hour_excludes_start_and_spans_midnight():
    events = [("10:00", 6), ("11:00", 6), ("15:00", 20), ("15:00", -10), ("23:30", 6)]
    records_df = make_archive_df(
        *(record(*event) for event in events), record("2022-10-24T00:29:59", 5)
    )
    breaches_df = quotas.rolling_breaches(
        records_df, users(user("u1", 10), user("u1", 99))
    )
    assert_rows(breaches_df, ("u1", october(24), 10, at("2022-10-24T00:29:59"), 11))


def test_day_exactly_at_quota_ends_breach_streak():
    events = [("19T10", 11), ("20T10", 12), ("20T11", 14), ("21T10", 10), ("22T10", 50)]
    records_df = make_archive_df(
        *(record(f"2022-10-{day_hour}:00", size) for day_hour, size in events)
    )
    streaks_df = quotas.breach_streaks(records_df, users(user("u1", 10)))
    assert_rows(streaks_df, ("u1", october(19), october(20), 2, 3, 7))


def test_statements_cover_every_user_for_every_month_with_records():
    records_df = make_archive_df(
        record("10:00", 10, app="b"),
        record("11:00", 10, app="a"),
        record("2022-10-24", 13, app=None),
        record("2022-11-01", None, id=None),
    )
    assert_rows(
        quotas.monthly_statements(records_df, users(user("u1", 10), user("u1"))),
        ("u1", OCTOBER, 10, 33, 2, 1, 3, "a"),
        ("u1", date(2022, 11, 1), 10, 0, 0, 0, 0, None),
    )


def test_suggested_tier_may_equal_usage():
    records = (record(f"{hour:02}:00", hour) for hour in range(1, 21))
    users_df = users(user("u1", 5), user("u2"), user(None, 19))
    tiers_df = quotas.fitting_tiers(
        make_archive_df(*records, record("10:00", 20, id="u2")), users_df
    )
    assert_rows(tiers_df, ("u1", 20, 19, 5, 19), ("u2", 1, 20, None, None))


def test_weekly_rollup_spans_months_and_picks_earliest_peak():
    first_hour = at("2022-10-31T23:00")
    second_hour = at("2022-11-01T00:00")
    hourly_df = make_df(
        schemas.TOTAL_SCHEMA,
        [(second_hour, None, 5, "app"), (first_hour, None, 5, "app")],
    )
    assert_rows(
        rollups.calendar_totals(hourly_df).filter("period != 'day'"),
        ("week", october(31), "app", None, 10, 5, first_hour),
        ("month", OCTOBER, "app", None, 5, 5, first_hour),
        ("month", date(2022, 11, 1), "app", None, 5, 5, second_hour),
    )


def test_grouping_level_distinguishes_null_app_from_subtotal():
    records_df = make_archive_df(
        record("10:00", 2), record("10:00", None, app=None, id=None), record(None)
    )
    assert_rows(
        rollups.traffic_cube(records_df).filter("level >= 6"),
        (6, None, None, "chat", 1, 2, 1),
        (6, None, None, None, 1, 0, 0),
        (7, None, None, None, 2, 2, 1),
    )


def test_traffic_ranking_breaks_ties_by_id():
    bytes_by_user = {"b": 1, "a": 1, "c": 2, "idle": 0}
    ranking_df = traffic_ranking(
        make_archive_df(
            *(record(None, n, id=user_id) for user_id, n in bytes_by_user.items())
        )
    )
    assert_rows(
        ranking_df, ("c", 2, 1, 34, 0.5), ("a", 1, 2, 67, 0.75), ("b", 1, 3, 100, 1.0)
    )


def test_gap_of_exactly_thirty_minutes_continues_session():
    next_session_record = record("11:00:00.000001", None, antenna_id=None)
    assert_rows(
        sessions(
            make_archive_df(
                record("10:00", 1), record("10:30", 2, app="video"), next_session_record
            )
        ),
        ("u1", at("10:00"), at("10:30"), 2, 3, 1, 2),
        (
            "u1",
            next_session_record.timestamp,
            next_session_record.timestamp,
            1,
            0,
            0,
            1,
        ),
    )


def test_unmatched_traffic_suggests_smallest_similar_id():
    records_df = make_archive_df(
        record("10:00", 3, id=" U1 "), record(None, None, id=None), record("10:00")
    )
    assert_rows(
        audit.unmatched_traffic(records_df, users(user("u1"), user("U1"), user(None))),
        (" U1 ", 1, 3, at("10:00"), at("10:00"), "U1"),
        (None, 1, 0, None, None, None),
    )


def test_shared_email_check_requires_distinct_ids_and_includes_empty_emails():
    user_rows = [
        *[user("u1", 5)] * 2,
        user("u1", 6),
        user(None, 5, "u1@example.com"),
        user("fine", 1),
    ]
    user_rows += [("u2", "B", "", 1), ("u3", "C", "", None)]
    assert_rows(
        audit.flawed_users(
            users(*user_rows), make_archive_df(record("10:00", 4), record(None, 100))
        ),
        ("u1", 3, 2, False, False, 8),
        ("u2", 1, 1, True, False, 0),
        ("u3", 1, 1, True, True, 0),
    )


def test_validity_periods_use_last_change_per_timestamp_and_skip_no_ops():
    changes_df = changes(
        change(1, "09:00", "u1", 99),
        change(2, "09:00", "u1", 5),
        change(4, "10:00", "u1", op="delete"),
        change(3, "11:00", "u1", 5),
    )
    periods_df = history.validity_periods(users(user("u1", 5)), changes_df)
    assert_rows(
        periods_df,
        (*user("u1", 5), None, at("10:00")),
        (*user("u1", 5), at("11:00"), None),
    )


def test_breach_requires_exceeding_quota_as_of_hour_start():
    records_df = make_archive_df(
        record("09:30", 5), record("10:30", 5), record("11:30", 5)
    )
    changes_df = changes(
        change(1, "09:00:01", "u1", 4), change(2, "11:00", "u1", op="delete")
    )
    breaches_df = history.breaches_as_of(records_df, users(user("u1", 5)), changes_df)
    assert_rows(breaches_df, ("u1", at("10:00"), "u1@example.com", 5, 4))


def test_accounts_are_linked_by_historical_emails_but_not_blank_emails():
    emails = {
        "a": "x@example.com",
        "b": " X@example.com",
        "c": "y@example.com",
        "d": " ",
        "e": " ",
    }
    users_df = users(*(user(user_id, email=email) for user_id, email in emails.items()))
    changes_df = changes((1, at("09:00"), "upsert", *user("b", email="Y@example.com")))
    groups_df = linking.account_groups(
        users_df, changes_df, make_archive_df(record(None, 3, id="c"))
    )
    assert_rows(
        groups_df,
        *((user_id, "a", 3, 3) for user_id in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    )


def test_records_are_released_at_finest_k_anonymous_level():
    events = [
        ("10:00", "a", "A", None),
        ("10:59", "b", "A", None),
        ("10:00", "a", "A", "x"),
    ]
    events += [
        ("10:00", "b", "A", "y"),
        ("11:00", "a", "A", "x"),
        ("12:00", "b", "A", "x"),
    ]
    events += [("10:00", "a", "B", "x"), ("10:00", "b", None, "x")]
    events += [("2022-10-24", "a", "A", "x")] * 2
    records = (
        record(time, id=user_id, antenna_id=antenna, app=app)
        for time, user_id, antenna, app in events
    )
    assert_rows(
        release.anonymised_usage(make_archive_df(*records), min_users=2),
        (0, at("10:00"), "A", None, 2, 2, 2),
        (1, at("10:00"), "A", None, 2, 2, 2),
        (2, at("00:00"), "A", None, 2, 2, 2),
        (3, at("00:00"), None, None, 2, 2, 2),
    )


def test_displacement_counts_only_users_from_last_day_seen_strictly_within_outage():
    events = [
        ("2022-10-22T10:00", "old", "A"),
        ("09:00", "a", "A"),
        ("10:00", "b", "A"),
    ]
    events += [
        ("10:00", "a", "Z"),
        ("10:30", "old", "Z"),
        ("10:30", "a", "C"),
        ("10:40", "a", "C"),
    ]
    events += [("11:00", "b", "B"), ("11:00:01", "b", "Z"), ("11:00:01", None, "A")]
    records_df = make_archive_df(
        *(
            record(time, id=user_id, antenna_id=antenna)
            for time, user_id, antenna in events
        )
    )
    assert_rows(
        outages.outage_impact(records_df).filter("antenna_id = 'A'"),
        ("A", at("2022-10-22T10:00"), at("09:00"), 1, 0, 0, None),
        ("A", at("10:00"), at("11:00:01"), 2, 2, 3, "B"),
    )


def test_commuters_count_distinct_hours_and_limit_work_to_weekdays():
    events = [
        ("06:59", "H2"),
        ("06:00", "H2"),
        ("19:00", "H1"),
        ("18:59", "H2"),
        ("10:00", "A"),
    ]
    events += [
        ("2022-10-21T16:59", "W"),
        ("2022-10-21T17:00", "A"),
        ("2022-10-21T08:59", "A"),
    ]
    records = [
        *(record(time, antenna_id=antenna) for time, antenna in events),
        record("23:00", id="u2"),
    ]
    assert_rows(whereabouts.commuters(make_archive_df(*records)), ("H1", "W", 1, 1.0))


def test_colocation_at_crowded_antenna_counts_for_pairs_also_colocated_elsewhere():
    hub_records = [record("10:00", id=f"u{n}", antenna_id="hub") for n in range(9)]
    events = [
        ("24T10:00", "u1"),
        ("24T10:04:59", "u2"),
        ("24T10:05", "u2"),
        ("24T09:59:59", "u3"),
    ]
    events += [("23T12:00", "u4"), ("23T12:00", "u5")]
    records_df = make_archive_df(
        *hub_records,
        *(record(f"2022-10-{time}", id=user_id) for time, user_id in events),
    )
    assert_rows(whereabouts.companions(records_df), ("u1", "u2", 2, 2, 2, 2 / 3))
