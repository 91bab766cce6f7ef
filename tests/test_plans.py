"""Test the physical plans Spark would generate for tables too large to broadcast."""

import re

import pytest

from celltally.catalog import snapshot_queries
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import hourly_totals
from celltally.session import session_settings
from celltally.sources.snapshot import read_messages, read_records, read_users
from celltally.storage.hour_folders import HourPartition, in_partitions
from tests.support.plans import NO_BROADCASTS, explain_plan

ORDERED_QUERIES = [
    "antenna_busy_hour",
    "antenna_p95_load",
    "antenna_peak_concurrency",
    "antenna_top_users",
    "app_active_users",
    "app_week_over_week",
    "over_quota_as_of",
    "quota_tier_fit",
    "usage_concentration",
    "user_monthly_statement",
    "user_sessions",
]


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_plan_has_no_cross_join_or_unpartitioned_window(spark, odd_snapshot, name):
    with session_settings(spark, NO_BROADCASTS):
        plan = explain_plan(snapshot_queries()[name](spark, odd_snapshot))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange", plan
    )
    assert not re.search(
        r"windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindowframe)", plan
    )


def test_hourly_totals_scan_once_and_pre_aggregate_before_shuffle(spark, odd_snapshot):
    records_df = read_records(spark, odd_snapshot)
    users_df = read_users(spark, odd_snapshot)
    with session_settings(spark, NO_BROADCASTS):
        plan = explain_plan(hourly_totals(records_df, users_df))
    assert plan.count("telemetry_archive") == 1
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Generate|\w+Join)", plan, re.MULTILINE
    )
    assert operators[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert plan.index("partial_sum(bytes") < plan.index("Join type")


@pytest.mark.parametrize(
    "name", ["antenna_p95_load", "user_monthly_statement", "user_sessions"]
)
def test_archive_is_not_rescanned_after_aggregation(spark, odd_snapshot, name):
    assert "telemetry_archive" not in explain_plan(
        snapshot_queries()[name](spark, odd_snapshot)
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, odd_snapshot):
    parsed_df = parse_messages(read_messages(spark, odd_snapshot))
    plan = explain_plan(
        parsed_df.filter("bytes > 0 AND app IS NOT NULL AND timestamp IS NOT NULL")
    )
    assert plan.count("parseJson") == 1


def test_hour_filter_is_pushed_down_to_unpartitioned_table(spark, odd_snapshot):
    filtered_df = read_records(spark, odd_snapshot).filter(
        in_partitions([HourPartition(2022, 10, 23, 10)])
    )
    assert "EqualNullSafe(hour,10)" in explain_plan(filtered_df)
