"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from celltally.reports.sketches import (
    approx_bytes_quantiles,
    approx_distinct_users,
    distinct_users,
    size_quantiles,
)
from celltally.sources.snapshot import read_records
from celltally.streaming.apps import stream_approx_active_users
from tests.support.rows import make_archive_df, at, record, collect_tuples
from tests.support.sql import sql_rows


@pytest.fixture(params=["odd", "sample"])
def snapshot(request, odd_snapshot, data_dir) -> str:
    return odd_snapshot if request.param == "odd" else str(data_dir / "sf0.01")


def assert_close_counts(estimates: list[tuple], exact_counts: list[tuple]) -> None:
    """Assert that rows match, with a last-column tolerance of 5% or 2, whichever is larger."""
    assert len(estimates) == len(exact_counts) > 0
    expected = {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact_counts
    }
    assert {row[:-1]: row[-1] for row in estimates} == expected
    assert min(row[-1] for row in estimates) >= 1


def exact_user_counts(snapshot: str) -> list[tuple]:
    exact_counts_sql = """
        SELECT period, date_trunc(period, timestamp)::DATE, scope, count(DISTINCT id)
        FROM telemetry_archive,
            unnest(['day', 'week']) p(period), unnest([antenna_id, NULL]) s(scope)
        WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
        GROUP BY ALL
    """
    return sql_rows(snapshot, exact_counts_sql)


def test_approx_distinct_users_are_within_tolerance(spark, snapshot):
    assert_close_counts(
        collect_tuples(approx_distinct_users(spark, snapshot)),
        exact_user_counts(snapshot),
    )


def test_incremental_load_handles_mispartitioned_rows_and_reloads(
    spark, data_dir, folder
):
    snapshot = str(data_dir / "sf0.01")
    records_df = read_records(spark, snapshot)
    for (day,) in [
        *collect_tuples(records_df.select("day").distinct().orderBy("day")),
        (19,),
    ]:
        estimates_df = distinct_users(
            records_df.filter(F.col("day").eqNullSafe(day)), folder
        )
    assert_close_counts(collect_tuples(estimates_df), exact_user_counts(snapshot))


def test_weekly_estimate_merges_stored_daily_sketches(spark, folder):
    def make_daily_df(day: str, first_user_id: int):
        ids_df = spark.range(first_user_id, first_user_id + 100_000).select(
            F.col("id").cast("string")
        )
        return ids_df.withColumns(
            {"timestamp": F.lit(at(day)), "antenna_id": F.lit("A")}
        )

    distinct_users(make_daily_df("2022-10-17", 0), folder)
    distinct_users(make_archive_df(record("2022-10-18", id="0")), folder)
    weekly_df = distinct_users(make_daily_df("2022-10-18", 50_000), folder).filter(
        "period = 'week'"
    )
    exact_counts = [
        ("week", date(2022, 10, 17), scope, 150_000) for scope in ("A", None)
    ]
    assert_close_counts(collect_tuples(weekly_df), exact_counts)


def test_streaming_approx_active_users_are_within_tolerance(spark, snapshot):
    exact_counts_sql = """
        WITH taken AS (
            FROM parsed_messages WHERE timestamp IS NOT NULL AND id IS NOT NULL AND app IS NOT NULL
        )
        SELECT app, date_trunc('hour', timestamp) AS start, count(*), count(DISTINCT id)
        FROM taken
        WHERE start + INTERVAL 61 MINUTE <= (SELECT max(timestamp) FROM taken)
        GROUP BY ALL
    """
    estimates = collect_tuples(stream_approx_active_users(spark, snapshot))
    assert_close_counts(estimates, sql_rows(snapshot, exact_counts_sql))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    sorted_sizes_sql = "SELECT app, list_sort(list(bytes)) FROM telemetry_archive WHERE bytes IS NOT NULL"
    sizes_by_app = dict(sql_rows(snapshot, f"{sorted_sizes_sql} GROUP BY app"))
    rows = collect_tuples(approx_bytes_quantiles(spark, snapshot))
    assert {row[0]: row[1] for row in rows} == {
        app: len(sizes) for app, sizes in sizes_by_app.items()
    }
    for app, record_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sizes_by_app[app], estimate) + 1
            max_rank = bisect_right(sizes_by_app[app], estimate)
            tolerance = 0.005 * record_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * record_count <= max_rank + tolerance
            )


def test_quantiles_preserve_64_bit_precision():
    size = 2**53 + 1
    assert collect_tuples(size_quantiles(make_archive_df(record("10:00", size)))) == [
        ("chat", 1, *[size] * 3)
    ]
