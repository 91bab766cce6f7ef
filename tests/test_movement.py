"""Test movement operators on skewed data: one high-volume gateway among low-volume users."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from celltally.operators.joins import find_hot_keys
from celltally.operators.movement import find_bounces, handovers, get_distinct_sightings
from celltally.reports.antennas import peak_concurrency
from celltally.session import session_settings
from tests.support.rows import Record, make_archive_df, at, collect_multiset


@pytest.fixture(scope="module")
def records() -> list[Record]:
    """Generate variable-size bursts around a half-hour boundary, with time ties and duplicates."""
    rng, rows = Random(0), []
    for user_id, num_bursts, max_burst_size in (
        ("gateway", 120, 14),
        ("u1", 30, 2),
        ("u2", 8, 2),
    ):
        for _ in range(num_bursts):
            start = at("10:30") + timedelta(seconds=round(rng.uniform(-12, 12) ** 3))
            for _ in range(rng.randint(1, max_burst_size)):
                timestamp = start + timedelta(milliseconds=125 * rng.randrange(8))
                rows.append(Record(timestamp, user_id, rng.choice("ABC")))
    return rows


@pytest.fixture(params=[1, 8], ids=["no busy user", "a busy user"])
def archive(request, spark, records):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(request.param)}):
        df = make_archive_df(*records)
        assert len(find_hot_keys(df, ["id"])) == (request.param > 1)
        yield df


def sort_distinct_records(records: list[Record]) -> list[Record]:
    return sorted(set(records), key=lambda row: (row.id, row.timestamp, row.antenna_id))


def follows_within(first: Record, last: Record, seconds: int) -> bool:
    return first.id == last.id and last.timestamp - first.timestamp <= timedelta(
        seconds=seconds
    )


@pytest.mark.parametrize("seconds", [1, 300])
def test_handovers_match_in_memory_reference(archive, records, seconds):
    expected = collect_multiset(
        (source.id, source.antenna_id, target.antenna_id)
        for source, target in pairwise(sort_distinct_records(records))
        if follows_within(source, target, seconds)
        and source.antenna_id != target.antenna_id
    )
    assert expected and collect_multiset(handovers(archive, seconds)) == expected


@pytest.mark.parametrize("seconds", [1, 120])
def test_bounces_match_in_memory_reference(archive, records, seconds):
    sorted_records = sort_distinct_records(records)
    expected = collect_multiset(
        (first.id, first.timestamp, first.antenna_id, via.antenna_id, last.timestamp)
        for first, via, last in zip(
            sorted_records, sorted_records[1:], sorted_records[2:]
        )
        if follows_within(first, last, seconds)
        and first.antenna_id == last.antenna_id != via.antenna_id
    )
    assert (
        expected
        and collect_multiset(find_bounces(get_distinct_sightings(archive), seconds))
        == expected
    )


def test_peak_concurrency_matches_brute_force_count(records):
    dwell_time, expected = timedelta(seconds=25), []
    for antenna in "ABC":
        rows = [row for row in records if row.antenna_id == antenna]
        concurrency = {
            ts: len(
                {
                    row.id
                    for row in rows
                    if row.timestamp <= ts < row.timestamp + dwell_time
                }
            )
            for ts in sorted(row.timestamp for row in rows)
        }
        peak_at = max(concurrency, key=concurrency.get)
        expected.append(
            (antenna, concurrency[peak_at], peak_at, len({row.id for row in rows}))
        )
    assert collect_multiset(
        peak_concurrency(make_archive_df(*records), dwell_time.seconds)
    ) == collect_multiset(expected)
