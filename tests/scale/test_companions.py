from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

from celltally.reports import whereabouts
from tests.support.rows import Record, make_archive_df, at, collect_multiset, record
from tests.support.shuffles import count_shuffled


def brute_force_pairs(records: list[Record]) -> list[tuple]:
    visits, pairs = defaultdict(set), []
    for row in records:
        visits[row.id].add((row.antenna_id, row.timestamp.timestamp() // 300))
    for user_a, user_b in combinations(sorted(visits), 2):
        shared, union = visits[user_a] & visits[user_b], visits[user_a] | visits[user_b]
        antennas = {antenna for antenna, _ in shared}
        days = {window // 288 for _, window in shared}
        if len(antennas) >= 2 and len(days) >= 2:
            pairs.append(
                (
                    user_a,
                    user_b,
                    len(shared),
                    len(antennas),
                    len(days),
                    len(shared) / len(union),
                )
            )
    return pairs


def test_incidental_co_locations_at_busy_antennas_are_not_shuffled():
    user_ids = [f"u{n}" for n in range(300)]
    records = [
        record("10:00", id=user_id, antenna_id=antenna)
        for user_id in user_ids
        for antenna in "AB"
    ]
    records += [record("2022-10-24", id=user_id) for user_id in user_ids[:2]]
    with count_shuffled() as metrics:
        actual = collect_multiset(whereabouts.companions(make_archive_df(*records)))
    assert actual == collect_multiset([("u0", "u1", 3, 2, 2, 1.0)])
    assert metrics.rows < 10 * len(records)


def test_hub_and_non_hub_co_locations_match_brute_force(monkeypatch):
    monkeypatch.setattr(whereabouts, "_HUB_CROWD", 4, raising=False)
    rng = Random(0)
    times = [
        at("1969-12-31") + timedelta(minutes=5 * n)
        for n in (0, 31, 32, 287, 288, 351, 600)
    ]
    records = [
        Record(rng.choice(times), f"u{n}", rng.choice(antennas))
        for n, antennas in enumerate(["ABC", "BCD", "AD", "AB"] * 8 + ["EF", "EFA"] * 2)
        for _ in range(9)
    ]
    assert collect_multiset(
        whereabouts.companions(make_archive_df(*records))
    ) == collect_multiset(brute_force_pairs(records))
