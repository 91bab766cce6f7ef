"""Test held-out model accuracy on the sample archive and output validity on edge-case rows."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally.models.app_inference import infer_apps, missing_app_inference
from celltally.models.breaches import breach_risk, quota_breach_prediction
from celltally.models.churn import churn_risk, user_churn_prediction
from celltally.models.forecast import antenna_load_forecast, load_forecast
from celltally.models.misuse import abnormal_usage_detection, misuse_scores
from celltally.models.recommendations import app_recommendations, recommend_apps
from celltally.models.segments import segment_users, user_segments
from celltally.sources.snapshot import read_records, read_users
from tests.support.brute_force import area_under_roc, best_kmeans_cost
from tests.support.rows import (
    Record,
    make_archive_df,
    at,
    collect_multiset,
    record,
    collect_tuples,
    user,
    users,
)
from tests.support.sql import sql_rows

CUTOFF = at("2022-10-24")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture
def odd_records(spark, odd_snapshot):
    return read_records(spark, odd_snapshot)


def assert_no_future_leakage(predict, records_df) -> None:
    """Assert that predictions (the last column) do not depend on records from `CUTOFF` onward."""
    history_df = records_df.filter(F.col("timestamp") < CUTOFF)
    full, history_only = (
        {row[:-1]: row[-1] for row in collect_tuples(predict(df))}
        for df in (records_df, history_df)
    )
    assert full and full == pytest.approx(history_only, rel=1e-6)


def assert_beats_constant_baseline(probabilities, labels) -> None:
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert np.mean((np.array(probabilities) - labels) ** 2) < np.var(labels)


def test_segmentation_cost_is_near_best_of_ten_kmeans_runs(spark, sample):
    user_hours = sql_rows(
        sample,
        "SELECT id, list(hour(timestamp)) FROM telemetry_archive "
        "WHERE id IS NOT NULL AND timestamp IS NOT NULL GROUP BY id",
    )
    profiles = {
        user_id: np.bincount(hours, minlength=24) / len(hours)
        for user_id, hours in user_hours
    }
    ids, _, segments, distances = map(
        np.array, zip(*collect_tuples(user_segments(spark, sample)))
    )
    assert sorted(ids) == sorted(profiles)
    points = np.array([profiles[user_id] for user_id in ids])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(ids)), segments])
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert np.sum(distances**2) <= 1.1 * best_kmeans_cost(points, 5)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segmentation_assigns_one_segment_per_distinct_profile(kinds):
    rows = [record(f"1{i % kinds}:00", id=str(i)) for i in range(20)]
    actual = collect_tuples(
        segment_users(make_archive_df(*rows, record(None), record("10:00", id=None)))
    )
    assert (
        len({(int(user_id) % kinds, segment) for user_id, _, segment, _ in actual})
        == kinds
    )
    assert len({segment for _, _, segment, _ in actual}) == kinds
    assert [distance for *_, distance in actual] == [0] * 20


def test_forecast_beats_hour_of_day_mean_baseline(spark, sample):
    loads = sql_rows(
        sample,
        "SELECT antenna_id, date_trunc('hour', timestamp), sum(bytes)::BIGINT "
        "FROM telemetry_archive WHERE antenna_id IS NOT NULL AND timestamp IS NOT NULL "
        "AND bytes > 0 GROUP BY ALL",
    )
    training_days = (CUTOFF.date() - min(start for _, start, _ in loads).date()).days
    means = Counter()
    observed = Counter({(antenna, start): load for antenna, start, load in loads})
    for antenna, start, load in loads:
        if start < CUTOFF:
            means[antenna, start.hour] += load / training_days
    rows = collect_tuples(antenna_load_forecast(spark, sample))
    assert len(rows) == 168 * len({antenna for antenna, _ in means})
    assert all(actual == observed[antenna, start] for antenna, start, _, actual in rows)
    forecasts, actuals = np.array([row[2:] for row in rows]).T
    baseline = np.array([means[antenna, start.hour] for antenna, start, _, _ in rows])
    assert forecasts.min() >= 0
    assert np.abs(forecasts - actuals).mean() <= np.abs(baseline - actuals).mean()
    assert forecasts.sum() == pytest.approx(actuals.sum(), rel=0.25)


def test_forecast_has_no_future_leakage(odd_records):
    assert_no_future_leakage(lambda df: load_forecast(df).drop("actual"), odd_records)


def test_breach_risk_auc_is_comparable_to_breach_count_baseline(spark, sample):
    breaches = set(
        sql_rows(
            sample,
            "SELECT id, min(timestamp)::DATE FROM telemetry_archive JOIN user_quotas USING (id) "
            "WHERE timestamp IS NOT NULL GROUP BY id, quota, date_trunc('hour', timestamp) "
            "HAVING sum(bytes) > quota",
        )
    )
    past_breach_counts = Counter(
        user_id for user_id, day in breaches if day < CUTOFF.date()
    )
    ids, days, risks, labels = zip(
        *collect_tuples(quota_breach_prediction(spark, sample))
    )
    assert list(labels) == [pair in breaches for pair in zip(ids, days)]
    assert_beats_constant_baseline(risks, labels)
    baseline_auc = area_under_roc(
        [past_breach_counts[user_id] for user_id in ids], labels
    )
    assert area_under_roc(risks, labels) >= baseline_auc - 0.03


def test_breach_risk_has_no_same_day_leakage(spark, odd_snapshot, odd_records):
    def predict_first_day(records_df):
        risks_df = breach_risk(records_df, read_users(spark, odd_snapshot))
        return risks_df.filter(F.col("usage_date") == CUTOFF.date()).drop("breached")

    assert_no_future_leakage(predict_first_day, odd_records)


def test_churn_risk_auc_is_comparable_to_recent_activity_baseline(spark, sample):
    expected = sql_rows(
        sample,
        "SELECT id, count(*) FILTER (timestamp < '2022-10-24') AS recent, recent = count(*) "
        "FROM telemetry_archive WHERE id IS NOT NULL "
        "AND timestamp >= '2022-10-17' AND timestamp < '2022-10-31' GROUP BY id HAVING recent > 0",
    )
    ids, recent_counts, risks, labels = zip(
        *collect_tuples(user_churn_prediction(spark, sample))
    )
    assert collect_multiset(zip(ids, recent_counts, labels)) == collect_multiset(
        expected
    )
    assert_beats_constant_baseline(risks, labels)
    assert (
        area_under_roc(risks, labels)
        >= area_under_roc(-np.array(recent_counts), labels) - 0.05
    )


def test_churn_risk_has_no_future_leakage(odd_records):
    assert_no_future_leakage(lambda df: churn_risk(df).drop("churned"), odd_records)


def test_app_inference_beats_most_used_app_baseline(spark, sample):
    counts = sql_rows(
        sample,
        "SELECT id, app, count(*) AS uses FROM telemetry_archive "
        "WHERE app IS NOT NULL AND timestamp < '2022-10-24' "
        "GROUP BY GROUPING SETS ((id, app), app) "
        "HAVING id IS NOT NULL OR grouping(id) = 1 ORDER BY uses, app DESC",
    )
    top_apps = {user_id: app for user_id, app, _ in counts}
    rows = collect_tuples(
        missing_app_inference(spark, sample), "id", "app", "predicted_app"
    )
    baseline_hits = sum(
        app == top_apps.get(user_id, top_apps[None]) for user_id, app, _ in rows
    )
    assert sum(app == predicted for _, app, predicted in rows) > baseline_hits


def test_app_inference_predicts_known_app_for_every_non_training_row():
    training_rows = [record("10:00", 10), record("10:00", 10**9, app="video")] * 3
    expected = {
        record("2022-10-25", 12, app="video"): "chat",
        record("10:00", 2 * 10**9, app=None): "video",
        record("2022-10-25", 10**9, id="unseen", app="new"): "video",
        Record(None, None, None, None, None): "chat",
    }
    actual_df = infer_apps(make_archive_df(*training_rows, *expected, *expected))
    assert collect_multiset(actual_df) == collect_multiset(
        [(*row, app) for row, app in expected.items()] * 2
    )
    assert collect_tuples(
        infer_apps(make_archive_df(record(None))), "predicted_app"
    ) == [(None,)]


def test_misuse_detection_flags_cloned_identity_but_not_commuters():
    rng = Random(0)

    def make_commute(user_id: str, town: int, hour: int) -> list[Record]:
        start = at("2022-10-10") + timedelta(hours=hour, seconds=rng.randrange(60))
        return [
            Record(
                start + timedelta(day, 120 * step),
                user_id,
                f"{town}-{step}",
                10,
                f"app{town}",
            )
            for day in range(5)
            for step in range(3)
        ]

    normal_rows = [
        row for i in range(60) for row in make_commute(f"u{i}", i % 6, i % 24)
    ]
    cloned_rows = [
        row for town in range(6) for row in make_commute("cloned", town, 8 + town // 2)
    ]
    users_df = users(user("cloned", 50), *(user(f"u{i}", 50) for i in range(60)))
    scores_df = misuse_scores(make_archive_df(*normal_rows, *cloned_rows), users_df)
    assert collect_tuples(scores_df.filter("suspicious"), "id") == [("cloned",)]


def test_misuse_score_is_finite_for_every_edge_case_user(spark, odd_snapshot):
    ids, scores = zip(
        *collect_tuples(abnormal_usage_detection(spark, odd_snapshot), "id", "score")
    )
    source_sql = "FROM telemetry_archive WHERE id IS NOT NULL AND timestamp IS NOT NULL"
    assert collect_multiset(zip(ids)) == collect_multiset(
        sql_rows(odd_snapshot, f"SELECT DISTINCT id {source_sql}")
    )
    assert np.isfinite(scores).all() and min(scores) >= 0


def test_recommendations_exclude_used_apps_and_beat_popularity_baseline(spark, sample):
    usage_sql = f"""
        SELECT DISTINCT id, app, timestamp < '{CUTOFF}' FROM telemetry_archive
        WHERE id IS NOT NULL AND app IS NOT NULL AND timestamp IS NOT NULL
    """
    rows = sql_rows(sample, usage_sql)
    train, holdout = (
        {row[:2] for row in rows if row[2] == is_train} for is_train in (True, False)
    )
    user_counts = Counter(app for _, app in train)
    popular = sorted(user_counts, key=lambda app: (-user_counts[app], app))
    app_counts = Counter(user_id for user_id, _ in train)
    candidates = (
        [(user_id, app) for app in popular if (user_id, app) not in train]
        for user_id in app_counts
    )
    baseline_hits = sum(len(holdout.intersection(pairs[:5])) for pairs in candidates)

    actual = collect_tuples(app_recommendations(spark, sample))
    pairs = {(user_id, app) for user_id, _, app, *_ in actual}
    assert collect_multiset(row[:2] for row in actual) == collect_multiset(
        (user_id, rank) for user_id in app_counts for rank in range(1, 6)
    )
    assert len(pairs - train) == len(actual)
    assert all(
        row[3:] == (app_counts[row[0]], (row[0], row[2]) in holdout) for row in actual
    )
    assert len(pairs & holdout) >= 1.2 * baseline_hits


@pytest.mark.parametrize("owned, shared", [(105, slice(None)), (11, slice(10, None))])
def test_recommendations_consider_all_related_apps_for_heavy_user(owned, shared):
    apps = [f"app{n:03}" for n in range(owned)]
    heavy_user_rows = [record("10:00", app=app) for app in apps]
    similar_rows = [
        record("10:00", id="u2", app=app) for app in [*apps[shared], "niche"]
    ]
    unrelated_rows = [record("10:00", id=f"u{n}", app="popular") for n in range(3, 6)]
    actual_df = recommend_apps(
        make_archive_df(*heavy_user_rows, *similar_rows, *unrelated_rows)
    ).filter("id = 'u1'")
    assert sorted(collect_tuples(actual_df, "place", "app")) == [
        (1, "niche"),
        (2, "popular"),
    ]


def test_recommendations_ignore_future_data_and_stop_when_candidates_are_exhausted():
    train = [
        record("10:00"),
        record("10:00", app="video"),
        record("10:00", id="u2", app="maps"),
    ]
    holdout = [record("2022-10-24", app=app) for app in ("maps", "new")]
    assert sorted(
        collect_tuples(recommend_apps(make_archive_df(*train, *holdout)))
    ) == [
        ("u1", 1, "maps", 2, True),
        ("u2", 1, "chat", 1, False),
        ("u2", 2, "video", 1, False),
    ]
