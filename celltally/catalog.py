"""Registry of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltally.accounts import audit, history, linking
from celltally.models import (
    app_inference,
    breaches,
    churn,
    forecast,
    misuse,
    recommendations,
    segments,
)
from celltally.reports import (
    antennas,
    apps,
    delays,
    lateness,
    mobility,
    outages,
    quotas,
    release,
    rollups,
    sketches,
    users,
    whereabouts,
)
from celltally.streaming import antennas as live_antennas
from celltally.streaming import apps as live_apps
from celltally.streaming import changes, intake, silence, usage
from celltally.streaming.job import StreamJob

SnapshotQuery = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "accounts",
    "maintenance",
    "models",
    "operators",
    "plans",
    "reports",
    "streaming",
)

# Job inputs are injected by parameter name: `records`, `users`, `messages` and so on.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "abnormal_usage_detection": misuse.misuse_scores,
    "anonymised_usage_release": release.anonymised_usage,
    "antenna_app_cube": rollups.traffic_cube,
    "antenna_busy_hour": antennas.busiest_hours,
    "antenna_components": mobility.coverage_islands,
    "antenna_handovers": mobility.neighbour_list,
    "antenna_load_anomalies": antennas.load_anomalies,
    "antenna_load_forecast": forecast.load_forecast,
    "antenna_outage_impact": outages.outage_impact,
    "antenna_p95_load": antennas.load_percentiles,
    "antenna_peak_concurrency": antennas.peak_concurrency,
    "antenna_rank": mobility.centrality,
    "antenna_top_users": antennas.heaviest_users,
    "antenna_tracking_areas": mobility.tracking_areas,
    "app_active_users": apps.active_users,
    "app_cohort_retention": apps.cohort_retention,
    "app_recommendations": recommendations.recommend_apps,
    "app_week_over_week": apps.weekly_growth,
    "approx_bytes_quantiles": sketches.size_quantiles,
    "approx_distinct_users": sketches.distinct_users,
    "approx_heavy_hitters": sketches.heavy_hitters,
    "co_moving_users": whereabouts.companions,
    "commuter_flows": whereabouts.commuters,
    "fast_clock_users": delays.fast_clocks,
    "frequent_app_sets": apps.common_app_sets,
    "linked_accounts": linking.account_groups,
    "metric_calendar_rollup": rollups.calendar_totals,
    "missing_app_inference": app_inference.infer_apps,
    "over_quota_as_of": history.breaches_as_of,
    "quota_breach_prediction": breaches.breach_risk,
    "quota_breach_streaks": quotas.breach_streaks,
    "quota_rolling_hour": quotas.rolling_breaches,
    "quota_tier_fit": quotas.fitting_tiers,
    "speed_batch_reconciliation": lateness.layer_differences,
    "topic_delay_profile": delays.partition_delays,
    "unknown_user_traffic": audit.unmatched_traffic,
    "usage_concentration": users.traffic_ranking,
    "user_churn_prediction": churn.churn_risk,
    "user_history": history.validity_periods,
    "user_monthly_statement": quotas.monthly_statements,
    "user_segments": segments.segment_users,
    "user_sessions": users.sessions,
    "user_table_audit": audit.flawed_users,
    "watermark_loss_curve": lateness.loss_by_allowance,
}

MONITORS: dict[str, Callable[..., StreamJob]] = {
    "quarantine_bad_messages": intake.quarantine_job,
    "stream_antenna_silence": silence.silence_job,
    "stream_approx_active_users": live_apps.active_users_job,
    "stream_dedup": intake.dedup_job,
    "stream_late_records": intake.late_records_job,
    "stream_live_users": intake.enrichment_job,
    "stream_load_vs_baseline": live_antennas.overload_job,
    "stream_ping_pong": live_antennas.ping_pong_job,
    "stream_quota_alerts": usage.quota_alerts_job,
    "stream_running_usage": usage.monthly_usage_job,
    "stream_sliding_antenna_load": live_antennas.sliding_load_job,
    "stream_top_apps": live_apps.top_apps_job,
    "stream_usage_after_change": changes.usage_after_change_job,
    "stream_user_sessions": usage.sessions_job,
}


def snapshot_queries() -> dict[str, SnapshotQuery]:
    """Discover each job's (spark, snapshot) function, which runs it from scratch on stored tables."""
    queries = {}
    for package in (
        importlib.import_module(f"celltally.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                takes_snapshot = list(inspect.signature(function).parameters)[1:2] == [
                    "snapshot"
                ]
                if takes_snapshot and function.__module__ == module_info.name:
                    queries[name] = function
    return dict(sorted(queries.items()))
