"""Byte totals and quota checks, shared by the speed layer and the batch layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.time import (
    DAY,
    HORIZON,
    MINUTE,
    hour_start,
    add_seconds,
    slot,
    slot_start,
)
from celltally.operators.joins import join_lookup
from celltally.operators.users import count_user_rows
from celltally.schemas import QUOTA_ALERT_SCHEMA, TOTAL_SCHEMA

# The values of the `type` column of the totals tables.
ANTENNA_TOTAL = "antenna_total_bytes"
USER_TOTAL = "user_total_bytes"
APP_TOTAL = "app_total_bytes"

# The speed layer's window duration and watermark delay for late records.
LIVE_WINDOW = 5 * MINUTE
ALLOWED_LATENESS = MINUTE

# Spark's initial watermark is the Unix epoch, so older records are dropped. Streams shift event
# time forward by this whole number of days so that every timestamp falls after the epoch.
EVENT_TIME_LEAD = HORIZON + DAY


def live_window_end(time: Column | str = "timestamp") -> Column:
    return slot_start(slot(time, LIVE_WINDOW) + 1, LIVE_WINDOW)


def with_watermark(
    records: DataFrame, delay_seconds: int = ALLOWED_LATENESS
) -> DataFrame:
    """Add a watermarked `event_time`. Filter first so excluded rows cannot advance the watermark."""
    with_event_time = records.withColumn(
        "event_time", add_seconds("timestamp", EVENT_TIME_LEAD)
    )
    return with_event_time.withWatermark("event_time", f"{delay_seconds} seconds")


def event_window(seconds: int, every: int | None = None) -> Column:
    """Return the event-time `window` column for grouping a watermarked stream."""
    return F.window("event_time", f"{seconds} seconds", f"{every or seconds} seconds")


def window_start() -> Column:
    """Return the start of an `event_window` with the event-time shift removed."""
    return add_seconds("window.start", -EVENT_TIME_LEAD)


def live_totals(records: DataFrame) -> DataFrame:
    """Compute speed layer totals from a stream of known users' records, keying users by id."""
    totals = _aggregate_bytes(with_watermark(records), "id", event_window(LIVE_WINDOW))
    return totals.withColumn("timestamp", window_start()).select(*TOTAL_SCHEMA.names)


def hourly_sums(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate bytes by hour and user, and by antenna and app if those columns are present.

    The result yields the same hourly totals and alerts as the raw records.
    """
    dimension_cols = [name for name in ("antenna_id", "app") if name in records.columns]
    hourly_records = records.filter(all_not_null("timestamp")).withColumn(
        "timestamp", hour_start()
    )
    by_hour = hourly_records.groupBy(*within, "timestamp", "id", *dimension_cols)
    return by_hour.agg(F.sum("bytes").alias("bytes"))


def hourly_totals(records: DataFrame, users: DataFrame) -> DataFrame:
    """Compute batch layer totals for known users, keying users by email."""
    return totals_of_sums(hourly_sums(records), users)


def totals_of_sums(
    sums: DataFrame, users: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute `hourly_totals` from `hourly_sums`, which avoids join skew from heavy users.

    Without antenna and app columns, only user totals are returned; see `hourly_network_totals`.
    """
    matched = sums.join(count_user_rows(users, "email"), "id")
    weighted = matched.withColumn("bytes", F.col("bytes") * F.col("copies"))
    return _aggregate_bytes(weighted, "email", "timestamp", *within).select(
        *TOTAL_SCHEMA.names, *within
    )


def hourly_network_totals(
    records: DataFrame, irregular_ids: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute antenna and app `hourly_totals`, given the result of `find_missing_or_duplicate_ids`.

    All other ids have weight one, so only these exceptions are joined. They can usually be
    broadcast even when the user table cannot, which lets records be aggregated map-side.
    """
    hourly_records = records.filter(all_not_null("id", "timestamp")).withColumn(
        "timestamp", hour_start()
    )
    known_records = (
        join_lookup(hourly_records, irregular_ids, how="left")
        .fillna({"copies": 1})
        .filter("copies > 0")
    )
    weighted = known_records.withColumn("bytes", F.col("bytes") * F.col("copies"))
    return _aggregate_bytes(weighted, None, "timestamp", *within).select(
        *TOTAL_SCHEMA.names, *within
    )


def _aggregate_bytes(
    records: DataFrame, user_key: str | None, *group_cols: Column | str
) -> DataFrame:
    """Sum bytes per `group_cols` by antenna, by `user_key` and by app, skipping absent columns.

    All three share one pass, and partial aggregation reduces a hot key to one row per task and group.
    The type stays an integer until the end to keep hash keys, shuffles and streaming state small.
    """
    key_cols = {ANTENNA_TOTAL: "antenna_id", USER_TOTAL: user_key, APP_TOTAL: "app"}
    key_cols = {
        total_type: key
        for total_type, key in key_cols.items()
        if key in records.columns
    }
    return (
        records.select(
            "*", F.posexplode(F.array(*key_cols.values())).alias("kind", "key")
        )
        .groupBy(*group_cols, "kind", "key")
        .agg(F.sum("bytes").alias("value"))
        .withColumns({"id": F.col("key"), "type": F.lit(list(key_cols))[F.col("kind")]})
    )


def hourly_usage(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum bytes as `usage` per id and hour, ignoring records with a null id, timestamp or bytes."""
    return (
        records.filter(all_not_null("id", "timestamp", "bytes"))
        .groupBy(*within, "id", hour_start().alias("timestamp"))
        .agg(F.sum("bytes").alias("usage"))
    )


def quota_alerts(
    records: DataFrame, users: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return an alert for each hour in which a user's usage strictly exceeds their quota.

    Usage is aggregated to one row per user and hour before the join to avoid skew.
    """
    return (
        hourly_usage(records, within)
        .join(count_user_rows(users, "email", "quota"), "id")
        .withColumn("usage", F.col("usage") * F.col("copies"))
        .filter(F.col("usage") > F.col("quota"))
        .select(*QUOTA_ALERT_SCHEMA.names, *within)
    )
