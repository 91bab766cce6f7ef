"""Capacity planning reports: antenna load, peak periods and top users.

Records are pre-aggregated by antenna and period. This bounds each antenna's row count by the number
of periods, so even a hub with a third of the traffic causes no downstream skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import has_traffic, ceil_div, or_zero, all_not_null
from celltally.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    add_seconds,
    slot,
    slot_start,
    utc_date,
)
from celltally.operators.ordered import get_top_items_per_group
from celltally.operators.totals import LIVE_WINDOW
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# How long a user is considered attached to an antenna after each record.
ATTACHMENT_SECONDS = 5 * MINUTE

# Caps a slice at 10 million distinct timestamps regardless of load. A year has 3 million slices.
_SLICE_SECONDS = 10


def _load(records: DataFrame, seconds: int) -> DataFrame:
    """Sum bytes as `value` per antenna and `slot` of the given length, omitting empty slots."""
    return (
        records.filter(has_traffic("timestamp", "antenna_id"))
        .groupBy("antenna_id", slot("timestamp", seconds).alias("slot"))
        .agg(F.sum("bytes").alias("value"))
    )


def hourly_load(records: DataFrame) -> DataFrame:
    """Sum bytes as `value` per antenna and hour, omitting hours with no traffic."""
    start_time = slot_start(F.col("slot"), HOUR).alias("timestamp")
    return _load(records, HOUR).select("antenna_id", start_time, "value")


def heaviest_users(records: DataFrame, places: int = 5) -> DataFrame:
    """Return the top users by bytes per antenna and day, with their share of the total."""
    totals = (
        records.filter(has_traffic("timestamp", "id", "antenna_id"))
        .groupBy("antenna_id", utc_date().alias("usage_date"), "id")
        .agg(F.sum("bytes").alias("total_bytes"))
    )
    return get_top_items_per_group(totals, ["antenna_id", "usage_date"], "id", places)


def busiest_hours(records: DataFrame) -> DataFrame:
    """Find the busiest rolling hour per antenna and day, aligned to 5-minute boundaries.

    The earliest peak hour either ends with a window that has traffic or starts at midnight, so
    empty windows do not need to be filled in.
    """
    lookback_slots = HOUR // LIVE_WINDOW - 1
    day_window = Window.partitionBy("antenna_id", "usage_date").orderBy("slot")
    midnight_slot = F.col("slot") - F.pmod("slot", F.lit(DAY // LIVE_WINDOW))
    start_time = slot_start(
        F.greatest(F.col("slot") - lookback_slots, midnight_slot), LIVE_WINDOW
    )
    return (
        _load(records, LIVE_WINDOW)
        .withColumn("usage_date", utc_date(slot_start(F.col("slot"), LIVE_WINDOW)))
        .withColumn(
            "span_bytes",
            F.sum("value").over(day_window.rangeBetween(-lookback_slots, 0)),
        )
        .groupBy("antenna_id", "usage_date")
        .agg(
            F.min_by(start_time, F.struct(-F.col("span_bytes"), "slot")).alias(
                "busy_start"
            ),
            F.max("span_bytes").alias("busy_bytes"),
            F.sum("value").alias("day_bytes"),
        )
        .withColumn("share", F.col("busy_bytes") / F.col("day_bytes"))
    )


def load_percentiles(records: DataFrame) -> DataFrame:
    """Compute each antenna's p95, p99 and peak 5-minute load over the whole period.

    Empty windows count as zero. They sort first, so they only offset the other windows' ranks.
    """
    loads = materialize(_load(records, LIVE_WINDOW))
    window_count = loads.agg(F.max("slot") - F.min("slot") + 1).scalar()
    descending_rank = F.row_number().over(
        Window.partitionBy("antenna_id").orderBy(F.desc("value"))
    )

    def percentile_expr(percent: int) -> Column:
        is_target_rank = F.col("position") == ceil_div(F.col("windows") * percent, 100)
        return or_zero(F.max(F.when(is_target_rank, F.col("value")))).alias(
            f"p{percent}_bytes"
        )

    return (
        loads.withColumn("windows", window_count)
        .withColumn("position", F.col("windows") + 1 - descending_rank)
        .groupBy("antenna_id", "windows")
        .agg(
            F.count("*").alias("active_windows"),
            percentile_expr(95),
            percentile_expr(99),
            F.max("value").alias("peak_bytes"),
        )
    )


def load_anomalies(
    records: DataFrame, min_peers: int = 7, limit: float = 6.0
) -> DataFrame:
    """Find hours over `limit` median absolute deviations from the antenna's hour-of-day median."""
    peer_window = Window.partitionBy("antenna_id", "hour_of_day")
    deviation = F.col("value") - F.col("usual")
    return (
        hourly_load(records)
        .withColumn("hour_of_day", hour_of_day())
        .withColumns(
            {
                "peers": F.count("*").over(peer_window),
                "usual": F.median("value").over(peer_window),
            }
        )
        .filter(F.col("peers") >= min_peers)
        .withColumn("spread", F.median(F.abs(deviation)).over(peer_window))
        .withColumn("score", F.try_divide(deviation, "spread"))
        .filter(F.abs("score") > limit)
        .drop("hour_of_day", "peers")
    )


def peak_concurrency(
    records: DataFrame, seconds: int = ATTACHMENT_SECONDS
) -> DataFrame:
    """Return each antenna's peak number of distinct concurrent users and when it first occurred.

    The running count is computed independently within each time slice. Each slice is reduced to
    its local peak and net change, which are then combined with a prefix sum per antenna.
    """
    slice_window = Window.partitionBy("antenna_id", "slice").orderBy("instant")
    slice_stats = (
        _attachment_deltas(records, seconds)
        .withColumn("slice", slot("instant", _SLICE_SECONDS))
        .withColumn("level", F.sum("step").over(slice_window))
        .groupBy("antenna_id", "slice")
        .agg(
            F.max("level").alias("level"),
            F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("instant"),
            F.sum("step").alias("step"),
            F.sum("newcomers").alias("newcomers"),
        )
    )
    starting_count = F.sum("step").over(
        Window.partitionBy("antenna_id").orderBy("slice")
    ) - F.col("step")
    return (
        slice_stats.withColumn("level", F.col("level") + starting_count)
        .groupBy("antenna_id")
        .agg(
            F.max("level").alias("peak_users"),
            F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("peak_at"),
            F.sum("newcomers").alias("users"),
        )
    )


def _attachment_deltas(records: DataFrame, seconds: int) -> DataFrame:
    """Return the net change in attached users and the first-time user count per antenna and instant.

    A user stays attached between records in the same period of `seconds`, so only the first and
    last record of each period are needed.
    """
    user_window = Window.partitionBy("antenna_id", "id").orderBy("period")
    intervals = (
        records.filter(all_not_null("timestamp", "id", "antenna_id"))
        .groupBy("antenna_id", "id", slot("timestamp", seconds).alias("period"))
        .agg(
            F.min("timestamp").alias("since"),
            add_seconds(F.max("timestamp"), seconds).alias("until"),
        )
        .withColumn("last_until", F.lag("until").over(user_window))
        .withColumn("next_since", F.lead("since").over(user_window))
    )
    attach_time = F.when(F.col("last_until") >= F.col("since"), None).otherwise(
        F.col("since")
    )
    detach_time = F.when(F.col("until") >= F.col("next_since"), None).otherwise(
        F.col("until")
    )
    is_new = F.col("last_until").isNull()
    deltas = F.stack(
        F.lit(2), attach_time, F.lit(1), is_new, detach_time, F.lit(-1), F.lit(False)
    )
    return (
        intervals.select("antenna_id", deltas.alias("instant", "step", "is_new"))
        .filter(all_not_null("instant"))
        .groupBy("antenna_id", "instant")
        .agg(F.sum("step").alias("step"), F.count_if("is_new").alias("newcomers"))
    )


def antenna_top_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the top five users by bytes for each antenna and day in the archive."""
    return heaviest_users(read_records(spark, snapshot))


def antenna_busy_hour(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each antenna's busy hour for each day in the archive."""
    return busiest_hours(read_records(spark, snapshot))


def antenna_p95_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each antenna's upper load percentiles in the archive, used to size its link."""
    return load_percentiles(read_records(spark, snapshot))


def antenna_load_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archived hours in which an antenna's load was anomalous."""
    return load_anomalies(read_records(spark, snapshot))


def antenna_peak_concurrency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each antenna's peak number of concurrent users in the archive."""
    return peak_concurrency(read_records(spark, snapshot))
