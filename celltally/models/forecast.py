"""Week-ahead forecast of hourly load per antenna."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero
from celltally.functions.time import HOUR, hour_of_day, utc_date
from celltally.models.training import DEFAULT_CUTOFF, HORIZON_DAYS
from celltally.reports.antennas import hourly_load
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# Hourly loads are right-skewed, so a forecast slightly below the mean is closer to most values.
_LEVEL = 0.9
# Smoothing kernel: the share of an hour's weight given to the previous, same and next hour.
_SMOOTHING = {-1: 0.2, 0: 0.6, 1: 0.2}


def _compute_hourly_weights(history: DataFrame) -> DataFrame:
    """Compute each antenna's relative load by hour of day, with one-off spikes capped.

    The highest load for each antenna and hour is capped at the second highest or at the antenna's
    median hourly load, whichever is greater.
    """
    load_desc_window = Window.partitionBy("antenna_id", "hour").orderBy(F.desc("value"))
    cap = F.greatest(F.lead("value").over(load_desc_window), "typical")
    capped = F.when(F.row_number().over(load_desc_window) == 1, F.least("value", cap))
    kernel_literals = (F.lit(value) for pair in _SMOOTHING.items() for value in pair)
    return (
        history.withColumn("hour", hour_of_day())
        .withColumn("typical", F.median("value").over(Window.partitionBy("antenna_id")))
        .withColumn("value", F.coalesce(capped, "value"))
        .select(
            "*",
            F.stack(F.lit(len(_SMOOTHING)), *kernel_literals).alias("shift", "share"),
        )
        .groupBy(
            "antenna_id",
            F.pmod(F.col("hour") + F.col("shift"), F.lit(24)).alias("hour"),
        )
        .agg(F.sum(F.col("value") * F.col("share")).alias("weight"))
    )


def load_forecast(records: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return hourly `forecast` and `actual` bytes per known antenna for the week from `cutoff`.

    The network-wide median daily load is much more stable than any single antenna's, so it sets
    the forecast level and is allocated across antennas and hours by their historical weights.
    """
    loads = materialize(hourly_load(records))
    history = loads.filter(utc_date() < cutoff)
    daily_totals = history.groupBy(utc_date().alias("date")).agg(
        F.sum("value").alias("value")
    )
    active_day_ratio = F.count("*") / F.datediff(F.lit(cutoff), F.min("date"))
    daily_baseline = daily_totals.agg(F.median("value") * active_day_ratio).scalar()
    weights = materialize(_compute_hourly_weights(history))
    bytes_per_weight = _LEVEL * daily_baseline / weights.agg(F.sum("weight")).scalar()

    start_seconds = int(datetime.combine(cutoff, time(), UTC).timestamp())
    hour_starts = F.sequence(
        F.lit(start_seconds),
        F.lit(start_seconds + (HORIZON_DAYS * 24 - 1) * HOUR),
        F.lit(HOUR),
    )
    return (
        weights.select("antenna_id")
        .distinct()
        .withColumn(
            "timestamp", F.explode(F.transform(hour_starts, F.timestamp_seconds))
        )
        .withColumn("hour", hour_of_day())
        .join(weights, ["antenna_id", "hour"], "left")
        .join(loads, ["antenna_id", "timestamp"], "left")
        .select(
            "antenna_id",
            "timestamp",
            (or_zero("weight") * bytes_per_weight).alias("forecast"),
            or_zero("value").alias("actual"),
        )
    )


def antenna_load_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each antenna's forecast and actual load for the archive's final week."""
    return load_forecast(read_records(spark, snapshot))
