"""User movement between antennas, derived from time-ordered records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.time import MINUTE, add_seconds, slot
from celltally.operators.joins import find_hot_keys

SIGHTING_COLUMNS = ("id", "timestamp", "antenna_id")

HANDOVER_SECONDS = 5 * MINUTE
BOUNCE_SECONDS = 2 * MINUTE

# Maximum time span of a user's window partition, excluding the overlap with the previous slice.
_SLICE_SECONDS = 30 * MINUTE


def get_distinct_sightings(records: DataFrame) -> DataFrame:
    """Return the distinct (id, timestamp, antenna_id) rows where all three are non-null."""
    return (
        records.filter(all_not_null(*SIGHTING_COLUMNS))
        .select(*SIGHTING_COLUMNS)
        .distinct()
    )


def _with_previous_sightings(
    sightings: DataFrame, num_lags: int, seconds: int, hot_keys: Collection[int]
) -> DataFrame:
    """Add the user's previous sightings as `back_1`, `back_2`, etc.

    Only rows with `num_lags` previous sightings within `seconds` are kept.

    Users in `hot_keys` (from `find_hot_keys`) are first windowed by second. That resolves the lags
    of all but the first few rows in each second, so only the boundary rows go into a time slice.
    """
    is_recent = F.col("timestamp") <= add_seconds(f"back_{num_lags}.timestamp", seconds)
    if not hot_keys:
        return _lag_by_time_slice(sightings, num_lags, seconds).filter(is_recent)
    is_hot = F.xxhash64("id").isin(*hot_keys)
    per_second_window = _user_period_window("second")
    boundary_flags = {
        "opens": F.lag("timestamp", num_lags).over(per_second_window).isNull(),
        "closes": F.lead("timestamp", num_lags).over(per_second_window).isNull(),
    }
    hot_df = (
        sightings.filter(is_hot).distinct().withColumn("second", slot("timestamp", 1))
    )
    hot_df = hot_df.withColumns(
        _lag_columns(per_second_window, num_lags) | boundary_flags
    )
    boundary_df = hot_df.filter("opens OR closes").select(*SIGHTING_COLUMNS, "opens")
    pending_df = boundary_df.unionByName(
        sightings.filter(~is_hot).withColumn("opens", F.lit(True))
    )
    resolved_df = hot_df.filter("NOT opens").drop("second", "closes")
    return (
        _lag_by_time_slice(pending_df, num_lags, seconds)
        .filter("opens")
        .unionByName(resolved_df)
        .filter(is_recent)
    )


def _lag_by_time_slice(sightings: DataFrame, num_lags: int, seconds: int) -> DataFrame:
    """Add the previous `num_lags` sightings. Only lags within `seconds` are guaranteed correct.

    Sightings near the end of a time slice are replicated into the next, so each slice can be sorted
    independently.
    """
    current_slice = slot("timestamp", _SLICE_SECONDS)
    last_slice = slot(add_seconds("timestamp", seconds), _SLICE_SECONDS)
    return (
        sightings.withColumn("slice", F.explode(F.sequence(current_slice, last_slice)))
        .withColumns(_lag_columns(_user_period_window("slice"), num_lags))
        .filter(F.col("slice") == current_slice)
        .drop("slice")
    )


def _user_period_window(period_col: str) -> WindowSpec:
    return Window.partitionBy("id", period_col).orderBy("timestamp", "antenna_id")


def _lag_columns(window: WindowSpec, num_lags: int) -> dict[str, Column]:
    return {
        f"back_{offset}": F.struct(
            F.lag("timestamp", offset).over(window).alias("timestamp"),
            F.lag("antenna_id", offset).over(window).alias("antenna_id"),
        )
        for offset in range(1, num_lags + 1)
    }


def handovers(records: DataFrame, seconds: int = HANDOVER_SECONDS) -> DataFrame:
    """Return one row per antenna change between a user's consecutive sightings within `seconds`.

    Duplicate sightings sort next to each other and never form a handover, so the deduplication
    shuffle is skipped except for hot keys.
    """
    sightings = records.filter(all_not_null(*SIGHTING_COLUMNS)).select(
        *SIGHTING_COLUMNS
    )
    return (
        _with_previous_sightings(sightings, 1, seconds, find_hot_keys(records, ["id"]))
        .filter(F.col("antenna_id") != F.col("back_1.antenna_id"))
        .select(
            "id",
            F.col("back_1.antenna_id").alias("from_antenna"),
            F.col("antenna_id").alias("to_antenna"),
        )
    )


def find_bounces(sightings: DataFrame, seconds: int = BOUNCE_SECONDS) -> DataFrame:
    """Return one row per three consecutive user sightings at antennas A, B, A within `seconds`.

    Expects the output of `get_distinct_sightings`.
    """
    antenna = F.col("antenna_id")
    return (
        _with_previous_sightings(
            sightings, 2, seconds, find_hot_keys(sightings, ["id"])
        )
        .filter(
            (antenna == F.col("back_2.antenna_id"))
            & (antenna != F.col("back_1.antenna_id"))
        )
        .select(
            "id",
            F.col("back_2.timestamp").alias("left_at"),
            "antenna_id",
            F.col("back_1.antenna_id").alias("via_antenna_id"),
            F.col("timestamp").alias("returned_at"),
        )
    )
