"""Usage following each user change, computed from the traffic and user change streams."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from celltally.functions.columns import all_not_null, sum_or_zero
from celltally.functions.time import HOUR, MINUTE, add_seconds, slot
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import SlicedOrder
from celltally.operators.parsing import parse_messages
from celltally.operators.users import filter_known_users
from celltally.schemas import schema_of
from celltally.sources.snapshot import stream_changes, stream_messages
from celltally.storage.batch_log import BatchLog
from celltally.storage.hour_folders import collect_event_hours
from celltally.storage.hour_log import HourLog
from celltally.storage.workspace import cached, new_folder
from celltally.streaming.job import StreamJob, foreach_batch_writer

_CHANGE_FIELDS = {"change_id": LongType(), "id": StringType(), "op": StringType()}
_METRIC_FIELDS = {"records": LongType(), "total_bytes": LongType()}

# An event is either a user change or, if change_id is null, a user's traffic at one timestamp.
_EVENT_SCHEMA = schema_of(**_CHANGE_FIELDS, timestamp=TimestampType(), **_METRIC_FIELDS)
_DELTA_SCHEMA = schema_of(
    **_CHANGE_FIELDS, changed_at=TimestampType(), **_METRIC_FIELDS
)


def usage_after_change_job(
    messages: DataFrame, changes: DataFrame, folder: str, seconds: int = HOUR
) -> StreamJob:
    """Build a job that sums a user's traffic in the `seconds` after each change to that user.

    A stream-stream join would pair every record of a heavy user with each of that user's changes.
    Instead, the streams are unioned into one timeline, and a change's traffic is the difference
    between two running sums. Both streams are stored in hour partitions, so either can arrive
    arbitrarily late and each micro-batch reads only the partitions it can match.
    """
    spark = messages.sparkSession
    change_log = HourLog(spark, f"{folder}/changes", _EVENT_SCHEMA)
    traffic_log = HourLog(spark, f"{folder}/traffic", _EVENT_SCHEMA)
    usage_delta_log = BatchLog(spark, f"{folder}/gains", _DELTA_SCHEMA)
    hour_offsets = range(math.ceil(seconds / HOUR) + 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metric_sums = (sum_or_zero(name).alias(name) for name in _METRIC_FIELDS)
        with cached(
            batch_df.groupBy(*_CHANGE_FIELDS, "timestamp").agg(*metric_sums)
        ) as new_df:
            new_changes_df = new_df.filter(_is_change())
            new_traffic_df = new_df.filter(~_is_change())
            lookback_hours = {
                hour.later(-offset)
                for hour in collect_event_hours(new_df)
                for offset in hour_offsets
            }
            lookahead_hours = {
                hour.later(offset)
                for hour in collect_event_hours(new_changes_df)
                for offset in hour_offsets
            }
            candidate_traffic_df = filter_known_users(
                traffic_log.read(lookahead_hours, batch_id), new_changes_df
            )
            history_df = change_log.read(lookback_hours, batch_id).unionByName(
                candidate_traffic_df
            )
            with cached(_merge_events(new_df, history_df)) as events_df:
                usage_delta_log.write(_compute_deltas(events_df, seconds), batch_id)
            change_log.add(new_changes_df, batch_id)
            traffic_log.add(new_traffic_df, batch_id)

    def read_totals() -> DataFrame:
        metric_sums = (F.sum(name).alias(name) for name in _METRIC_FIELDS)
        return (
            usage_delta_log.read()
            .groupBy(*_CHANGE_FIELDS, "changed_at")
            .agg(*metric_sums)
        )

    traffic_df = parse_messages(messages).select(
        "id",
        "timestamp",
        F.lit(1).alias("records"),
        F.col("bytes").alias("total_bytes"),
    )
    change_events_df = changes.select(
        *_CHANGE_FIELDS, F.col("changed_at").alias("timestamp")
    )
    combined_df = change_events_df.unionByName(
        traffic_df, allowMissingColumns=True
    ).filter(all_not_null("id", "timestamp"))
    return StreamJob(
        spark,
        foreach_batch_writer(combined_df, f"{folder}/checkpoint", process_batch),
        read_totals,
    )


def _is_change() -> Column:
    return all_not_null("change_id")


def _merge_events(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per event with its total metrics, this batch's share and an `is_new` flag."""
    is_new = F.col("is_new")
    return (
        batch_df.withColumn("is_new", F.lit(True))
        .unionByName(history_df.withColumn("is_new", F.lit(False)))
        .groupBy(*_CHANGE_FIELDS, "timestamp")
        .agg(
            F.bool_and(is_new).alias("is_new"),
            *(sum_or_zero(name).alias(name) for name in _METRIC_FIELDS),
            *(
                sum_or_zero(F.when(is_new, F.col(name))).alias(f"new_{name}")
                for name in _METRIC_FIELDS
            ),
        )
    )


def _compute_deltas(events_df: DataFrame, seconds: int) -> DataFrame:
    """Compute a micro-batch's deltas: all traffic for new changes, only new traffic for others."""
    start = F.col("timestamp")
    end = add_seconds("timestamp", seconds)
    changes_df = events_df.filter(_is_change())
    period = slot(start, seconds)
    change_periods_df = changes_df.select(
        "id", F.explode(F.array(period, period + 1)).alias("period")
    )
    traffic_df = events_df.filter(~_is_change()).withColumn("period", period)
    traffic_df = join_lookup(
        traffic_df, change_periods_df.distinct(), ["id", "period"], "left_semi"
    )

    signed_bounds = F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias(
        "timestamp", "sign"
    )
    bounds_df = changes_df.select(
        *_CHANGE_FIELDS, start.alias("changed_at"), "is_new", signed_bounds
    )
    # Boundary rows have null `records`, so they sort before traffic with the same timestamp.
    timeline = SlicedOrder(["id"], ["timestamp", "records"], slot("timestamp", MINUTE))
    running_sums_df = timeline.running_sums(
        bounds_df.unionByName(traffic_df, allowMissingColumns=True),
        **{
            f"{prefix}{name}_so_far": f"{prefix}{name}"
            for name in _METRIC_FIELDS
            for prefix in ("", "new_")
        },
    )

    def compute_metric_delta(name: str) -> Column:
        running_sum = F.when(F.col("is_new"), F.col(f"{name}_so_far"))
        return F.sum(
            running_sum.otherwise(F.col(f"new_{name}_so_far")) * F.col("sign")
        ).alias(name)

    by_change = running_sums_df.filter(_is_change()).groupBy(
        *_CHANGE_FIELDS, "changed_at"
    )
    return by_change.agg(*map(compute_metric_delta, _METRIC_FIELDS)).filter(
        F.col("records") > 0
    )


def stream_usage_after_change(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the snapshot and return the traffic in the hour after each user change."""
    messages = stream_messages(spark, snapshot)
    changes = stream_changes(spark, snapshot)
    return usage_after_change_job(
        messages, changes, new_folder(spark, "after-change")
    ).catch_up()
