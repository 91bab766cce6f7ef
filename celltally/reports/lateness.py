"""Speed layer data loss due to late records, derived from arrival times in the stored topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, sum_or_zero, traffic_aggregates
from celltally.functions.time import DAY, MINUTE, hour_start, add_seconds, slot
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import GlobalOrder
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import ALLOWED_LATENESS, LIVE_WINDOW, live_window_end
from celltally.operators.users import filter_known_users, weight_by_user_count
from celltally.sources.snapshot import read_messages, read_users
from celltally.storage.workspace import materialize

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def _aggregate_arrivals(records: DataFrame, seconds: int, *keys: str) -> DataFrame:
    """Aggregate traffic by micro-batch (`delivery`) of `seconds`, live window and `keys`.

    `latest` is the group's maximum event time, and `front` the maximum over all earlier batches.
    """
    batch_id = slot("arrived_at", seconds).alias("delivery")
    arrivals = materialize(
        records.filter(all_not_null("timestamp"))
        .groupBy(batch_id, live_window_end().alias("window_end"), *keys)
        .agg(*traffic_aggregates(), F.max("timestamp").alias("latest"))
    )
    batches = arrivals.groupBy("delivery").agg(
        F.unix_micros(F.max("latest")).alias("micros")
    )
    batch_order = GlobalOrder(batches, "delivery")
    prior_max_time = F.timestamp_micros(batch_order.greatest_before(F.col("micros")))
    prior_max_by_batch = batch_order.rows.select(
        "delivery", prior_max_time.alias("front")
    )
    return join_lookup(arrivals, prior_max_by_batch, ["delivery"])


def loss_by_allowance(
    messages: DataFrame,
    users: DataFrame,
    minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Count the records and bytes one-minute micro-batches would drop at each allowed lateness."""
    records = filter_known_users(parse_messages(messages, "arrived_at"), users)
    curve_points = []
    for delay_minutes in minutes:
        is_dropped = F.col("window_end") <= add_seconds(
            "front", -delay_minutes * MINUTE
        )
        curve_points.append(
            F.struct(
                F.lit(delay_minutes).alias("delay_minutes"),
                sum_or_zero("records").alias("records"),
                sum_or_zero(F.when(is_dropped, F.col("records"))).alias("lost_records"),
                sum_or_zero(F.when(is_dropped, F.col("total_bytes"))).alias(
                    "lost_bytes"
                ),
            )
        )
    return (
        _aggregate_arrivals(records, MINUTE)
        .agg(F.array(*curve_points).alias("curve"))
        .select(F.inline("curve"))
    )


def layer_differences(
    messages: DataFrame, users: DataFrame, seconds: int = DAY
) -> DataFrame:
    """Return the hourly antenna totals that differ between the speed and batch layers.

    The speed layer is simulated with a micro-batch every `seconds`. It omits a record if the
    record's window closed before it arrived, or has not closed yet.
    """
    records = weight_by_user_count(parse_messages(messages, "arrived_at"), users)
    arrivals = _aggregate_arrivals(records, seconds, "antenna_id")
    window_end = F.col("window_end")
    was_open = F.coalesce(
        window_end > add_seconds("front", -ALLOWED_LATENESS), F.lit(True)
    )
    is_closed = window_end <= add_seconds(
        arrivals.agg(F.max("latest")).scalar(), -ALLOWED_LATENESS
    )
    return (
        arrivals.withColumn(
            "served", F.when(was_open & is_closed, F.col("total_bytes"))
        )
        .groupBy(
            hour_start(add_seconds(window_end, -LIVE_WINDOW)).alias("timestamp"),
            "antenna_id",
        )
        .agg(
            sum_or_zero("served").alias("speed_value"),
            F.sum("total_bytes").alias("batch_value"),
        )
        .withColumn("difference", F.col("batch_value") - F.col("speed_value"))
        .filter(F.col("difference") != 0)
    )


def watermark_loss_curve(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the stored topic's data loss at each allowed lateness, for tuning the watermark."""
    return loss_by_allowance(
        read_messages(spark, snapshot), read_users(spark, snapshot)
    )


def speed_batch_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile the speed and batch layers, simulating daily micro-batches of the stored topic."""
    return layer_differences(
        read_messages(spark, snapshot), read_users(spark, snapshot)
    )
