"""Reports on the causes of late records: lagging topic partitions and device clock skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.time import MICROS_PER_SECOND, hour_start
from celltally.operators.parsing import parse_messages
from celltally.operators.totals import ALLOWED_LATENESS
from celltally.operators.users import distinct_user_ids
from celltally.sources.snapshot import read_messages, read_users


def _delay_seconds() -> Column:
    """Return arrival time minus event time in seconds; negative if the device clock is ahead."""
    return (
        F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    ) / MICROS_PER_SECOND


def partition_delays(
    messages: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Compute message counts and delay statistics per topic partition and arrival hour.

    A message is late or early if its arrival and event times differ by over `lateness` seconds.
    """
    delay = _delay_seconds()
    return (
        parse_messages(messages, "msg_partition", "arrived_at")
        .groupBy("msg_partition", hour_start("arrived_at").alias("arrival_hour"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay.isNull()).alias("untimed"),
            F.count_if(delay > lateness).alias("late"),
            F.count_if(delay < -lateness).alias("early"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def fast_clocks(
    messages: DataFrame, users: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Find known users with event times more than `lateness` seconds ahead of arrival time.

    A single such record advances the speed layer's watermark into the future, so on-time records
    from all other users are dropped until wall-clock time catches up.
    """
    clock_skew = -_delay_seconds()
    return (
        parse_messages(messages, "arrived_at")
        .filter(all_not_null("id", "timestamp"))
        .groupBy("id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(clock_skew > lateness).alias("early_records"),
            F.max(clock_skew).alias("max_lead_seconds"),
            F.max(F.when(clock_skew > lateness, F.col("arrived_at"))).alias(
                "last_early_arrival"
            ),
        )
        .filter(F.col("early_records") > 0)
        .join(distinct_user_ids(users), "id")
    )


def topic_delay_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report hourly delay statistics for each partition of the stored topic."""
    return partition_delays(read_messages(spark, snapshot))


def fast_clock_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report users in the stored topic whose clock skew closes speed layer windows too early."""
    return fast_clocks(read_messages(spark, snapshot), read_users(spark, snapshot))
