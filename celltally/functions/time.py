"""UTC calendar arithmetic.

Spark's built-in `to_date`, `hour` and `date_trunc` depend on the session time zone. These
expressions use epoch time instead, so partitioning and aggregation are the same in any time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# About 140,000 years. A 64-bit microsecond timestamp holds twice that, so the difference between
# any two timestamps within this distance of the epoch cannot overflow.
HORIZON = 51_000_000 * DAY

MICROS_PER_SECOND = 1_000_000


def slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned time bucket of the given length."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(slot_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a time bucket indexed by `slot`."""
    return F.timestamp_seconds(slot_index * seconds)


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    return slot_start(slot(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str = "timestamp") -> Column:
    return F.pmod(slot(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str = "timestamp") -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str = "timestamp") -> Column:
    return F.trunc(utc_date(timestamp), "month")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def explode_calendar_periods(date_col: str, *periods: str) -> Column:
    """Generate one (period, period_start) row per requested period: "day", "week" or "month"."""
    period_starts = {
        name: F.col(date_col) if name == "day" else F.trunc(date_col, name)
        for name in periods
    }
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                for name, start in period_starts.items()
            )
        )
    )


def time_partition_columns(timestamp: Column | str = "timestamp") -> dict[str, Column]:
    """Return the year, month, day and hour partition columns; all null for a null timestamp."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of_day(timestamp),
    }


def is_in_wrong_partition() -> Column:
    """Check whether a row's partition values differ from those derived from its timestamp."""
    expected = time_partition_columns()
    return F.struct(*expected) != F.struct(
        *(expr.alias(name) for name, expr in expected.items())
    )
