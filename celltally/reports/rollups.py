"""Calendar rollups and traffic cubes for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, traffic_aggregates
from celltally.functions.time import explode_calendar_periods, utc_date
from celltally.operators.totals import hourly_totals
from celltally.session import shuffle_partitions
from celltally.sources.snapshot import read_records, read_users

_LEVEL_BITS = {"usage_date": 4, "antenna_id": 2, "app": 1}


def calendar_totals(hourly: DataFrame) -> DataFrame:
    """Roll up hourly totals to days, weeks and months, each with its earliest peak hour."""
    peak_sort_key = F.struct((-F.col("value")).alias("negated"), "timestamp")
    return (
        hourly.groupBy(utc_date().alias("date"), "type", "id")
        .agg(
            F.sum("value").alias("value"),
            F.min(F.when(all_not_null("value"), peak_sort_key)).alias("peak"),
        )
        .select(
            explode_calendar_periods("date", "day", "week", "month"),
            "type",
            "id",
            "value",
            "peak",
        )
        .groupBy("period", "period_start", "type", "id")
        .agg(
            F.sum("value").alias("value"),
            (-F.min("peak")["negated"]).alias("peak_value"),
            F.min("peak")["timestamp"].alias("peak_hour"),
        )
    )


def traffic_cube(records: DataFrame) -> DataFrame:
    """Build a cube of record counts, bytes and exact distinct users over day, antenna and app.

    `level` is a bitmask of the rolled-up dimensions: 4 for day, 2 for antenna and 1 for app.
    Records are pre-aggregated per user, then expanded to the eight grouping sets and merged within
    one task. A plain count then gives distinct users without shuffling their ids for every level.
    """
    level = F.col("level")
    dimensions = {
        name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _LEVEL_BITS.items()
    }
    sums = [F.sum(name).alias(name) for name in ("records", "total_bytes")]
    return (
        records.filter(all_not_null("timestamp"))
        .groupBy(utc_date().alias("usage_date"), "antenna_id", "app", "id")
        .agg(*traffic_aggregates())
        .repartition(shuffle_partitions(records.sparkSession), "id")
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(sum(_LEVEL_BITS.values()))))
        )
        .withColumns(dimensions)
        .groupBy("id", "level", *dimensions)
        .agg(*sums)
        .groupBy("level", *dimensions)
        .agg(*sums, F.count("id").alias("users"))
    )


def metric_calendar_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's antenna, user and app totals by day, week and month."""
    records = read_records(spark, snapshot)
    users = read_users(spark, snapshot)
    return calendar_totals(hourly_totals(records, users))


def antenna_app_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's traffic and users by day, antenna and app, with all subtotals."""
    return traffic_cube(read_records(spark, snapshot))
