"""Metrics from bounded-size sketches, whose shuffle size does not grow with the record count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import has_traffic, all_not_null, sum_or_zero
from celltally.functions.time import explode_calendar_periods, utc_date
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize, new_folder

# 2 ** 14 registers give a standard error of 0.8% and use at most 8 KB.
_SKETCH_PRECISION = 14
_SKETCH_COLUMNS = "antenna_id string, sketch binary, usage_date date"

# KLL sketch size that gives a normalised rank error of about 0.05%.
_QUANTILE_SKETCH_SIZE = 4096

_HASH_BUCKETS = 2**15


def user_sketch() -> Column:
    """Build a HyperLogLog sketch of user ids, hashed first because it ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("id"), _SKETCH_PRECISION)


def store_user_sketches(records: DataFrame, path: str) -> None:
    """Append one user sketch per antenna and day to `path`.

    Sketches are merged on read, and a user in several sketches is counted once. Records can
    therefore be split into arbitrary batches, and replaying them is idempotent.
    """
    sketches = (
        records.filter(all_not_null("timestamp", "id", "antenna_id"))
        .groupBy(utc_date().alias("usage_date"), "antenna_id")
        .agg(user_sketch().alias("sketch"))
        .hint("rebalance", "usage_date")
    )
    sketches.write.mode("append").partitionBy("usage_date").parquet(path)


def estimate_users(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily and weekly distinct users per antenna from the stored sketches.

    Rows with a null `antenna_id` hold the network-wide estimates.
    """
    antenna_scope = F.explode(F.array("antenna_id", F.lit(None)))
    return (
        spark.read.schema(_SKETCH_COLUMNS)
        .parquet(path)
        .select(
            explode_calendar_periods("usage_date", "day", "week"),
            "antenna_id",
            "sketch",
        )
        .withColumn("antenna_id", antenna_scope)
        .groupBy("period", "period_start", "antenna_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def distinct_users(records: DataFrame, folder: str) -> DataFrame:
    """Append the records' sketches to `folder`, then estimate users from all stored sketches."""
    store_user_sketches(records, folder)
    return estimate_users(records.sparkSession, folder)


def size_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of record size for each app.

    The sketch retains a sample of the input integers, so each estimate is an observed size.
    """
    sketch = F.kll_sketch_agg_bigint("bytes", _QUANTILE_SKETCH_SIZE).alias("sketch")
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_bytes"
        )
        for percentile in (50, 90, 99)
    )
    by_app = records.filter(all_not_null("bytes")).groupBy("app")
    return by_app.agg(F.count("*").alias("records"), sketch).select(
        "app", "records", *quantiles
    )


def heavy_hitters(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the (user, app) pairs that account for at least `1 / one_in` of total bytes.

    The first pass sums bytes into a fixed number of hash buckets. A pair can reach the threshold
    only if its bucket does, which at most `one_in` buckets can. The second pass aggregates only the
    pairs in those buckets.
    """
    bucket = F.pmod(F.xxhash64("id", "app"), F.lit(_HASH_BUCKETS))
    traffic = records.filter(has_traffic("id", "app")).withColumn("cell", bucket)
    bucket_totals = materialize(
        traffic.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    )
    network_bytes = bucket_totals.agg(sum_or_zero("bytes")).first()[0]
    meets_threshold = F.col("bytes") >= -(-network_bytes // one_in)
    return (
        traffic.join(
            F.broadcast(bucket_totals.filter(meets_threshold)), "cell", "left_semi"
        )
        .groupBy("id", "app")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(meets_threshold)
        .withColumnRenamed("bytes", "estimated_bytes")
        .withColumn("network_bytes", F.lit(network_bytes).cast("bigint"))
    )


def approx_distinct_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the archive's daily and weekly distinct users, per antenna and network-wide."""
    return distinct_users(
        read_records(spark, snapshot), new_folder(spark, "user-sketches")
    )


def approx_bytes_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the p50, p90 and p99 record size for each app in the archive."""
    return size_quantiles(read_records(spark, snapshot))


def approx_heavy_hitters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the (user, app) pairs that account for at least 0.1% of the archive's bytes."""
    return heavy_hitters(read_records(spark, snapshot))
