"""Antenna outage detection and user impact analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null
from celltally.functions.time import DAY, HOUR, add_seconds, slot
from celltally.operators.joins import fits_broadcast, join_lookup
from celltally.session import shuffle_partitions
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

_OUTAGE_KEY = ["antenna_id", "silent_since", "resumed_at"]
_VISIT_KEY = ["antenna_id", "id", "hour"]

# Caps the size of the broadcast bitmap, regardless of the number of keys.
_BITMAP_WORDS = 2**19


def outage_impact(records: DataFrame) -> DataFrame:
    """For each outage, count the users from the preceding 24 hours that other antennas served.

    An outage is a gap of over an hour in an antenna's records. It cannot fit within a clock hour,
    so outages, affected users and fallback antennas can be derived from visits, which are
    pre-aggregated to one row per antenna, user and hour.
    """
    valid_records = records.filter(all_not_null("timestamp", "antenna_id")).select(
        "id", "antenna_id", "timestamp", "bytes", slot("timestamp", HOUR).alias("hour")
    )
    time_bounds = F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    visits = materialize(
        valid_records.groupBy(*_VISIT_KEY).agg(
            *time_bounds, F.sum("bytes").alias("bytes")
        )
    )
    outages = materialize(_find_outages(visits))
    affected_users = materialize(_find_affected_users(outages, visits))
    displaced = materialize(_displaced_traffic(affected_users, visits, valid_records))

    user_counts = affected_users.groupBy(*_OUTAGE_KEY).agg(F.count("*").alias("users"))
    displaced_totals = displaced.groupBy(*_OUTAGE_KEY).agg(
        F.count_distinct("id").alias("displaced_users"),
        F.sum("bytes").alias("displaced_bytes"),
    )
    top_fallback = F.min_by("fallback", F.struct(-F.col("count"), "fallback")).alias(
        "fallback_antenna"
    )
    fallbacks = (
        displaced.groupBy(*_OUTAGE_KEY, "fallback")
        .count()
        .groupBy(*_OUTAGE_KEY)
        .agg(top_fallback)
    )
    for metrics in (user_counts, displaced_totals, fallbacks):
        outages = outages.join(metrics, _OUTAGE_KEY, "left")
    count_columns = ("users", "displaced_users", "displaced_bytes")
    return outages.withColumns({name: or_zero(name) for name in count_columns})


def _find_outages(visits: DataFrame) -> DataFrame:
    previous_timestamp = F.lag("last").over(
        Window.partitionBy("antenna_id").orderBy("hour")
    )
    return (
        visits.groupBy("antenna_id", "hour")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("antenna_id", previous_timestamp, "first")
        .toDF(*_OUTAGE_KEY)
        .filter(F.col("resumed_at") > add_seconds("silent_since", HOUR))
    )


def _find_affected_users(outages: DataFrame, visits: DataFrame) -> DataFrame:
    outage_day = slot("silent_since", DAY)
    outages_by_day = outages.withColumn(
        "day", F.explode(F.array(outage_day - 1, outage_day))
    )
    # Partition by user so the many repeated (outage, user) rows deduplicate without another shuffle.
    visits_by_user = visits.filter(all_not_null("id")).repartition(
        shuffle_partitions(visits.sparkSession), "id"
    )
    visits_by_day = visits_by_user.withColumn("day", slot("last", DAY))
    return (
        join_lookup(visits_by_day, outages_by_day, ["antenna_id", "day"])
        .filter(
            (F.col("last") > add_seconds("silent_since", -DAY))
            & F.expr("last <= silent_since")
        )
        .select(*_OUTAGE_KEY, "id")
        .distinct()
    )


def _displaced_traffic(
    affected_users: DataFrame, visits: DataFrame, valid_records: DataFrame
) -> DataFrame:
    """Sum each affected user's bytes per `fallback` antenna during each outage.

    Visits fully contained in an outage use their pre-aggregated totals. Individual records are
    needed only for visits that overlap the start or end of an outage.
    """
    during_outage = F.col("hour").between(
        slot("silent_since", HOUR), slot("resumed_at", HOUR)
    )
    affected_hours = affected_users.join(
        visits.select("id", "hour").distinct(), "id"
    ).filter(during_outage)
    fallback_visits = visits.withColumnRenamed("antenna_id", "fallback")
    overlapping_visits = materialize(
        _join_with_bitmap_filter(
            fallback_visits, materialize(affected_hours), ["id", "hour"]
        )
        .filter("fallback != antenna_id AND last > silent_since AND first < resumed_at")
        .withColumn("whole", F.expr("first > silent_since AND last < resumed_at"))
        .drop("first", "last")
    )
    boundary_visits = overlapping_visits.filter("NOT whole").drop("bytes", "whole")
    fallback_records = valid_records.withColumnRenamed("antenna_id", "fallback")
    boundary_records = _join_with_bitmap_filter(
        fallback_records, boundary_visits, ["id", "fallback", "hour"]
    )
    return (
        boundary_records.filter("timestamp > silent_since AND timestamp < resumed_at")
        .unionByName(overlapping_visits.filter("whole"), allowMissingColumns=True)
        .groupBy(*_OUTAGE_KEY, "id", "fallback")
        .agg(F.sum("bytes").alias("bytes"))
    )


def _join_with_bitmap_filter(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Run a selective join, dropping most unmatched facts before the shuffle with a hash bitmap.

    The filter is applied only if `lookup` is too large to broadcast and the bitmap is not.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS)).alias("word")
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    if not fits_broadcast(lookup) and fits_broadcast(bitmap):
        facts_with_bitmap = facts.select("*", word_index).join(
            F.broadcast(bitmap), "word"
        )
        facts = facts_with_bitmap.filter(F.getbit("bits", bit_index) == 1).select(
            *facts.columns
        )
    return join_lookup(facts, lookup, join_keys)


def antenna_outage_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's antenna outages with the users and bytes displaced to other antennas."""
    return outage_impact(read_records(spark, snapshot))
