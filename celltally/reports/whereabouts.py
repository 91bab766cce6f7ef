"""User location reports: commuter flows and co-location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null, sum_or_zero
from celltally.functions.time import (
    DAY,
    MINUTE,
    hour_of_day,
    hour_start,
    slot,
    utc_date,
)
from celltally.operators.joins import join_lookup
from celltally.operators.movement import SIGHTING_COLUMNS
from celltally.operators.ordered import GlobalOrder
from celltally.session import shuffle_partitions
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# Inclusive UTC hour ranges used to infer work and home locations.
_WORK_HOURS = (9, 16)
_HOME_HOURS = (19, 6)
_FRIDAY = 4

# Time windows per span: one for each bit of a long bitmask.
_SPAN_WINDOWS = 64

# An antenna qualifies as a hub if its user count exceeds this in any one window.
_HUB_CROWD = 1000

# Target number of co-occurrences aggregated per task.
_MEETINGS_PER_BLOCK = 1_000_000


def commuters(records: DataFrame) -> DataFrame:
    """Count users per home and work antenna pair, inferring each from the hours spent there."""
    hour = hour_of_day()
    time_filters = {
        "home": (hour >= _HOME_HOURS[0]) | (hour <= _HOME_HOURS[1]),
        "work": hour.between(*_WORK_HOURS) & (F.weekday(utc_date()) <= _FRIDAY),
    }

    def most_visited_antenna(location: str) -> Column:
        sort_key = F.when(F.col(location) > 0, F.struct(-F.col(location), "antenna_id"))
        return F.min(sort_key)["antenna_id"].alias(f"{location}_antenna")

    flows = materialize(
        records.filter(
            all_not_null(*SIGHTING_COLUMNS)
            & (time_filters["home"] | time_filters["work"])
        )
        .select("id", "antenna_id", hour_start().alias("timestamp"))
        .distinct()
        .groupBy("id", "antenna_id")
        .agg(
            *(
                F.count_if(condition).alias(location)
                for location, condition in time_filters.items()
            )
        )
        .groupBy("id")
        .agg(*map(most_visited_antenna, time_filters))
        .filter(all_not_null("home_antenna", "work_antenna"))
        .groupBy("home_antenna", "work_antenna")
        .agg(F.count("*").alias("users"))
    )
    resident_counts = flows.groupBy("home_antenna").agg(
        F.sum("users").alias("residents")
    )
    share = (F.col("users") / F.col("residents")).alias("share")
    return flows.join(resident_counts, "home_antenna").select(*flows.columns, share)


def companions(records: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Find user pairs that co-occur in a time window at two or more antennas, on two or more days.

    A qualifying pair must co-occur somewhere other than the busiest antenna of both users. Users
    with the same hub are therefore not paired there, which avoids quadratic pair generation at
    hubs. Their hub co-occurrences are added afterwards, only for candidate pairs found elsewhere.
    Users and antennas are encoded as integer indices until the pairs are known.
    """
    stays = _build_stays(records, seconds)
    moving_users = _index_moving_users(stays)
    visits = join_lookup(stays, moving_users.select("id", "person", "hub"))
    at_hub = F.col("antenna").eqNullSafe(F.col("hub")).alias("at_hub")
    presences = _explode_windows(
        visits.select("person", "antenna", "span", "windows", at_hub), "antenna"
    )

    meets_thresholds = (F.col("antennas") >= 2) & (F.size("days") >= 2)
    both_have_hubs = F.col("other") > moving_users.filter(F.isnull("hub")).count()
    pairs = materialize(
        _count_meetings(presences, seconds).filter(meets_thresholds | both_have_hubs)
    )
    if not pairs.filter(both_have_hubs).isEmpty():
        hub_pairs = _add_hub_meetings(pairs.filter(both_have_hubs), presences, seconds)
        pairs = pairs.filter(~both_have_hubs).union(
            materialize(hub_pairs.filter(meets_thresholds))
        )

    user_lookup = moving_users.select("person", "id", "presences")
    pairs_with_ids = join_lookup(pairs, user_lookup, ["person"])
    pairs_with_ids = join_lookup(
        pairs_with_ids,
        user_lookup.toDF("other", "other_id", "other_presences"),
        ["other"],
    )
    union_size = F.col("presences") + F.col("other_presences") - F.col("meetings")
    return pairs_with_ids.select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        "meetings",
        "antennas",
        F.size("days").cast("long").alias("days"),
        (F.col("meetings") / union_size).alias("overlap"),
    )


def _build_stays(records: DataFrame, seconds: int) -> DataFrame:
    """Build a bitmask of active `windows` per user, antenna and span.

    `crowd` is the antenna's peak user count in any one window.
    """
    window = slot("timestamp", seconds)
    bit_index = F.pmod(window, F.lit(_SPAN_WINDOWS)).cast("int")
    stays = materialize(
        records.filter(all_not_null(*SIGHTING_COLUMNS))
        .groupBy("id", "antenna_id", F.floor(window / _SPAN_WINDOWS).alias("span"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            ).alias("windows")
        )
    )
    by_window = _explode_windows(stays.drop("id"), "antenna_id").groupBy(
        "antenna_id", "span", "window"
    )
    peak_user_counts = (
        by_window.count().groupBy("antenna_id").agg(F.max("count").alias("crowd"))
    )
    antennas = _add_row_number(peak_user_counts, "antenna", "antenna_id")
    return join_lookup(stays, antennas, ["antenna_id"]).drop("antenna_id")


def _index_moving_users(stays: DataFrame) -> DataFrame:
    """Assign a `person` index to each user seen at more than one antenna.

    Users without a `hub` come first, followed by the rest grouped by hub.
    """
    busiest_antenna = F.max_by("antenna", F.struct("crowd", "antenna"))
    moving_users = (
        stays.groupBy("id")
        .agg(
            F.max("crowd").alias("crowd"),
            F.when(F.max("crowd") > _HUB_CROWD, busiest_antenna).alias("hub"),
            F.sum(F.bit_count("windows")).alias("presences"),
            (F.min("antenna") != F.max("antenna")).alias("moves"),
        )
        .filter("moves")
        .drop("moves")
    )
    return _add_row_number(moving_users, "person", "crowd", "hub", "id")


def _add_row_number(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    global_order = GlobalOrder(df, *order_by)
    row_number, _ = global_order.running_sum(F.lit(1))
    return materialize(global_order.rows.select(*df.columns, row_number.alias(name)))


def _explode_windows(stays: DataFrame, antenna_column: str) -> DataFrame:
    """Explode each stay's bitmask into one row per `window`, partitioned by antenna and span."""
    return (
        stays.repartition(
            shuffle_partitions(stays.sparkSession), antenna_column, "span"
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_SPAN_WINDOWS - 1))))
        .filter(F.getbit("windows", "bit") == 1)
        .withColumn("window", F.col("span") * _SPAN_WINDOWS + F.col("bit"))
    )


def _count_meetings(presences: DataFrame, seconds: int) -> DataFrame:
    """Count co-occurrences of each `person` with each lower-indexed `other`, except at a shared hub.

    Co-occurrences grow quadratically with the users in a window, so they are never shuffled.
    Instead, the user list (`roster`) of each antenna and window is shuffled once to each `block`
    with users in it, and pairs are generated there. Users at their own hub have the lowest indices
    in the list and are `skipped` on the `person` side of a pair.
    """
    user_lists = materialize(
        presences.groupBy("window", "antenna", "span")
        .agg(
            F.sort_array(F.collect_list("person")).alias("roster"),
            F.greatest(F.count_if("at_hub"), F.lit(1)).cast("int").alias("skipped"),
        )
        .filter(F.size("roster") > F.col("skipped"))
        .drop("span")
    )
    num_users = F.size("roster")
    num_skipped = F.col("skipped")
    estimated_pairs = user_lists.agg(
        sum_or_zero((num_users**2 - num_skipped**2) / 2)
    ).first()[0]
    parallelism = presences.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, int(estimated_pairs / _MEETINGS_PER_BLOCK) + 1)
    reversed_users = F.slice(F.reverse("roster"), 1, num_users - num_skipped)
    prefix_length = (
        num_users + 1 - F.array_position("blocks", F.col("block")).cast("int")
    )
    return (
        user_lists.withColumn(
            "blocks",
            F.transform(reversed_users, lambda user: (user % num_blocks).cast("int")),
        )
        .withColumn("block", F.explode(F.array_distinct("blocks")))
        .select(
            "block",
            "antenna",
            "window",
            num_skipped,
            F.slice("roster", 1, prefix_length).alias("roster"),
        )
        .repartitionById(num_blocks, "block")
        .select("*", F.posexplode("roster").alias("place", "person"))
        .filter(
            (F.col("place") >= num_skipped)
            & (F.col("person") % num_blocks == F.col("block"))
        )
        .withColumn("other", F.explode(F.slice("roster", 1, F.col("place"))))
        .groupBy("person", "other", "block")
        .agg(
            F.count("*").alias("meetings"),
            F.size(F.collect_set("antenna")).cast("long").alias("antennas"),
            F.collect_set(_day(F.col("window"), seconds)).alias("days"),
        )
        .drop("block")
    )


def _add_hub_meetings(
    pairs: DataFrame, presences: DataFrame, seconds: int
) -> DataFrame:
    by_user = presences.filter("at_hub").groupBy(
        "person", F.col("antenna").alias("hub")
    )
    hub_visits = materialize(by_user.agg(F.collect_list("window").alias("visits")))
    same_hub = F.col("hub") == F.col("other_hub")
    shared_windows = F.when(
        same_hub, F.array_intersect("visits", "other_visits")
    ).otherwise(F.array())
    updated_metrics = {
        "meetings": F.col("meetings") + F.size("shared"),
        "antennas": F.col("antennas") + F.least(F.size("shared"), F.lit(1)),
        "days": F.array_union(
            "days", F.transform("shared", lambda window: _day(window, seconds))
        ),
    }
    return (
        pairs.join(hub_visits, "person")
        .join(hub_visits.toDF("other", "other_hub", "other_visits"), "other")
        .withColumn("shared", shared_windows)
        .withColumns(updated_metrics)
        .select(*pairs.columns)
    )


def _day(window: Column, seconds: int) -> Column:
    return F.floor(window * seconds / DAY)


def commuter_flows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's user counts by home and work antenna."""
    return commuters(read_records(spark, snapshot))


def co_moving_users(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report repeatedly co-located user pairs in the archive, such as devices carried together."""
    return companions(read_records(spark, snapshot))
