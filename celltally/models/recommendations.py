"""App recommendations using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null
from celltally.functions.time import utc_date
from celltally.models.training import DEFAULT_CUTOFF
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import GlobalOrder
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize

# Approximate maximum number of users scored per task.
_BLOCK_USERS = 2000


def recommend_apps(
    records: DataFrame, cutoff: date = DEFAULT_CUTOFF, places: int = 5
) -> DataFrame:
    """Rank the apps each user had not used before `cutoff`, and flag those `adopted` since.

    An app's score is the sum of its affinities to the user's apps, weighted by the user's
    preference for each. The most popular apps fill any remaining positions.
    """
    before_cutoff = utc_date() < F.lit(cutoff)
    usage = materialize(
        records.filter(all_not_null("timestamp", "id", "app"))
        .groupBy("id", "app")
        .agg(
            F.log1p(F.count_if(before_cutoff)).alias("weight"),
            F.bool_or(~before_cutoff).alias("adopted"),
        )
    )
    history = usage.filter("weight > 0")
    users = materialize(
        history.groupBy("id").agg(
            F.sum("weight").alias("total"), F.count("*").alias("used_apps")
        )
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    preferences = materialize(history.join(users, "id").select("id", "app", share))
    liked_apps = preferences.toDF("id", "liked", "liking")

    affinities = materialize(_find_related_apps(liked_apps, preferences))
    user_apps = usage.unionByName(
        _find_popular_apps(preferences, users, places), allowMissingColumns=True
    )
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, users.count() // _BLOCK_USERS + 1)
    user_window = Window.partitionBy("id", "block")
    rank_window = user_window.orderBy(F.desc("score"), F.asc_nulls_last("rank"), "app")
    return (
        _scores(liked_apps, affinities, user_apps, num_blocks)
        .filter(
            (or_zero("weight") == 0) & (all_not_null("score") | all_not_null("rank"))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(users, "id")
        .select("id", "place", "app", "used_apps", "adopted")
        .fillna({"adopted": False})
    )


def _scores(
    liked_apps: DataFrame, affinities: DataFrame, user_apps: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute each user's `score` for every related app, merged with the `user_apps` attributes.

    There are roughly users x apps scores, so they are never shuffled. Each app's list of related
    apps is sent once to each `block` of users and exploded only after repartitioning.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias("block")
    app_users = F.collect_list(F.struct(F.col("id").alias("fan"), "liking")).alias(
        "fans"
    )
    related_apps = F.collect_list(
        F.struct(F.col("app").alias("other"), "affinity")
    ).alias("others")
    return (
        liked_apps.groupBy(block, "liked")
        .agg(app_users)
        .join(affinities.groupBy("liked").agg(related_apps).hint("merge"), "liked")
        .unionByName(user_apps.select("*", block), allowMissingColumns=True)
        .repartitionById(num_blocks, "block")
        .select("*", F.inline_outer("fans"))
        .select("*", F.inline_outer("others"))
        .withColumns({"id": F.coalesce("id", "fan"), "app": F.coalesce("app", "other")})
        .groupBy("id", "block", "app")
        .agg(
            F.round(F.sum(F.col("liking") * F.col("affinity")), 12).alias("score"),
            *(F.max(name).alias(name) for name in ("rank", "weight", "adopted")),
        )
    )


def _find_related_apps(liked_apps: DataFrame, preferences: DataFrame) -> DataFrame:
    """Compute `affinity`: the weighted mean share of each `app` among users of a `liked` app.

    Smoothing shrinks the affinity towards zero when the liked app has few users.
    """
    smoothed_totals = liked_apps.groupBy("liked").agg(
        (F.sum("liking") + 0.5).alias("fans")
    )
    return (
        liked_apps.join(preferences, "id")
        .filter("liked != app")
        .groupBy("liked", "app")
        .agg(F.sum(F.col("liking") * F.col("share")).alias("together"))
        .join(smoothed_totals, "liked")
        .select("liked", "app", (F.col("together") / F.col("fans")).alias("affinity"))
    )


def _find_popular_apps(
    preferences: DataFrame, users: DataFrame, places: int
) -> DataFrame:
    """Return enough of the most popular apps per user to include `places` they have not used."""
    popularity = GlobalOrder(preferences.groupBy("app").count(), F.desc("count"), "app")
    ranked = popularity.rows.select(
        "app", popularity.running_sum(F.lit(1))[0].alias("rank")
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("used_apps") + places)).alias("rank")
    return join_lookup(users.select("id", ranks), ranked, ["rank"])


def app_recommendations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recommend five new apps per user in the snapshot, and flag those the user later adopted."""
    return recommend_apps(read_records(spark, snapshot))
