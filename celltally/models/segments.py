"""User segmentation by hourly activity profile."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.time import hour_of_day
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import cached, materialize

_HOURS = range(24)


def build_daily_profiles(records: DataFrame) -> DataFrame:
    """Return each user's record count and `profile`, the fraction of records per hour of day."""
    shares = (F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS)
    return (
        records.filter(all_not_null("id", "timestamp"))
        .withColumn("hour", hour_of_day())
        .groupBy("id")
        .agg(F.count("*").alias("records"), F.array(*shares).alias("profile"))
    )


def segment_users(
    records: DataFrame, segments: int = 5, attempts: int = 6
) -> DataFrame:
    """Return each user's k-means `segment` and `distance` to the segment's centroid.

    k-means finds only a local optimum, so several seeds run in parallel and the best model is kept.
    """
    profiles = materialize(build_daily_profiles(records))
    # Collecting `segments + 1` distinct profiles is enough to tell whether clustering is needed.
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(segments + 1)
    )
    if len(distinct_profiles) <= segments:
        index = (
            F.array_position(
                F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
            )
            - 1
        )
        assignments = profiles.withColumns(
            {"segment": index.cast("int"), "distance": F.lit(0.0)}
        )
    else:
        with cached(
            profiles.withColumn("features", array_to_vector("profile"))
        ) as features_df:
            model = _fit_best_model(features_df, segments, attempts)
            clustered = materialize(model.transform(features_df).drop("features"))
        assignments = _fill_empty_segments(clustered, segments)
    return assignments.select("id", "records", "segment", "distance")


def _fit_best_model(
    features_df: DataFrame, segments: int, attempts: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=segments, seed=seed, initSteps=4, maxIter=50, tol=1e-3)
        return kmeans.setPredictionCol("segment").fit(features_df)

    with ThreadPoolExecutor(attempts) as pool:
        return min(
            pool.map(fit, range(attempts)), key=lambda model: model.summary.trainingCost
        )


def _with_distance(assignments: DataFrame) -> DataFrame:
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("segment").agg(mean.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(F.broadcast(centroids), "segment")
    return joined.withColumn("distance", distance)


def _fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Fill each empty segment by reassigning the profile farthest from its current centroid."""
    used_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(segments)) - used_segments):
        farthest = _with_distance(assignments).orderBy(F.desc("distance"), "id").first()
        is_farthest = F.col("profile") == F.lit(farthest.profile)
        assignments = assignments.withColumn(
            "segment", F.when(is_farthest, empty_segment).otherwise(F.col("segment"))
        )
    return _with_distance(assignments)


def user_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster the snapshot's users into five segments by hourly activity profile."""
    return segment_users(read_records(spark, snapshot))
