"""Mobility reports based on the graph of handovers between antennas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero, all_not_null
from celltally.operators.communities import detect_communities
from celltally.operators.components import symmetrise_edges, connected_components
from celltally.operators.joins import join_lookup
from celltally.operators.movement import SIGHTING_COLUMNS, handovers
from celltally.operators.pagerank import pagerank
from celltally.sources.snapshot import read_records
from celltally.storage.workspace import materialize


def _antenna_nodes(records: DataFrame) -> DataFrame:
    sightings = records.filter(all_not_null(*SIGHTING_COLUMNS))
    return materialize(sightings.select(F.col("antenna_id").alias("node")).distinct())


def _handover_counts(records: DataFrame) -> DataFrame:
    counts = handovers(records).groupBy("from_antenna", "to_antenna").count()
    return materialize(counts.toDF("src", "dst", "weight"))


def _add_group_stats(labels: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node id (`least`) and `size` of its label group."""
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return join_lookup(labels, group_stats, ["label"]).select("node", "least", "size")


def neighbour_list(records: DataFrame) -> DataFrame:
    """Compute handovers, distinct users and outgoing handover share per directed antenna pair."""
    pairs = materialize(
        handovers(records)
        .groupBy("from_antenna", "to_antenna")
        .agg(F.count("*").alias("handovers"), F.count_distinct("id").alias("users"))
    )
    outgoing_totals = pairs.groupBy("from_antenna").agg(
        F.sum("handovers").alias("leaving")
    )
    share = (F.col("handovers") / F.col("leaving")).alias("share")
    return pairs.join(outgoing_totals, "from_antenna").select(*pairs.columns, share)


def coverage_islands(records: DataFrame, min_users: int = 2) -> DataFrame:
    """Find connected components of antennas linked by handovers from at least `min_users` users."""
    endpoints = ("from_antenna", "to_antenna")
    edges = (
        handovers(records)
        .groupBy(F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst"))
        .agg(F.count_distinct("id").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    components = _add_group_stats(connected_components(_antenna_nodes(records), edges))
    return components.toDF("antenna_id", "component", "component_size")


def centrality(records: DataFrame) -> DataFrame:
    """Compute each antenna's PageRank in the handover graph. Scores sum to 1."""
    return pagerank(_antenna_nodes(records), _handover_counts(records)).toDF(
        "antenna_id", "score"
    )


def tracking_areas(records: DataFrame) -> DataFrame:
    """Cluster antennas into connected communities so that most handovers stay within one."""
    undirected_edges = symmetrise_edges(_handover_counts(records), "weight")
    graph = undirected_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    degrees = undirected_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return (
        _add_group_stats(detect_communities(_antenna_nodes(records), graph))
        .join(degrees, "node", "left")
        .select("node", "least", or_zero("degree"))
        .toDF("antenna_id", "area", "handovers")
    )


def antenna_handovers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the archive's handover counts per antenna pair, for building neighbour lists."""
    return neighbour_list(read_records(spark, snapshot))


def antenna_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report continuous coverage areas as connected components of the archive's handover graph."""
    return coverage_islands(read_records(spark, snapshot))


def antenna_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report antenna centrality in the archive's handover graph, to prioritise maintenance."""
    return centrality(read_records(spark, snapshot))


def antenna_tracking_areas(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group the archive's antennas into tracking areas with few handovers between areas."""
    return tracking_areas(read_records(spark, snapshot))
