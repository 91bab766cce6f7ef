"""Louvain community detection (Blondel et al., 2008), implemented with joins and aggregations.

Graphs are (src, dst, weight) edge lists that contain each undirected edge in both directions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.components import connected_components, relabel
from celltally.storage.workspace import materialize

# Minimum potential modularity gain to keep iterating on a level. Starting a level requires only a
# quarter of this.
_MIN_MODULARITY_GAIN = 0.02
# Simultaneous moves can cancel out, so a level also stops after this many iterations without
# improving on the best modularity.
_MAX_STALLED_ITERATIONS = 2


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` the `label` of a connected community, optimising for modularity."""
    edges = materialize(edges)
    total_weight = edges.agg(F.sum("weight")).first()[0]
    labels = nodes.select(F.col("node").alias("member"), F.col("node").alias("leader"))
    level_edges = edges
    while (
        total_weight
        and (merges := _find_best_merges(level_edges, float(total_weight))) is not None
    ):
        labels = relabel(labels, merges, "leader")
        grouped_edges = relabel(level_edges, merges, "src", "dst").groupBy("src", "dst")
        level_edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
    # Moving a node can disconnect its old community. Splitting that community into connected
    # components never lowers modularity.
    endpoints = edges.select(
        "src", "dst", F.col("src").alias("here"), F.col("dst").alias("there")
    )
    internal_edges = relabel(endpoints, materialize(labels), "here", "there").filter(
        "here = there"
    )
    return connected_components(nodes, internal_edges)


def _find_best_merges(edges: DataFrame, total_weight: float) -> DataFrame | None:
    """Run the local moving phase; return the best (member, leader) mapping, or None if no gain."""
    members = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    members = members.withColumn("community", F.col("src"))
    # A zero-weight self-loop keeps a node's own community a candidate even with no neighbour in it.
    links = materialize(
        edges.filter("src != dst").union(members.select("src", "src", F.lit(0)))
    )
    best_merges = None
    best_modularity = None
    best_iteration = 0
    for iteration in count():
        moves = materialize(_score_moves(links, members, total_weight))
        modularity, potential_gain = moves.agg(
            F.sum("modularity"), F.sum("gain")
        ).first()
        if best_modularity is None or modularity > best_modularity + 1e-9:
            best_modularity = modularity
            best_iteration = iteration
            best_merges = (
                moves.select("src", "community").toDF("member", "leader")
                if iteration
                else None
            )
        min_gain = _MIN_MODULARITY_GAIN if best_iteration else _MIN_MODULARITY_GAIN / 4
        if (
            potential_gain < min_gain
            or iteration - best_iteration >= _MAX_STALLED_ITERATIONS
        ):
            return best_merges
        # Alternate between moves to larger communities and moves to smaller ones, so that two
        # nodes cannot simply swap communities.
        can_move = F.col("is_upward") == (iteration % 2 == 0)
        new_community = F.when(can_move, F.col("target")).otherwise(F.col("community"))
        members = moves.select("src", "degree", new_community.alias("community"))


def _score_moves(
    links: DataFrame, members: DataFrame, total_weight: float
) -> DataFrame:
    """Compute each node's modularity contribution, best `target` community and resulting `gain`."""
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    members = members.join(volumes, "community").select(
        "src", "degree", "community", "volume"
    )
    targets = members.drop("degree").toDF("dst", "target", "target_volume")

    is_current = F.col("target") == F.col("community")
    degree_share = F.col("degree") / total_weight
    volume_without_node = F.col("target_volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = F.col("weight") - degree_share * volume_without_node
    best_move = F.max(
        F.struct(
            score.alias("appeal"),
            is_current,
            _community_sort_key("target_volume", "target"),
        )
    )
    current_score = F.max(F.when(is_current, score))
    return (
        links.join(targets, "dst")
        .groupBy("src", "target", "target_volume")
        .agg(F.sum("weight").alias("weight"))
        .join(members, "src")
        .groupBy(*members.columns)
        .agg(
            (current_score / total_weight).alias("modularity"),
            (2 * (best_move["appeal"] - current_score) / total_weight).alias("gain"),
            best_move["rank"]["label"].alias("target"),
            (best_move["rank"] > _community_sort_key("volume", "community")).alias(
                "is_upward"
            ),
        )
    )


def _community_sort_key(volume: str, label: str) -> Column:
    """Build a key that sorts communities by volume, with a deterministic hash tie-breaker."""
    return F.struct(
        F.col(volume).alias("volume"),
        F.xxhash64(label).alias("hash"),
        F.col(label).alias("label"),
    ).alias("rank")
