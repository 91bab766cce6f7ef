"""Weighted PageRank with a guaranteed per-node error bound."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.storage.workspace import materialize

# Truncate lineage and check for convergence after this many iterations.
_STEPS_PER_CHECK = 7


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's `score` over (src, dst, weight) edges, within a relative `tolerance`.

    Dangling nodes distribute their score evenly across all nodes. This scales every score by the
    same factor, so it is omitted from the iteration and handled by normalising at the end.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    # Zero-weight self-loops keep every node in the aggregation without an outer join.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    links = materialize(
        edges.join(out_weights, "src").select("src", "dst", share).union(self_loops)
    )

    # If an unaccelerated step changes no score by more than a fraction e of the teleport term, each
    # score's relative error is at most e. Normalising can roughly double that.
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)
    # Over-relaxation (second-order Richardson iteration) needs a third of the iterations when
    # traffic is bidirectional. It hurts convergence on directed cycles, and is then disabled.
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    previous_delta = math.inf
    scores = nodes.select("node", F.lit(1.0), F.lit(1.0)).toDF(
        "src", "score", "previous"
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = _propagate_scores(scores, links, 1 - damping, relaxation)
        scores = materialize(scores)
        delta_expr = F.max(F.abs(F.col("plain") - F.col("previous")))
        delta, total = scores.agg(delta_expr, F.sum("plain")).first()
        if delta is None or delta <= convergence_threshold:
            return scores.select("src", F.col("plain") / total).toDF("node", "score")
        if delta > previous_delta * damping**_STEPS_PER_CHECK:
            relaxation = 1.0
        previous_delta = delta


def _propagate_scores(
    scores: DataFrame, links: DataFrame, teleport: float, relaxation: float
) -> DataFrame:
    """Run one iteration, returning the `plain` update, over-relaxed `score` and `previous` score."""

    def get_node_value(column: str) -> Column:
        return F.max(F.when(F.col("src") == F.col("dst"), F.col(column)))

    base_score = teleport + F.sum(F.col("score") * F.col("share"))
    return (
        links.join(scores, "src")
        .groupBy("dst")
        .agg(
            base_score,
            relaxation * base_score + (1 - relaxation) * get_node_value("previous"),
            get_node_value("score"),
        )
        .toDF("src", "plain", "score", "previous")
    )
