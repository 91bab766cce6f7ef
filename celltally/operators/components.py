"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.joins import join_lookup
from celltally.storage.workspace import materialize


def symmetrise_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each (src, dst) edge and its reverse, scanning the edges only once."""
    endpoints = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(endpoints, *keep_cols)


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in `columns` using a (member, leader) mapping, keeping unmapped ids."""
    for column in columns:
        leaders = mapping.select("member", "leader").toDF(column, "_new")
        joined = join_lookup(df, leaders, [column], "left")
        df = joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
    return df


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its component's leader, treating (src, dst) edges as undirected."""
    labels = nodes.select("node", F.col("node").alias("label"))
    return materialize(relabel(labels, find_component_leaders(edges), "label"))


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return a (member, leader) row for each non-isolated node, with one leader per component.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain takes
    only O(log n) iterations, each on a smaller graph. On alternate iterations a node cannot select
    itself, which contracts all the leaves of a hub at once.
    """
    contractions = []
    for seed in count():
        edges = materialize(symmetrise_edges(edges.filter("src != dst")).distinct())
        if edges.isEmpty():
            break
        contractions.append(materialize(_select_leaders(edges, seed)))
        edges = relabel(edges.filter("src < dst"), contractions[-1], "src", "dst")
    # Compose the mappings from smallest to largest, so that the largest is joined only once.
    mapping = contractions.pop() if contractions else edges.toDF("member", "leader")
    for contraction in reversed(contractions):
        mapping = materialize(relabel(contraction, mapping, "leader"))
    return mapping


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    min_neighbour = F.min(build_sort_key("dst"))
    leader = (
        min_neighbour if seed % 2 else F.least(min_neighbour, build_sort_key("src"))
    )
    return edges.groupBy("src").agg(leader["node"]).toDF("member", "leader")
