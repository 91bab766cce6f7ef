"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, WWW 2011).

Identical vectors are deduplicated into one node. Each node keeps a list of its nearest known
neighbours, and each pass compares a node's neighbours with each other. A list that fills up with
links (pairs that meet the cosine threshold) is enlarged. A list that is full at its maximum size is
saturated and can't hold all of its node's links, so those are counted exactly. By the triangle
inequality, nodes near the centroid of their component are all linked to each other. For the
remaining pairs, a tiled cross join compares saturated nodes with every node, in any component,
that can't be pruned using their centroid and radius.
"""

import math
import warnings
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import ceil_div, or_zero, sum_or_zero
from celltally.llm.corpus import read_embeddings
from celltally.llm.tasks import map_batches
from celltally.llm.tiles import assign_cross_join_tiles, gather_tiles
from celltally.llm.vector_blocks import (
    NNDescentConfig,
    hyperplane_codes,
    pairs_over_bar,
)
from celltally.operators.components import (
    symmetrise_edges,
    find_component_leaders,
    relabel,
)
from celltally.operators.joins import join_lookup, salted_join
from celltally.storage.workspace import materialize

_DIGEST_COLUMNS = ("draw", "second_hash")
_TILE_VECTORS = 1024
_FLOAT_MARGIN = 1e-9
# An angle near zero has only half as many accurate digits as its cosine.
_ANGLE_MARGIN = math.sqrt(_FLOAT_MARGIN)
# Sentinel thresholds: `_OPEN` accepts every cosine and `_CLOSED` accepts none.
_OPEN, _CLOSED = -2.0, 2.0


def group_similar_vectors(
    df: DataFrame,
    block_col: str | None = "label",
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link and group rows whose `embedding`s meet a cosine threshold, in double precision.

    Return one row per input row: `vec_id`, its `n_links` to other rows, the smallest id in its
    group as `component_id`, whether that is its own id (`kept`), and the search's `audited_recall`.
    Recall is estimated separately for saturated and unsaturated nodes, and the lower is reported.

    Rows are compared only if their vectors have the same dimension and they share a non-null
    blocking key, `block_col`. Null vectors, zero vectors and vectors with null or non-finite
    elements are never linked. Duplicate rows are linked to each other. Rows with a null id are
    compared as usual, but `component_id` is null only if every id in the group is null.
    """
    vector = F.col("embedding")
    label = F.col(block_col) if block_col else F.lit(0)
    is_finite = F.forall(vector, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    hashes = (
        F.xxhash64(F.lit(name), label, vector, is_valid).alias(name)
        for name in _DIGEST_COLUMNS
    )
    space = F.when(is_valid, F.xxhash64(label, F.size(vector))).alias("space")
    keyed = df.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), space, *hashes
    )
    nodes = materialize(
        keyed.filter("space IS NOT NULL")
        .groupBy("space", *_DIGEST_COLUMNS)
        .agg(F.count("*"), F.min("vec_id"), F.first("vector"))
        .toDF("space", *_DIGEST_COLUMNS, "copies", "least_id", "vector")
        .withColumn("node", F.monotonically_increasing_id())
    )
    knn, edges, ground_truth = _run_nn_descent(nodes, descent)

    grouped = nodes.drop("vector").withColumn("group", F.col("node"))
    grouped = materialize(relabel(grouped, find_component_leaders(edges), "group"))
    counts, edges = _count_links(nodes, grouped, knn, descent)
    recall = _estimate_final_recall(counts, ground_truth)
    if edges is not None:
        grouped = materialize(relabel(grouped, find_component_leaders(edges), "group"))
        saturated = nodes.join(_get_saturated_nodes(knn, descent), "node")
        recall = min(
            recall,
            _estimate_final_recall(
                counts, _sample_ground_truth(nodes, saturated, descent)
            ),
        )
    if recall < descent.recall:
        warnings.warn(
            f"the audited recall is only {recall:.3f}; allow more passes or trees"
        )

    component_ids = grouped.groupBy("group").agg(F.min("least_id").alias("component"))
    results = (
        salted_join(grouped, component_ids, ["group"])
        .join(counts, "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            "component",
            (or_zero("links") + F.col("copies") - 1).alias("links"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return salted_join(
        keyed.select("vec_id", *_DIGEST_COLUMNS), results, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        or_zero("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _run_nn_descent(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the final k-NN graph, edges spanning all links found, and the sampled ground truth.

    Convergence is measured on unsaturated neighbour lists only. Saturated lists can't improve with
    another pass, and one large group of them would mask the links that are still missing.
    """
    candidates = _score_candidates(
        _build_projection_leaves(nodes, descent, 0),
        nodes.withColumn("bar", F.lit(_OPEN)),
        descent,
    )
    knn = _select_top_neighbours(candidates.withColumn("new", F.lit(True)), descent)
    history = [candidates]
    ground_truth = _sample_ground_truth(
        nodes, nodes.join(_get_saturated_nodes(knn, descent), "node", "anti"), descent
    )
    _, recall = _measure_convergence(knn, ground_truth, descent)
    for iteration in range(1, descent.max_passes + 1):
        groups = _build_neighbourhoods(knn, descent)
        if recall < descent.recall:
            groups = groups.unionByName(
                _build_projection_leaves(nodes, descent, iteration)
            )
        history.append(
            _score_candidates(
                groups, _with_entry_thresholds(nodes, knn, descent), descent
            )
        )
        existing = knn.select("src", "dst", "cosine", F.lit(False).alias("new"))
        knn = _select_top_neighbours(
            existing.union(history[-1].withColumn("new", F.lit(True))), descent
        )
        saturated = _get_saturated_nodes(knn, descent)
        if not saturated.join(
            F.broadcast(ground_truth), F.col("node") == F.col("src"), "semi"
        ).isEmpty():
            ground_truth = _sample_ground_truth(
                nodes, nodes.join(saturated, "node", "anti"), descent
            )
        update_rate, recall = _measure_convergence(knn, ground_truth, descent)
        if recall >= descent.recall and update_rate <= descent.tolerance:
            break
    edges = (
        reduce(DataFrame.union, history).filter("cosine IS NULL").select("src", "dst")
    )
    return knn, edges, ground_truth


def _build_projection_leaves(
    nodes: DataFrame, descent: NNDescentConfig, iteration: int
) -> DataFrame:
    """Bucket nodes into leaves by hyperplane code, splitting oversized leaves into tiles."""
    depth = F.greatest(F.ceil(F.log2(F.count("*") / descent.leaf_size)), F.lit(0))
    spaces = materialize(
        nodes.groupBy("space").agg(F.pow(2, depth).cast("long").alias("leaves"))
    )
    trees = range(iteration * descent.trees, (iteration + 1) * descent.trees)
    vectors = nodes.select("node", "vector", F.size("vector").alias("dimensions"))
    codes = map_batches(
        vectors, partial(hyperplane_codes, trees), "node long, tree long, code long"
    )
    leaf = F.xxhash64("space", "tree", F.col("code") % F.col("leaves")).alias("group")
    assignments = materialize(
        join_lookup(nodes.select("node", "space", "draw"), spaces, ["space"])
        .join(codes, "node")
        .select(leaf, "node", F.xxhash64("draw", "tree").alias("draw"))
    )
    num_tiles = ceil_div(F.count("*"), 4 * descent.leaf_size).alias("pieces")
    oversized = materialize(
        assignments.groupBy("group").agg(num_tiles).filter("pieces > 1")
    )
    tile = or_zero(F.pmod("draw", "pieces")).alias("tile")
    return join_lookup(assignments, oversized, ["group"], "left").select(
        "group", tile, "node"
    )


def _build_neighbourhoods(knn: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Group each node with its neighbours and nearest reverse neighbours, if any of them is new."""
    by_similarity = Window.partitionBy("dst").orderBy(F.desc("cosine"), "src")
    ranked = knn.withColumn("rank", F.row_number().over(by_similarity))
    reverse_knn = ranked.filter(F.col("rank") <= descent.neighbours).select(
        "dst", "src", "new"
    )
    return (
        knn.select(F.col("src").alias("group"), "dst", "new")
        .union(reverse_knn)
        .groupBy("group")
        .agg(F.collect_set("dst").alias("others"), F.bool_or("new").alias("changed"))
        .filter("changed")
        .select(
            "group",
            F.lit(0).cast("long"),
            F.explode(F.array_append("others", F.col("group"))),
        )
        .toDF("group", "tile", "node")
    )


def _with_entry_thresholds(
    nodes: DataFrame, knn: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Add `bar`, the cosine a candidate must exceed to enter each node's neighbour list."""
    threshold = F.when(F.max("links") >= descent.max_neighbours, _CLOSED)
    threshold = threshold.when(F.count("*") >= F.max("room"), F.min("cosine"))
    thresholds = knn.groupBy(F.col("src").alias("node")).agg(threshold.alias("bar"))
    return nodes.join(thresholds, "node", "left").fillna({"bar": _OPEN})


def _score_candidates(
    groups: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    members = salted_join(
        materialize(groups), nodes.select("node", "vector", "bar"), ["node"]
    )
    schema = "src long, dst long, cosine double"
    return materialize(map_batches(gather_tiles(members), descent.propose, schema))


def _select_top_neighbours(
    candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Keep each node's top neighbours, with its link count (`links`) and list capacity (`room`)."""
    by_src = Window.partitionBy("src")
    num_links = F.count_if(F.col("cosine") >= descent.threshold).over(by_src)
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 1) / descent.neighbours)), F.lit(0)
    )
    capacity = F.least(
        descent.neighbours * F.pow(2, doublings), F.lit(descent.max_neighbours)
    )
    return materialize(
        candidates.filter("cosine IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("new").alias("new"))
        .withColumn(
            "rank", F.row_number().over(by_src.orderBy(F.desc("cosine"), "dst"))
        )
        .filter(F.col("rank") <= descent.max_neighbours)
        .withColumn("links", num_links)
        .withColumn("room", capacity.cast("int"))
        .filter("rank <= room")
    )


def _sample_ground_truth(
    nodes: DataFrame, pool: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute exact link counts, in nodes (`due`) and rows (`due_rows`), for a sample of `pool`.

    Sampled nodes with no links are omitted.
    """
    vectors = nodes.select("space", "node", "copies", "vector")
    sample = (
        pool.orderBy("draw")
        .limit(descent.audit_size)
        .select(*vectors.columns)
        .toArrow()
    )
    schema = "src long, due long, due_rows long"
    counts = map_batches(vectors, partial(descent.count_true_links, sample), schema)
    totals = counts.filter("due > 0").groupBy("src").sum("due", "due_rows")
    return materialize(totals.toDF(*counts.columns))


def _measure_convergence(
    knn: DataFrame, ground_truth: DataFrame, descent: NNDescentConfig
) -> tuple[float, float]:
    """Return the fraction of new links and the mean sampled recall for unsaturated nodes.

    The ground truth has at most one row per sampled node, which bounds the broadcast size.
    """
    links = _get_unsaturated_links(knn, descent).join(
        F.broadcast(ground_truth), "src", "left"
    )
    totals = links.agg(F.count("*"), F.count_if("new"), sum_or_zero(1 / F.col("due")))
    num_links, num_new, recall_sum = totals.first()
    sample_size = ground_truth.count()
    return num_new / max(num_links, 1), (
        round(recall_sum / sample_size, 6) if sample_size else 1.0
    )


def _estimate_final_recall(counts: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean ratio of reported links to true links over the sampled nodes."""
    sampled = counts.join(
        F.broadcast(ground_truth.withColumnRenamed("src", "node")), "node"
    )
    (recall_sum,) = sampled.agg(sum_or_zero(F.col("links") / F.col("due_rows"))).first()
    sample_size = ground_truth.count()
    return round(recall_sum / sample_size, 6) if sample_size else 1.0


def _get_saturated_nodes(knn: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the nodes whose neighbour lists hold the maximum number of links."""
    is_saturated = F.col("links") >= descent.max_neighbours
    return knn.filter(is_saturated & (F.col("rank") == 1)).select(
        F.col("src").alias("node")
    )


def _get_unsaturated_links(knn: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the links in unsaturated neighbour lists."""
    is_unsaturated = F.col("links") < descent.max_neighbours
    return knn.filter(is_unsaturated & (F.col("cosine") >= descent.threshold))


def _count_links(
    nodes: DataFrame, grouped: DataFrame, knn: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return each node's count of linked rows in other nodes, and any new edges between groups.

    Links with a saturated endpoint are counted exactly. Only the rest come from the k-NN graph.
    """
    saturated = _get_saturated_nodes(knn, descent)
    unsaturated = grouped.join(saturated, "node", "anti").select(
        F.col("node").alias("dst"), "copies"
    )
    links = _get_unsaturated_links(knn, descent).select("src", "dst")
    unsaturated_pairs = materialize(
        symmetrise_edges(salted_join(links, unsaturated, ["dst"])).distinct()
    )
    counts = salted_join(unsaturated_pairs, unsaturated, ["dst"]).selectExpr(
        "src AS node", "copies AS links"
    )
    edges = None
    if not saturated.isEmpty():
        exact_counts = _count_saturated_links(
            nodes, grouped.join(saturated, "node"), descent
        )
        counts = counts.union(exact_counts.select("node", "links"))
        external_links = (
            exact_counts.filter("visitor")
            .select("node", F.col("group").alias("src"))
            .distinct()
        )
        edges = external_links.join(grouped, "node").select(
            "src", F.col("group").alias("dst")
        )
    return materialize(counts.groupBy("node").agg(F.sum("links").alias("links"))), edges


def _count_saturated_links(
    nodes: DataFrame, saturated: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Count each `node`'s `links` that involve the saturated nodes of a `group`.

    `visitor` flags a node that is linked to those saturated nodes but is not one of them.
    """
    saturated = materialize(saturated.join(nodes.select("node", "vector"), "node"))
    saturated, balls = _compute_cores_and_balls(saturated, descent.threshold)
    memberships = saturated.select("node", F.col("group").alias("home"), "in_core")
    vectors = nodes.select("node", "copies", "vector").join(memberships, "node", "left")
    is_member = F.col("home").eqNullSafe(F.col("group"))
    candidates = materialize(
        salted_join(_find_ball_candidates(nodes, balls), vectors, ["node"]).select(
            "group",
            "node",
            "copies",
            "vector",
            (~is_member).alias("visitor"),
            (is_member & F.col("in_core")).alias("in_core"),
            F.col("home").isNotNull().alias("saturated"),
        )
    )
    tiles = gather_tiles(
        assign_cross_join_tiles(
            candidates, ~F.col("in_core"), ~F.col("visitor"), _TILE_VECTORS
        )
    )
    schema = "group long, node long, visitor boolean, links long"

    core = saturated.filter("in_core")
    core_sizes = core.groupBy("group").agg(F.sum("copies").alias("rows"))
    core_links = salted_join(core, core_sizes, ["group"])
    core_links = core_links.selectExpr("group", "node", "false", "rows - copies")
    return materialize(
        map_batches(tiles, descent.count_links, schema).union(core_links)
    )


def _find_ball_candidates(nodes: DataFrame, balls: DataFrame) -> DataFrame:
    """Pair each `group` with every `node` in its space that could link to its saturated nodes."""
    centroids = balls.selectExpr(
        "space AS group", "group AS node", "centre AS vector", "bar"
    )
    vector = F.col("vector").cast("array<double>")
    combined = centroids.union(nodes.select("space", "node", vector, F.lit(_CLOSED)))
    is_centroid = F.col("bar") < _CLOSED
    tiles = gather_tiles(
        assign_cross_join_tiles(combined, is_centroid, ~is_centroid, _TILE_VECTORS)
    )
    return materialize(map_batches(tiles, pairs_over_bar, "group long, node long"))


def _compute_cores_and_balls(
    saturated: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Flag nodes within half the threshold angle of their group's centroid as `in_core`.

    Also return each group's bounding ball: its centroid (`centre`) and the minimum cosine with the
    centroid (`bar`) that a vector needs in order to link to any of these nodes.
    """
    vector = F.col("vector").cast("array<double>")
    scale = F.greatest(F.array_max(vector), -F.array_min(vector))
    scaled = saturated.withColumn("scale", scale).withColumn(
        "vector", F.transform(vector, lambda x: x / F.col("scale"))
    )
    # If the vectors cancel out, fall back to an arbitrary direction for the centroid.
    is_nonzero = F.exists("centre", lambda x: F.abs(x) > _FLOAT_MARGIN)
    centroid = F.when(is_nonzero, F.col("centre"))
    centroids = materialize(
        scaled.select("space", "group", F.posexplode("vector").alias("axis", "part"))
        .groupBy("space", "group", "axis")
        .agg(F.avg("part").alias("part"))
        .groupBy("space", "group")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "part")))["part"].alias(
                "centre"
            )
        )
        .withColumn(
            "centre", centroid.otherwise(F.array_repeat(F.lit(1.0), F.size("centre")))
        )
    )
    cosine = _dot("vector", "centre") / F.sqrt(
        _dot("vector", "vector") * _dot("centre", "centre")
    )
    core_threshold = math.sqrt((1 + threshold) / 2) + _FLOAT_MARGIN
    scored = materialize(
        salted_join(scaled, centroids.drop("space"), ["group"])
        .select("group", "node", "copies", cosine.alias("cosine"))
        .withColumn("in_core", F.col("cosine") > core_threshold)
    )
    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    search_radius = radius + math.acos(threshold) + _ANGLE_MARGIN
    min_cosine = F.when(search_radius < math.pi, F.cos(search_radius)).otherwise(_OPEN)
    return scored, centroids.join(
        scored.groupBy("group").agg(min_cosine.alias("bar")), "group"
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def similar_embedding_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group corpus embeddings that share a label and are linked by a cosine of at least 0.93."""
    return group_similar_vectors(read_embeddings(spark, corpus))
