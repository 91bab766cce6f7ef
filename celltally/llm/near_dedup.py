"""Near-duplicate detection by LSH banding of SetSketch registers, verified on full shingle sets.

Identical sets are deduplicated into one node. Nodes that match in a band of registers share a
bucket, but a bucket's pairs are never materialized. Instead, each node is first compared with its
bucket's pivot, which connects most of any duplicate cluster in linear time. If a bucket still has
multiple components, nodes outside the largest are compared with the whole bucket in a tiled join.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.arrays import (
    split_by_cost,
    columns,
    flatten_structs,
    sum_by_group,
    sizes_to_offsets,
    pack_rows,
    split_text_batches,
    expand_group_indices,
    unpack_rows,
)
from celltally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id,
    build_doc_key,
    read_documents,
    text_or_empty,
)
from celltally.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, sketch_sets
from celltally.llm.sieve import BitmapFilter
from celltally.llm.tasks import map_batches
from celltally.llm.tiles import assign_self_join_tiles, gather_tiles
from celltally.llm.words import RollingHashes, Words, sort_groups
from celltally.operators.components import find_component_leaders, relabel
from celltally.operators.joins import salted_join
from celltally.storage.workspace import materialize

_SKETCH_SCHEMA = """doc_id long, doc_no long, text_hash long, n_shingles long, set_digest binary,
    registers binary"""

# Shingle budget for one side of a tile. Each node costs its shingle count plus a fixed overhead.
_TILE_SHINGLES = 400_000
_NODE_SHINGLES = 500
_PAIR_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as its set of `shingle_words`-word shingles after ASCII lower-casing; a
    shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    `percent` / 100. The band count is chosen so that the false negative rate at the threshold is
    `miss`; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    band_registers: int = 5
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_registers
        return math.ceil(
            math.log(self.miss) / math.log(max(1 - collision_prob, self.miss))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words(pc.ascii_lower(texts))
        shingle_lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(shingle_lengths > 0, words.counts - shingle_lengths + 1, 0)
        text_idx, word_idx = expand_group_indices(counts)
        starts = words.offsets[text_idx] + word_idx
        shingles = RollingHashes(words.hashes()).between(
            starts, starts + shingle_lengths[text_idx]
        )
        is_first = sort_groups(shingles, sizes_to_offsets(counts))
        sizes = sum_by_group(is_first, sizes_to_offsets(counts))
        return np.split(shingles[is_first], sizes_to_offsets(sizes)[1:-1])

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            digests = [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ]
            registers = sketch_sets(
                np.concatenate(sets), sizes, self.bands * self.band_registers
            )
            sketch_columns = {
                "n_shingles": sizes,
                "set_digest": digests,
                "registers": pack_rows(registers),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)}
                | sketch_columns
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the members whose sketches put them in a candidate pair."""
        for members, tile_sizes in _iter_tile_batches(batches):
            is_candidate = np.zeros(len(members), bool)
            for left, right in self._candidates(members, tile_sizes):
                is_candidate[left] = is_candidate[right] = True
            yield members.filter(is_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates on full shingle sets and yield spanning edges between components."""
        for members, tile_sizes in _iter_tile_batches(batches):
            sets = self.shingle_sets(members["text"])
            labels, component = np.unique(members["label"], return_inverse=True)
            edges = []
            for left_indices, right_indices in self._candidates(members, tile_sizes):
                for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                    src, dst = component[left], component[right]
                    if src != dst and self._linked(sets[left], sets[right]):
                        edges.append((src, dst))
                        component[component == dst] = src
            if edges:
                yield pa.record_batch(
                    list(labels[np.array(edges).T]), names=["src", "dst"]
                )

    def _linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _candidates(
        self, members: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, member) index pairs from different components that pass the sketch filter.

        A pair that shares multiple buckets is handled only in the bucket of the earliest band.
        """
        registers = unpack_rows(members["registers"], REGISTER_DTYPE)
        node, label, band, n_shingles = columns(
            members, "node", "label", "band", "n_shingles"
        )
        is_probe, as_probe, as_member = columns(
            members, "probe", "as_probe", "as_member"
        )
        tile_idx = expand_group_indices(tile_sizes)[0]
        tile_starts = sizes_to_offsets(tile_sizes)
        probes = np.flatnonzero(as_probe)
        for chunk in split_by_cost(tile_sizes[tile_idx[probes]], _PAIR_BATCH_SIZE):
            probe_idx, member_offset = expand_group_indices(
                tile_sizes[tile_idx[probes[chunk]]]
            )
            left = probes[chunk][probe_idx]
            right = tile_starts[tile_idx[left]] + member_offset
            is_canonical_pair = as_member[right] & (
                ~is_probe[right] | (node[left] < node[right])
            )
            should_compare = is_canonical_pair & (label[left] != label[right])
            left = left[should_compare]
            right = right[should_compare]
            register_matches = registers[left] == registers[right]
            band_matches = register_matches.reshape(
                len(left), self.bands, self.band_registers
            ).all(axis=2)
            is_earliest_band = band_matches.argmax(axis=1) >= band[left]
            left = left[is_earliest_band]
            right = right[is_earliest_band]
            sketches = registers[[left, right]]
            set_sizes = n_shingles[[left, right]]
            is_candidate = JointLikelihood(*sketches, *set_sizes).allows(
                self.percent / 100, self.miss
            )
            yield left[is_candidate], right[is_candidate]


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (members, tile sizes) for small batches of complete tiles."""
    for batch in batches:
        members, tile_sizes = flatten_structs(batch["members"])
        tile_costs = sum_by_group(
            members["n_shingles"].to_numpy() + _NODE_SHINGLES,
            sizes_to_offsets(tile_sizes),
        )
        for chunk in split_by_cost(tile_costs, _TILE_SHINGLES):
            yield flatten_structs(batch["members"][chunk])


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of the text similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component), `kept` (whether this is the document with that id) and `DOC_KEY_COLUMNS`. Texts
    with no words never match. Null ids sort last, and if different texts tie on id, only one is
    kept. Duplicate rows get the same result.
    """
    texts = docs.select(doc_id(), *build_doc_key(), text_or_empty())
    sketches = materialize(map_batches(texts, config.sketch, _SKETCH_SCHEMA))
    representative = F.min(
        F.struct(*DOC_KEY_COLUMNS, "doc_id", "n_shingles", "registers")
    ).alias("example")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(representative)
        .select(
            F.monotonically_increasing_id().alias("node"), "set_digest", "example.*"
        )
    )
    buckets = _find_candidate_buckets(nodes, config)
    pivot_merges = _merge_components(_group_by_pivot(buckets), nodes, texts, config)
    residual_merges = _merge_components(
        _find_multi_component_buckets(buckets, pivot_merges), nodes, texts, config
    )

    doc_key = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    labelled = nodes.select(
        "set_digest", doc_key.alias("own"), F.col("node").alias("label")
    )
    labelled = materialize(
        relabel(relabel(labelled, pivot_merges, "label"), residual_merges, "label")
    )
    canonical_docs = labelled.groupBy("label").agg(F.min("own").alias("first"))
    canonical_by_digest = salted_join(labelled.drop("own"), canonical_docs, ["label"])
    canonical_key = F.coalesce("first", doc_key)
    return salted_join(
        sketches.drop("registers"), canonical_by_digest, ["set_digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        *DOC_KEY_COLUMNS,
    )


def _find_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes of each multi-node LSH `bucket`, with its `band`, `size` and `pivot`."""
    band_width = config.band_registers * REGISTER_DTYPE.itemsize
    band_signature = F.substring(
        "registers", F.col("band") * band_width + 1, band_width
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    banded = banded.select(
        F.xxhash64("band", band_signature).alias("bucket"), "band", "node", "n_shingles"
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1"))
    members = materialize(BitmapFilter(shared_buckets, ["bucket"]).passed(banded))
    return materialize(salted_join(members, shared_buckets, ["bucket"]))


def _group_by_pivot(buckets: DataFrame) -> DataFrame:
    """Build one group per pivot from the nodes of all its buckets, with the pivot as the probe."""
    return (
        buckets.select(F.col("pivot").alias("group"), "node", "n_shingles")
        .distinct()
        .withColumns(
            {"label": F.col("node"), "band": F.lit(0), "probe": F.expr("node = group")}
        )
    )


def _find_multi_component_buckets(buckets: DataFrame, leaders: DataFrame) -> DataFrame:
    """Build one group per multi-component bucket; nodes outside its largest component are probes."""
    non_pivots = buckets.filter("size > 2 AND node != pivot").withColumn(
        "label", F.col("node")
    )
    members = materialize(
        relabel(non_pivots.withColumnRenamed("bucket", "group"), leaders, "label")
    )
    multi_component_groups = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.count("*").alias("parts"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .filter("parts > 1")
    )
    is_probe = (F.col("label") != F.col("largest.label")).alias("probe")
    joined = salted_join(members, multi_component_groups, ["group"])
    return joined.select("group", "node", "n_shingles", "label", "band", is_probe)


def _merge_components(
    groups: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`member`, `leader`) mapping that merges the labels of each group's matches."""
    node_cost = F.col("n_shingles") + _NODE_SHINGLES
    tiled = materialize(
        assign_self_join_tiles(materialize(groups), node_cost, _TILE_SHINGLES)
    )
    sketches = BitmapFilter(tiled, ["node"]).passed(
        nodes.select("node", *DOC_KEY_COLUMNS, "registers")
    )
    with_sketches = salted_join(tiled, sketches, ["node"])
    candidates = materialize(
        map_batches(gather_tiles(with_sketches), config.screen, with_sketches.schema)
    )
    candidate_texts = (
        BitmapFilter(candidates, DOC_KEY_COLUMNS)
        .passed(texts.drop("doc_id"))
        .dropDuplicates(list(DOC_KEY_COLUMNS))
    )
    with_texts = gather_tiles(salted_join(candidates, candidate_texts, DOC_KEY_COLUMNS))
    return find_component_leaders(
        map_batches(with_texts, config.verify, "src long, dst long")
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, Jaccard threshold 0.75)."""
    return find_near_duplicates(read_documents(spark, corpus)).drop(*DOC_KEY_COLUMNS)
