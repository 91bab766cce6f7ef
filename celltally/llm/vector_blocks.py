"""Executor-side nearest-neighbour search: cosine similarity within bounded blocks of vectors."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from celltally.llm.arrays import (
    split_by_cost,
    columns,
    flatten_structs,
    sizes_to_offsets,
)

_CODE_BITS = 48
_VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    A link is a pair whose cosine similarity is at least `threshold`. Each neighbour list starts
    with capacity `neighbours` and doubles while it is full of links, up to `max_neighbours`. Lists
    are seeded from `trees` random partitions into leaves of about `leaf_size` vectors.

    The search converges when a pass grows the link count by less than `tolerance` and the recall
    on `audit_size` vectors reaches `recall`. Until recall is reached, each pass also adds new
    trees. Both criteria consider only lists with fewer than `max_neighbours` links.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    leaf_size: int = 128
    tolerance: float = 0.001
    audit_size: int = 2048
    recall: float = 0.98
    max_passes: int = 20

    def propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each member's nearest neighbours in its group with similarity above its `bar`.

        Rows with a null cosine are bridge edges. They preserve the group's connected components
        even when neighbour lists are full.
        """
        for members, groups in _iter_group_batches(batches):
            node_ids, min_cosine = columns(members, "node", "bar")
            edges = []
            for rows, vectors in groups:
                ids, cosines = node_ids[rows], vectors @ vectors.T
                np.fill_diagonal(cosines, -np.inf)
                adjacency = cosines >= self.threshold
                nearest = np.argsort(-cosines, axis=1)[:, : self.max_neighbours]
                top_cosines = np.take_along_axis(cosines, nearest, axis=1)
                is_candidate = top_cosines >= self.threshold
                is_candidate[:, : self.neighbours] = True
                row, rank = np.nonzero(
                    is_candidate & (top_cosines > min_cosine[rows, None])
                )
                edges.append(
                    (ids[row], ids[nearest[row, rank]], top_cosines[row, rank])
                )
                if adjacency.any():
                    roots = _propagate_min_ids(adjacency, ids)
                    (non_roots,) = np.nonzero(roots != ids)
                    edges.append(
                        (
                            ids[non_roots],
                            roots[non_roots],
                            np.full(len(non_roots), np.nan),
                        )
                    )
            src, dst, cosine = map(np.concatenate, zip(*edges))
            cosine = pa.array(cosine, mask=np.isnan(cosine))
            yield pa.record_batch({"src": src, "dst": dst, "cosine": cosine})

    def count_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count links between a tile's probes and its members, which belong to one dense cluster.

        Members count all their links. To avoid double counting, a probe from the same cluster adds
        only its links to core nodes, which never act as probes. A saturated probe from another
        cluster (`visitor`) adds none, because it is a member in its own cluster's tiles.
        """
        for members, tiles in _iter_group_batches(batches):
            node_ids, copies = columns(members, "node", "copies")
            is_external, in_core, is_saturated = columns(
                members, "visitor", "in_core", "saturated"
            )
            is_probe, is_member = columns(members, "as_probe", "as_member")
            link_counts = np.zeros(len(members), np.int64)
            has_match = np.zeros(len(members), bool)
            for rows, vectors in tiles:
                probe_idx = np.flatnonzero(is_probe[rows])
                member_idx = np.flatnonzero(is_member[rows])
                adjacency = vectors[probe_idx] @ vectors[member_idx].T >= self.threshold
                probe_idx = probe_idx + rows.start
                member_idx = member_idx + rows.start
                adjacency &= node_ids[probe_idx, None] != node_ids[member_idx]
                link_counts[member_idx] += copies[probe_idx] @ adjacency
                link_counts[probe_idx] += (
                    adjacency @ copies[member_idx]
                ) * ~is_saturated[probe_idx]
                link_counts[probe_idx] += (
                    adjacency @ (copies[member_idx] * in_core[member_idx])
                ) * ~is_external[probe_idx]
                has_match[probe_idx] = adjacency.any(axis=1)
            result = members.select(["group", "node", "visitor"])
            yield result.append_column("links", pa.array(link_counts)).filter(
                has_match | (link_counts > 0)
            )

    def count_true_links(
        self, sample: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the nodes and rows in `batches` linked to each sampled node, by brute force."""
        queries = defaultdict(list)
        for space, block, vectors in _iter_vector_blocks(
            iter(sample.combine_chunks().to_batches())
        ):
            queries[space].append((block["node"].to_numpy(), vectors))
        for space, block, vectors in _iter_vector_blocks(batches):
            ids, copies = columns(block, "node", "copies")
            for query_ids, query_vectors in queries[space]:
                adjacency = (query_vectors @ vectors.T >= self.threshold) & (
                    query_ids[:, None] != ids
                )
                true_counts = {
                    "due": adjacency.sum(axis=1),
                    "due_rows": adjacency @ copies,
                }
                yield pa.record_batch({"src": query_ids, **true_counts})


def pairs_over_bar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each probe (as `group`) with the tile members whose cosine is at least its `bar`."""
    for members, tiles in _iter_group_batches(batches):
        node_ids, min_cosine, is_probe, is_member = columns(
            members, "node", "bar", "as_probe", "as_member"
        )
        for rows, vectors in tiles:
            probe_idx = np.flatnonzero(is_probe[rows])
            member_idx = np.flatnonzero(is_member[rows])
            row, column = np.nonzero(
                vectors[probe_idx] @ vectors[member_idx].T
                >= min_cosine[rows][probe_idx, None]
            )
            ids = node_ids[rows]
            yield pa.record_batch(
                {"group": ids[probe_idx[row]], "node": ids[member_idx[column]]}
            )


def hyperplane_codes(
    trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a random-hyperplane LSH code for each node and tree, with one bit per hyperplane."""
    for _, block, vectors in _iter_vector_blocks(batches, "dimensions"):
        ids = block["node"].to_numpy()
        for tree in trees:
            planes = np.random.default_rng(tree).standard_normal(
                (vectors.shape[1], _CODE_BITS)
            )
            code = (vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))
            yield pa.record_batch(
                {"node": ids, "tree": np.full(len(ids), tree), "code": code}
            )


def _normalise_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    rows = values.reshape(n_rows, -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], key: str = "space"
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (key value, block, unit vectors) for blocks of nodes that share a `key` value."""
    for batch in batches:
        sorted_batch = batch.sort_by(key)
        runs = np.unique(
            sorted_batch[key].to_numpy(), return_index=True, return_counts=True
        )
        for key_value, start, count in zip(*runs):
            for offset in range(start, start + count, _VECTOR_BATCH_SIZE):
                block = sorted_batch[
                    offset : min(offset + _VECTOR_BATCH_SIZE, start + count)
                ]
                vectors = _normalise_rows(
                    block["vector"].flatten().to_numpy(), len(block)
                )
                yield key_value, block, vectors


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, np.ndarray]]]]:
    """Yield flattened `members` in chunks of groups, with each group's slice and unit vectors."""
    for batch in batches:
        for chunk in split_by_cost(
            batch["members"].value_lengths().to_numpy(), _VECTOR_BATCH_SIZE
        ):
            members, sizes = flatten_structs(batch["members"][chunk])
            values = members["vector"].flatten().to_numpy()
            offsets = sizes_to_offsets(members["vector"].value_lengths().to_numpy())
            groups = [
                (
                    slice(start, start + size),
                    _normalise_rows(
                        values[offsets[start] : offsets[start + size]], size
                    ),
                )
                for start, size in zip(sizes_to_offsets(sizes), sizes)
            ]
            yield members, groups


def _propagate_min_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(axis=1)
        if np.array_equal(min_ids, ids):
            return ids
        ids = min_ids
