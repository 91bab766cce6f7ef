"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Target batch size, small enough to keep intermediate arrays close to the CPU cache size.
_SLICE_BYTES = 512 * 1024
# Target size of a batch group, within which each distinct word is processed only once.
_GROUP_BYTES = 20 * 1024 * 1024
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of True values, splitting runs at each offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `max_cost`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_cost, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their non-null `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for row_slice in split_by_cost(sizes + _ROW_BYTES, _SLICE_BYTES):
            yield batch[row_slice]


def group_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group the output of `split_text_batches` into lists of bounded size.

    The yielded list is reused: it is cleared when the next group is requested.
    """
    group, group_bytes = [], 0
    for batch in split_text_batches(batches):
        group.append(batch)
        group_bytes += batch["text"].nbytes + _ROW_BYTES * len(batch)
        if group_bytes >= _GROUP_BYTES:
            yield group
            group.clear()
            group_bytes = 0
    if group:
        yield group


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split flattened texts between adjacent bytes wherever `split_mask` is True.

    Return the segments and the offset of each text's first segment.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a single binary value."""
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    return unflatten_bytes(
        data, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def unpack_rows(values: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Unpack binary values into matrix rows. Inverse of `pack_rows`."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_structs(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened structs as a record batch, and each list's length (0 if null)."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return pa.RecordBatch.from_struct_array(lists.flatten()), sizes


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named non-null columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
