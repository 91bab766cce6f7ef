"""Vectorised tokenisation and word hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa

from celltally.llm.arrays import (
    GOLDEN_GAMMA,
    find_true_runs,
    flatten_bytes,
    sum_by_group,
    sizes_to_offsets,
    mix64,
    expand_group_indices,
)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class Words:
    """Words split on ASCII whitespace, indexed consecutively across all texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_runs(is_word_byte, self.byte_offsets)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        word_idx, chunk_idx = expand_group_indices(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = self.ends[word_idx] - chunk_starts
        values = (
            uint64_windows[chunk_starts]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        values += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        return sum_by_group(mix64(values), sizes_to_offsets(chunk_counts))


class RollingHashes:
    """Polynomial rolling hash that uses prefix sums to hash any slice of a sequence in O(1)."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def sort_groups(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each offset-delimited group in place and return a mask of its first occurrences."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]
