"""SetSketch (Ertl, VLDB 2021): a compact sketch that is both mergeable and locality-sensitive.

Each element generates an exponentially distributed value for every register. A register stores the
minimum value, quantised to a power of the base.
"""

import numpy as np

from celltally.llm.arrays import GOLDEN_GAMMA, mix64, expand_group_indices

REGISTER_DTYPE = np.dtype("<u2")

# The paper's settings for two-byte registers.
_BASE = 1.001
_RATE = 20

_ELEMENT_BATCH_SIZE = 2**18
_BISECTIONS = 10


def sketch_sets(
    elements: np.ndarray, set_sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one sketch (a row of registers) for each consecutive set of 64-bit hashes."""
    set_ids, _ = expand_group_indices(set_sizes)
    sketches = np.zeros((len(set_sizes), n_registers), REGISTER_DTYPE)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        minima = _compute_register_minima(
            elements[batch], set_ids[batch], sketches.shape
        )
        levels = np.floor(1 - np.log(minima) / np.log(_BASE)).clip(
            0, np.iinfo(REGISTER_DTYPE).max
        )
        sketches = merge(sketches, levels.astype(REGISTER_DTYPE))
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def _compute_register_minima(
    elements: np.ndarray, set_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the minimum value drawn for each register of each set.

    Each element draws ascending points with exponential gaps and hashes each to a register. It
    stops once its points exceed all registers of its set, usually after the first draw.
    """
    n_registers = shape[1]
    minima = np.full(shape, np.inf)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64)
        bits = mix64(elements + GOLDEN_GAMMA * draw_indices[:, None])
        uniform = ((bits >> 32).view(np.int64) + 0.5) / 2**32
        points = last_points - np.log(uniform).cumsum(axis=0) / (_RATE * n_registers)
        flat_indices = (
            (bits & 0xFFFFFFFF).view(np.int64) * n_registers >> 32
        ) + set_ids * n_registers
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_draws += len(draw_indices)
    return minima


class JointLikelihood:
    """The Jaccard similarity likelihood for pairs of sketches of non-empty sets of known sizes.

    Uses the counts of registers where the left sketch is greater than, less than and equal to the
    right one, rather than just the count of equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._share = left_sizes / (left_sizes + right_sizes)
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity.

        The log-likelihood is concave, so bisection on its slope finds the maximum.
        """
        low, width = np.zeros_like(self._most), self._most
        for _ in range(_BISECTIONS):
            width = width / 2
            is_increasing = self._log(low + 1.01 * width) > self._log(low + width)
            low = low + is_increasing * width
        return low + width / 2

    def allows(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Flag pairs that may meet the similarity threshold, at the given false negative rate."""
        mle = self.estimate()
        is_plausible = self._log(threshold) - self._log(mle) >= np.log(
            false_negative_rate
        )
        return (self._most >= threshold) & ((mle >= threshold) | is_plausible)

    def _log(self, similarity: np.ndarray | float) -> np.ndarray:
        def compute_prob_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_greater = compute_prob_greater(self._share)
        p_less = compute_prob_greater(1 - self._share)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        unequal_terms = self._greater * np.log(p_greater) + self._less * np.log(p_less)
        return unequal_terms + self._equal * np.log(p_equal)
