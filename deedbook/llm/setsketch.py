"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set.

Each register draws an exponentially distributed value per element and stores the minimum,
quantized to geometrically spaced levels. Similar sets match in many registers, and the sketch of
a union is the element-wise maximum of the input sketches.
"""

import math
from dataclasses import dataclass

import numpy as np

from deedbook.llm.batches import split_by_size

# With this base and rate, 16-bit registers support cardinalities of up to 10^18.
_BASE = 1.001
_RATE = 20.0

_CACHED_HASHES = 1 << 15
_COMPARED_REGISTERS = 1 << 20


@dataclass(frozen=True)
class SetSketch:
    """Builds sketches with ``n_bands`` LSH bands of ``band_size`` registers each."""

    n_bands: int
    band_size: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "SetSketch":
        """Choose bands with a false negative rate <= ``miss_rate`` at this Jaccard threshold."""
        similarity = min(threshold, 0.95)
        band_size = max(1, round(math.log(1 / 3) / math.log(similarity)))
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_size))),
            band_size,
        )

    def registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets yield all zeros."""
        n_registers = self.n_bands * self.band_size
        multipliers = np.random.PCG64(0).random_raw(n_registers) | np.uint64(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        bounds = np.append(offsets[non_empty], offsets[-1])
        minima = np.empty((n_registers, len(non_empty)), np.uint64)
        for start, stop in split_by_size(np.diff(bounds), _CACHED_HASHES):
            batch = hashes[bounds[start] : bounds[stop]]
            set_starts = bounds[start:stop] - bounds[start]
            for register, multiplier in enumerate(multipliers):
                minima[register, start:stop] = np.minimum.reduceat(
                    batch * multiplier, set_starts
                )

        exponential = -np.log1p(-((minima.T >> 12) + 0.5) / 2**52) / _RATE
        registers = np.zeros((len(offsets) - 1, n_registers), "<u2")
        registers[non_empty] = np.clip(
            1 - np.log(exponential) / math.log(_BASE), 0, 65_535
        )
        return registers


def merge(*sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into the sketch of the union of their sets."""
    return np.maximum.reduce(sketches)


@dataclass(frozen=True)
class Comparison:
    """Pairwise counts of registers where the left sketch is higher, lower or equal."""

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "Comparison":
        """Compare all pairs of ``left`` and ``right`` rows. Sizes are the set cardinalities."""
        blocks = np.array_split(
            left[:, None], -(-len(left) * right.size // _COMPARED_REGISTERS)
        )
        higher, lower = (
            np.concatenate([_count(compare(block, right)) for block in blocks])
            for compare in (np.greater, np.less)
        )
        left_share = left_sizes[:, None] / np.add.outer(left_sizes, right_sizes)
        return cls(higher, lower, left.shape[1] - higher - lower, left_share)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate (closed form for a base close to 1)."""
        u, v = self.left_share, 1 - self.left_share
        a = u**2 * (self.equal + self.lower)
        b = v**2 * (self.equal + self.higher)
        root = np.sqrt((a - b) ** 2 + 4 * self.lower * self.higher * (u * v) ** 2)
        return (a + b - root) / (2 * (self.higher + self.lower + self.equal) * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of the counts, given the similarity and set sizes."""
        u, v = self.left_share, 1 - self.left_share
        p_higher, p_lower = (
            -np.log1p(-excess * (_BASE - 1) / _BASE) / math.log(_BASE)
            for excess in (u - v * similarity, v - u * similarity)
        )
        outcomes = (
            (self.higher, p_higher),
            (self.lower, p_lower),
            (self.equal, 1 - p_higher - p_lower),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity could reach ``threshold``.

        Pairs are pruned by their size ratio and by a likelihood ratio test at ``miss_rate``.
        """
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        passes_size_filter = min_share / (1 - min_share) >= threshold - 1e-9
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio >= math.log(miss_rate))
        )


def _count(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=-1, dtype=np.uint16).astype(np.float64)
