"""Suffix sorting by mergesort with logarithmic-time comparisons.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search over
polynomial prefix hashes, then comparing the next byte. Hashes can collide, so the final order is
verified against the raw bytes and the sort is retried with a different base if it is wrong.
"""

from typing import NamedTuple

import numpy as np

# Small enough that a sum of 2**16 byte-times-residue products fits in 64 bits without reduction.
HASH_MODULUS = 2**40 - 87


class SuffixArray(NamedTuple):
    order: np.ndarray  # suffix indices, in ascending suffix order within each group
    common: (
        np.ndarray
    )  # LCP length with the previous suffix; -1 for the first in a group

    def prefix_classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix, shared within a group if the first `length` bytes match."""
        classes = np.empty_like(self.order)
        classes[self.order] = np.cumsum(self.common < length)
        return classes


class HashedSuffixes:
    """The rows of a byte matrix with precomputed hashes of all their prefixes."""

    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self._suffixes = suffixes
        num_rows, self._width = suffixes.shape
        powers = np.array(
            [pow(base, exponent, HASH_MODULUS) for exponent in range(self._width)],
            np.uint64,
        )
        hashes = np.zeros((num_rows, self._width + 1), np.uint64)
        np.cumsum(suffixes * powers, axis=1, out=hashes[:, 1:])
        self._hashes = hashes.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width, hashes = self._width, self._hashes
        left = left * (width + 1)
        right = right * (width + 1)
        lengths = np.full(len(left), width)
        unequal = np.flatnonzero(hashes[left + width] != hashes[right + width])
        left = left[unequal]
        right = right[unequal]
        lcp = np.zeros_like(unequal)
        for bit in reversed(range(width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), width)
            lcp = np.where(
                hashes[left + candidate] == hashes[right + candidate], candidate, lcp
            )
        lengths[unequal] = lcp
        return lengths

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offset = np.minimum(self.common_extension(left, right), self._width - 1)
        return self._suffixes[left, offset] < self._suffixes[right, offset]


def sort_suffixes(
    suffixes: np.ndarray, bounds: np.ndarray, base: int = 0x9E3779B97F
) -> SuffixArray:
    """Sort the rows of a byte matrix within each group delimited by `bounds`."""
    while True:
        hashed = HashedSuffixes(suffixes, base)
        order = _mergesort(hashed, bounds)
        lcp = np.append(-1, hashed.common_extension(order[:-1], order[1:]))
        lcp[bounds[:-1]] = -1
        if _verify_suffix_order(suffixes[order], lcp):
            return SuffixArray(order, lcp)
        base = int(np.random.default_rng(base).integers(256, HASH_MODULUS))


def _mergesort(hashed: HashedSuffixes, bounds: np.ndarray) -> np.ndarray:
    """Sort all groups at once, bottom-up, binary-searching each right-run suffix in the left run."""
    sizes = np.diff(bounds)
    order = np.arange(bounds[-1])
    group_offsets = order - np.repeat(bounds[:-1], sizes)
    run_length = 1
    while run_length < sizes.max():
        right = np.flatnonzero(group_offsets & run_length)
        run_offsets = group_offsets[right] % run_length
        high = right - run_offsets
        low = high - run_length
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = hashed.less(order[right[active]], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        # The running maximum is a no-op unless a hash collision has corrupted a binary search.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + run_offsets] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = order[right], np.delete(order, right)
        order, run_length = merged, 2 * run_length
    return order


def _verify_suffix_order(sorted_suffixes: np.ndarray, lcp: np.ndarray) -> bool:
    """Check the order and LCP lengths of all adjacent suffixes against the raw bytes."""
    rows = np.flatnonzero(lcp >= 0)
    differs = sorted_suffixes[rows - 1] != sorted_suffixes[rows]
    first_mismatch = differs.argmax(axis=1)
    actual_lcp = np.where(differs.any(axis=1), first_mismatch, sorted_suffixes.shape[1])
    is_ascending = (
        sorted_suffixes[rows - 1, first_mismatch]
        <= sorted_suffixes[rows, first_mismatch]
    )
    return bool(is_ascending.all()) and np.array_equal(actual_lcp, lcp[rows])
