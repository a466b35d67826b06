"""A bidirectional FM-index (Lam et al., 2009), which can extend a match at either end.

A match is represented by its suffix array interval in the text and the interval of its reverse in
the reversed text. An extension in one index narrows the interval in the other, using the count of
smaller symbols that it skipped. Extensions are vectorised to process many matches together. A
single long match can instead be located directly in both suffix arrays.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np

from kioskflow.llm.decontamination.fm_index import BitVector, build_suffix_array

LEFT, RIGHT = -1, 1


class Matches(NamedTuple):
    """Each match's interval start in the forward and reverse indexes, and its occurrence count."""

    rank: np.ndarray
    mirrored_rank: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> "Matches":
        return Matches(*(field[rows] for field in self))

    def facing(self, direction: int) -> "Matches":
        """Put the rank used to extend in `direction` first. This operation is its own inverse."""
        return (
            self
            if direction == LEFT
            else Matches(self.mirrored_rank, self.rank, self.size)
        )


class BidirectionalIndex:
    """An index over positive integer `symbols`. `positions` is the forward suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0)
        reversed_text = np.append(symbols[::-1], 0)
        self.positions = build_suffix_array(text)
        reversed_positions = build_suffix_array(reversed_text)
        self._sorted = {
            RIGHT: (text, self.positions),
            LEFT: (reversed_text, reversed_positions),
        }
        self._sides = {
            LEFT: _WaveletBWT(text[self.positions - 1]),
            RIGHT: _WaveletBWT(reversed_text[reversed_positions - 1]),
        }

    def empty_matches(self, count: int) -> Matches:
        return Matches(
            *np.zeros((2, count), np.int64), np.full(count, len(self.positions))
        )

    def extend(self, matches: Matches, symbols: np.ndarray, direction: int) -> Matches:
        """Extend each match by a symbol from the text. Extensions that never occur have size 0."""
        return (
            self._sides[direction]
            .extend(matches.facing(direction), symbols)
            .facing(direction)
        )

    def branches(
        self, matches: Matches, direction: int
    ) -> tuple[np.ndarray, np.ndarray, Matches]:
        """Return the parent index, symbol and new match for every one-symbol extension found."""
        parents, symbols, extended = self._sides[direction].branches(
            matches.facing(direction)
        )
        return parents, symbols, extended.facing(direction)

    def locate(self, pattern: np.ndarray) -> Matches:
        """Find the match for `pattern` by binary search, equivalent to extending by each symbol."""
        rank, size = _find_suffix_interval(*self._sorted[RIGHT], pattern)
        return Matches(
            rank, _find_suffix_interval(*self._sorted[LEFT], pattern[::-1])[0], size
        )

    def distance_to_fork(self, match: Matches, length: int, direction: int) -> int:
        """Count the symbols past a repeated match of `length` before its occurrences diverge."""
        (text, positions), rank = self._sorted[direction], match.facing(-direction).rank
        first, last = positions[[rank, rank + match.size - 1]] + length
        return _common_prefix_length(text[first:], text[last:])


class _WaveletBWT:
    """A Burrows-Wheeler transform stored as a wavelet matrix.

    Levels start at the most significant bit, so when a range follows the 1 branch, every symbol in
    the 0 branch is smaller than the target symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts, self._levels = np.bincount(symbols), []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_one = symbols >> bit & 1 == 1
            self._levels.append((bit, BitVector(is_one)))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        # Offsets map each symbol's run after the last level to its suffix array interval.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._offsets = np.cumsum(counts) - counts
        self._offsets[symbols[run_starts]] -= run_starts

    def extend(self, matches: Matches, symbols: np.ndarray) -> Matches:
        for bit, level in self._levels:
            is_one = symbols >> bit & 1 == 1
            field_pairs = zip(*_split_by_bit(matches, level), strict=True)
            matches = Matches(
                *(np.where(is_one, ones, zeros) for zeros, ones in field_pairs)
            )
        return matches._replace(rank=matches.rank + self._offsets[symbols])

    def branches(self, matches: Matches) -> tuple[np.ndarray, np.ndarray, Matches]:
        parents = np.arange(len(matches.size))
        symbols = np.zeros(len(matches.size), np.int64)
        for bit, level in self._levels:
            children = Matches(*map(np.append, *_split_by_bit(matches, level)))
            non_empty = np.flatnonzero(children.size)
            matches = children.take(non_empty)
            parents = np.tile(parents, 2)[non_empty]
            symbols = np.append(symbols, symbols | 1 << bit)[non_empty]
        return (
            parents,
            symbols,
            matches._replace(rank=matches.rank + self._offsets[symbols]),
        )


def _find_suffix_interval(
    text: np.ndarray, positions: np.ndarray, pattern: np.ndarray
) -> tuple[int, int]:
    """Return the first rank and the count of the suffixes that start with `pattern`."""

    def compare_suffix(start: int) -> int:
        prefix_length = _common_prefix_length(text[start:], pattern)
        return (
            0
            if prefix_length == len(pattern)
            else text[start + prefix_length] - pattern[prefix_length]
        )

    first = bisect_left(positions, 0, key=compare_suffix)
    return first, bisect_right(positions, 0, first, key=compare_suffix) - first


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return np.append(left[: len(right)] != right[: len(left)], True).argmax()


def _split_by_bit(matches: Matches, level: BitVector) -> tuple[Matches, Matches]:
    """Split the intervals by their bit on this level into 0 and 1 intervals on the next level."""
    rank, mirrored_rank, size = matches
    ones_before = level.rank(rank)
    ones = level.rank(rank + size) - ones_before
    zeros = size - ones
    return Matches(rank - ones_before, mirrored_rank, zeros), Matches(
        level.zeros + ones_before, mirrored_rank + zeros, ones
    )
