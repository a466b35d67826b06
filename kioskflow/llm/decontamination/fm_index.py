"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word IDs.

All operations are vectorised, so many phrases can be searched at once.
"""

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """Packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        return self._ones_before[word] + np.bitwise_count(
            self._words[word] & (_bit_mask(positions) - 1)
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, laid out as a wavelet matrix.

    Each level stably partitions the symbols by one bit, zeros before ones, starting from the least
    significant bit, so the leaves are sorted by symbol. Following a position down by rank queries
    gives the number of smaller symbols plus the rank of its own symbol: the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive `symbols`, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase.

        Phrases are given as ranges of `symbols` and matched by backward search. Each symbol must
        either occur in the indexed text or be negative to mark it as out of vocabulary.
        """
        ranges = np.tile([[0], [self._rows]], len(starts))
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (ranges[0, active] < ranges[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            ranges[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            ranges[:, active] = self._transform.sorted_rank(ranges[:, active], symbol)
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix in `rows` by stepping back to a sampled one."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique zero sentinel."""
    size, counts = len(text), np.bincount(text)
    bits = size.bit_length()
    rank = (np.cumsum(counts) - counts)[text]
    suffix_array = np.empty(size, np.int64)
    rows = np.arange(size)
    starts = np.arange(size)
    prefix_length = 1
    while len(rows):
        keys = rank[starts] << bits | rank[np.minimum(starts + prefix_length, size - 1)]
        keys, starts = _sort_by_key(keys, starts, bits)
        suffix_array[rows] = starts
        is_first = np.append(True, keys[1:] != keys[:-1])
        rank[starts] = np.maximum.accumulate(rows * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        rows = rows.compress(is_tied)
        starts = starts.compress(is_tied)
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Sort `keys` and `values` by key, where keys are `2 * bits` bits wide.

    If a key and its value fit in one int64, they are packed together, which sorts much faster.
    """
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << bits | values)
    return packed >> bits, packed & ((1 << bits) - 1)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
