"""Predictors that estimate each bit of a text from the preceding bytes.

An *n-gram* is a byte and the `MAX_ORDER` bytes before it, packed into one integer with the most
recent byte lowest. There is one predictor for each order (context length) from 0 to `MAX_ORDER`.
It counts how often a 0 and a 1 have followed its context plus the preceding bits of the byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kioskflow.llm.core.vocabulary import sum_by_key

MAX_ORDER = 5

# This byte never occurs in valid UTF-8. It terminates each text and pads the initial context.
END_OF_TEXT = b"\xff"

PIECE_BYTES = 2**20

NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextPieces(NamedTuple):
    """A batch of text pieces, with one n-gram per byte."""

    texts: np.ndarray  # index of each piece's source text
    parts: np.ndarray  # index of each piece within its text
    grams: np.ndarray
    bounds: np.ndarray  # piece i spans grams[bounds[i]:bounds[i + 1]]


def read_pieces(texts: pa.Array) -> Iterator[TextPieces]:
    """Normalise the texts and yield their n-grams in batches of bounded size.

    ASCII letters are lowercased, each word is followed by one space, and `END_OF_TEXT` is appended.
    Long texts are split into pieces, whose first n-grams take context from the previous piece.
    """
    text_ids = []
    part_ids = []
    contents = []
    batch_bytes = 0
    for text_id, content in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        padded = memoryview(
            END_OF_TEXT * MAX_ORDER + _normalise_content(content) + END_OF_TEXT
        )
        for part_id, start in enumerate(range(0, len(padded) - MAX_ORDER, PIECE_BYTES)):
            if batch_bytes >= PIECE_BYTES:
                yield _build_pieces(text_ids, part_ids, contents)
                text_ids = []
                part_ids = []
                contents = []
                batch_bytes = 0
            text_ids.append(text_id)
            part_ids.append(part_id)
            contents.append(padded[start : start + MAX_ORDER + PIECE_BYTES])
            batch_bytes += len(contents[-1])
    if text_ids:
        yield _build_pieces(text_ids, part_ids, contents)


def last_byte_bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each n-gram's last byte, most significant first."""
    return ngrams[:, None] >> np.arange(7, -1, -1) & 1


class BitCounts:
    """Bit predictors for the given `orders`, built from n-grams and their `counts`.

    All orders share one sorted table. Each key is a hash of the order and context followed by the
    next byte, so bytes with a common bit prefix form a range that can be counted with prefix sums.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, orders: Sequence[int]
    ) -> None:
        self._orders = orders
        self._keys, key_counts = sum_by_key(
            self._hashed(ngrams).ravel(), np.repeat(counts, len(orders))
        )
        self._totals = np.append(0, np.cumsum(key_counts))

    def seen(self, ngrams: np.ndarray) -> np.ndarray:
        """Count each bit value after each context, indexed by [n-gram, bit, order, value]."""
        keys, inverse = np.unique(self._hashed(ngrams), return_inverse=True)
        low = self._totals[np.searchsorted(self._keys, keys & ~0xFF)]
        high = self._totals[np.searchsorted(self._keys, keys | 0xFF, "right")]
        counts = np.empty((len(keys), 8, 2), np.int64)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self._totals[
                np.searchsorted(self._keys, (keys >> shift | 1) << shift)
            ]
            counts[:, bit_index, 0], counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            is_one = keys >> shift & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts[inverse.reshape(len(ngrams), len(self._orders))].swapaxes(1, 2)

    def _hashed(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a key per n-gram and order. The odd multiplier rules out 56-bit collisions."""
        masks = np.array([_low_bytes_mask(order) for order in self._orders])
        contexts = (ngrams[:, None] >> 8 & masks) + masks + 1
        return (contexts.view(np.uint64) * HASH_MULTIPLIER << 8).view(
            np.int64
        ) | ngrams[:, None] & 0xFF


def _normalise_content(content: bytes) -> bytes:
    normalised = (content.translate(NORMALISATION_TABLE) + b" ").lstrip()
    while b"  " in normalised:
        normalised = normalised.replace(b"  ", b" ")
    return normalised


def _build_pieces(
    text_ids: list[int], part_ids: list[int], contents: list[memoryview]
) -> TextPieces:
    """Extract the n-grams from `contents`, each starting with `MAX_ORDER` bytes of context."""
    buffer = b"".join([END_OF_TEXT * 7, *contents])
    starts = np.cumsum([0, *map(len, contents)])
    windows = np.ndarray(starts[-1], ">i8", buffer, strides=(1,)) & _low_bytes_mask(
        MAX_ORDER + 1
    )
    ngrams = np.delete(windows, (starts[:-1, None] + np.arange(MAX_ORDER)).ravel())
    bounds = starts - MAX_ORDER * np.arange(len(starts))
    return TextPieces(np.array(text_ids), np.array(part_ids), ngrams, bounds)


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1
