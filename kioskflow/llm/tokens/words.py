"""Word splitting and caching, so each distinct word is encoded only once.

A word is the text between two split points that no token can span.
"""

import os
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kioskflow.llm.core.texts import unflatten_bytes, flatten_bytes

# When the cache exceeds this size, it evicts the words that have not been reused.
MEMO_BYTES = 12 * 2**20

# Encodings are large objects, so limit how many are in memory at once.
WORDS_PER_CALL = 4096


class WordBatch(NamedTuple):
    codes: np.ndarray  # each word's index in `distinct`
    distinct: pa.Array
    bounds: np.ndarray  # the words of text i are codes[bounds[i] : bounds[i + 1]]

    def sums(self, values: pa.Array) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per distinct word."""
        prefix_sums = np.append(
            0, np.cumsum(values.cast(pa.int64()).to_numpy()[self.codes])
        )
        return np.diff(prefix_sums[self.bounds])


def split_words(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> WordBatch:
    """Split texts into words using `find_splits`, which returns a flag for each byte but the first."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_splits(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        unflatten_bytes(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def neighbours_in(allowed: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each pair of adjacent bytes in the 256x256 table `allowed`."""
    return allowed.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])


def forbid_splits_within(allowed: np.ndarray, tokens: Iterable[str]) -> np.ndarray:
    """Return a copy of `allowed` that disallows every byte pair occurring within any of `tokens`."""
    allowed = allowed.copy()
    for pair in {pair for token in tokens for pair in pairwise(token.encode())}:
        allowed[pair] = False
    return allowed


def texts_as_single_words(texts: pa.Array) -> WordBatch:
    """Treat each text as a single word, for tokenizers whose input cannot be split safely."""
    return _dictionary_encode_words(texts, np.arange(len(texts) + 1))


def _dictionary_encode_words(words: pa.Array, bounds: np.ndarray) -> WordBatch:
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string()), bounds
    )


class WordCache:
    """A size-bounded cache of per-word `encode` results, shared across batches.

    Words and results are stored in Arrow arrays, which use far less memory than Python objects.
    """

    def __init__(
        self, encode: Callable[[list[str]], list], result_type: pa.DataType
    ) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._reused = np.zeros(0, bool)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of `words`, which must be distinct."""
        # The batch is the smaller side, so use it as the value set and probe it with the cached words.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        self._reused[hits] = True
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        results = self._results.take(cache_indices)
        while (
            len(self._words) and self._words.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            self._forget_unused()
        return results

    def _learn(self, words: pa.Array) -> None:
        chunks = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded = (
            pa.array(self._encode(chunk.to_pylist()), self._results.type)
            for chunk in chunks
        )
        self._results = pa.concat_arrays([self._results, *encoded])
        self._words = pa.concat_arrays([self._words, words])
        self._reused = np.pad(self._reused, (0, len(words)))

    def _forget_unused(self) -> None:
        reused_indices = np.flatnonzero(self._reused)
        self._words, self._results = self._words.take(
            reused_indices
        ), self._results.take(reused_indices)
        self._reused = np.zeros(len(reused_indices), bool)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def configure_thread_pool(threads: int) -> None:
    """Set the `tokenizers` thread pool size, unless it is already set for this process."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
