"""Character n-gram extraction and scoring against models stored as sorted hash arrays."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Start padding and end-of-text marker. `normalise` strips ASCII control characters from the text.
BEGIN, END = "\x02", "\x03"

ASCII_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 32 for byte in range(256)
)
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts: one per character and end-of-text marker."""

    distinct: np.ndarray  # one row of code points per distinct n-gram
    codes: (
        np.ndarray
    )  # per character, the index in `distinct` of the n-gram ending there
    bounds: np.ndarray  # offsets: text i spans codes[bounds[i]:bounds[i + 1]]


class HashedModel(NamedTuple):
    """Terms of one language's model (see `kneser_ney`), sorted by n-gram hash."""

    hashes: np.ndarray
    gains: np.ndarray
    backoffs: np.ndarray

    def find(self, hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Look up `terms` by hash, returning zero for n-grams that are not in the model."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, terms[indices], 0.0)


def normalise(texts: pa.Array) -> list[str]:
    """Lowercase texts and collapse runs of ASCII non-letter characters into a single space."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join(text.translate(ASCII_LETTERS_ONLY).split()).decode()
        for text in lowercased
    ]


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    padded = [BEGIN * (order - 1) + text + END for text in normalise(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    windows = sliding_window_view(code_points, order)
    valid_indices = np.flatnonzero(windows[:, -1] != ord(BEGIN))
    codes, hashes = pd.factorize(hash_ngrams(windows)[valid_indices], size_hint=2**16)
    distinct_indices = np.empty(len(hashes), np.int64)
    distinct_indices[codes] = valid_indices
    offsets = np.cumsum([0, *(len(text) - order + 1 for text in padded)])
    return NGrams(windows[distinct_indices], codes, offsets)


def hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zero padding does not affect the hash."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T[::-1]:
        hashes += column
        hashes *= HASH_BASE
    return hashes.view(np.int64)


def code_points_to_strings(code_points: np.ndarray) -> list[str]:
    return code_points.view(f"<U{code_points.shape[1]}").ravel().tolist()


def strings_to_code_points(ngrams: pa.Array, order: int) -> np.ndarray:
    return np.array(ngrams.to_pylist(), f"<U{order}").view("<u4").reshape(-1, order)


def mean_terms(ngrams: NGrams, models: list[HashedModel]) -> np.ndarray:
    """Return a (text, model) matrix of summed gain and backoff terms, averaged per character."""
    order = ngrams.distinct.shape[1]
    log_scores = np.zeros((len(models), len(ngrams.distinct)))
    for start in range(order):
        suffixes = np.unique_inverse(hash_ngrams(ngrams.distinct[:, start:]))
        contexts = np.unique_inverse(hash_ngrams(ngrams.distinct[:, start:-1]))
        for scores, model in zip(log_scores, models, strict=True):
            scores += model.find(suffixes.values, model.gains)[suffixes.inverse_indices]
            scores += model.find(contexts.values, model.backoffs)[
                contexts.inverse_indices
            ]
    sums = np.zeros((len(ngrams.bounds) - 1, len(models)))
    for model_index, scores in enumerate(log_scores):
        sums[:, model_index] = np.add.reduceat(scores[ngrams.codes], ngrams.bounds[:-1])
    return sums / np.diff(ngrams.bounds)[:, None]
