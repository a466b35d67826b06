"""Conversion between Arrow strings and flat byte arrays, and vectorised tokenisation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Byte class table: 0 for ASCII whitespace, 1 for every other byte.
NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, concatenated in text order."""

    codes: np.ndarray  # each token's index in `vocabulary`
    vocabulary: pa.Array
    bounds: np.ndarray  # the tokens of text i are codes[bounds[i] : bounds[i + 1]]
    starts: np.ndarray  # each token's byte offsets within its text
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each `vocabulary` entry."""
        digests = map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(self.vocabulary)).view(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into byte strings at consecutive `offsets`. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for segments delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the given ranges, and the index of the range each belongs to."""
    offsets = np.append(0, np.cumsum(sizes))
    range_ids = segment_ids(offsets)
    return starts[range_ids] + np.arange(offsets[-1]) - offsets[range_ids], range_ids


def tokenise(texts: pa.Array, byte_classes: bytes) -> Tokens:
    """Split texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters."""
    data, text_offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    encoded = unflatten_bytes(data, boundaries).take(token_runs).dictionary_encode()
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    token_offsets = np.searchsorted(starts, text_offsets)
    codes = encoded.indices.to_numpy()
    text_starts = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    return Tokens(
        codes,
        encoded.dictionary,
        token_offsets,
        starts - text_starts,
        ends - text_starts,
    )
