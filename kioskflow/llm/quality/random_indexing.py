"""Word vectors built by random indexing (Sahlgren, 2005), with document-level pooling.

Every word has a fixed, sparse index vector with a few random +1 and -1 entries derived from its
hash. A word's vector is the sum of its neighbours' index vectors over all of its occurrences in the
corpus. Vectors are stored in a table with one row per word, which grows with the vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core import nibbles, vocabulary
from kioskflow.llm.core.batches import (
    Columns,
    chunk_slices,
    apply_arrow_udf,
    split_into_batches,
    map_batches,
    map_chunks,
    to_list_array,
    to_matrix,
)
from kioskflow.llm.core.by_text import DISTINCT_TEXT_COLUMNS, compute_text_features
from kioskflow.llm.core.texts import Tokens, segment_ids, tokenise
from kioskflow.sources.workspace import discard, tabulate

# Punctuation runs count as words and case is preserved, since both are strong quality signals.
SPACE, LETTER, PUNCTUATION = range(3)
BYTE_CLASSES = bytes(
    (
        LETTER
        if byte > 0x7F or chr(byte).isalnum()
        else SPACE if byte <= 32 else PUNCTUATION
    )
    for byte in range(256)
)

INDEX_SIGNS = np.array([1, -1, 1, -1], np.int32)
NUM_SUMMARY_FEATURES = 4

# A task flushes its partial sums to the shuffle once it exceeds this many distinct words.
WORDS_PER_TASK = 2**19


@dataclass(frozen=True)
class RandomIndexing:
    # Must be even.
    dimensions: int = 64
    # Context window size, in words on each side.
    reach: int = 2
    seed: int = 0

    def word_vectors(self, texts_df: DataFrame) -> "WordVectors":
        """Build a vector for every word in the `text` column from all of its occurrences."""
        schema = "key long, n long, shift int, digits binary"
        digits_df = map_batches(texts_df, self._sum_neighbours, schema)
        sorted_df = digits_df.repartition("key").sortWithinPartitions("key")
        sums_df = tabulate(
            map_batches(sorted_df, self._add_up, "key long, n long, direction binary")
        )
        mean_direction = self._mean_direction(sums_df)

        def centre_vectors(batch: pa.RecordBatch) -> Columns:
            # Frequent words co-occur with everything, so subtract the uninformative mean component.
            return (
                batch["key"],
                batch["n"],
                nibbles.pack_unit_vectors(self._directions(batch) - mean_direction),
            )

        vectors_df = tabulate(
            map_chunks(
                sums_df, "direction", centre_vectors, "key long, n long, vector binary"
            )
        )
        discard(sums_df)
        return WordVectors(vectors_df, self.dimensions)

    def index_places(self, keys: np.ndarray) -> np.ndarray:
        """Return the dimension that holds each `INDEX_SIGNS` entry, indexed by [sign, word]."""
        multipliers = (
            np.random.default_rng(self.seed).integers(2**63, size=(len(INDEX_SIGNS), 1))
            | 1
        )
        return (keys * multipliers >> 32) % self.dimensions

    def _sum_neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        accumulator = _WordVectorAccumulator(self.dimensions)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            tokens = tokenise(texts, BYTE_CLASSES)
            keys = tokens.hashes()
            yield from accumulator.add(
                keys, np.bincount(tokens.codes), self._sums_in(tokens, keys)
            )
            if len(accumulator) > WORDS_PER_TASK:
                yield from accumulator.digits()
                accumulator = _WordVectorAccumulator(self.dimensions)
        yield from accumulator.digits()

    def _sums_in(self, tokens: Tokens, keys: np.ndarray) -> np.ndarray:
        """Sum the neighbours' index vectors for each distinct word in a chunk of texts."""
        dim_indices = self.index_places(keys)
        text_ids = segment_ids(tokens.bounds)
        codes = tokens.codes.astype(np.intp)
        sums = np.zeros((len(keys), self.dimensions), np.int32)
        for distance in range(1, self.reach + 1):
            is_same_text = text_ids[distance:] == text_ids[:-distance]
            left = codes[:-distance][is_same_text]
            right = codes[distance:][is_same_text]
            for targets, neighbours in ((left, right), (right, left)):
                row_offsets = targets * self.dimensions
                for sign, dims in zip(INDEX_SIGNS, dim_indices, strict=True):
                    np.add.at(sums.ravel(), row_offsets + dims[neighbours], sign)
        return sums

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Sum key-sorted digit rows incrementally, so a hot key's rows are never all buffered."""
        keys = np.empty(0, np.int64)
        sums = np.empty((0, 1 + self.dimensions), np.int64)
        for batch in batches:
            digits = nibbles.unpack(
                nibbles.binary_to_matrix(batch["digits"], self.dimensions // 2)
            )
            partial_sums = digits.astype(np.int64) << batch["shift"].to_numpy()[:, None]
            sums = np.vstack([sums, np.column_stack([batch["n"], partial_sums])])
            keys, sums = vocabulary.sum_by_key(np.append(keys, batch["key"]), sums)
            yield _quantise_sums(keys[:-1], sums[:-1])
            keys, sums = keys[-1:], sums[-1:]
        yield _quantise_sums(keys, sums)

    def _mean_direction(self, sums_df: DataFrame) -> np.ndarray:
        def sum_directions(batch: pa.RecordBatch) -> Columns:
            # Use fixed-point integers so the result does not depend on summation order.
            totals = (
                np.rint(self._directions(batch) * 2**20).astype(np.int64).sum(axis=0)
            )
            return (
                np.arange(self.dimensions),
                totals,
                np.full(self.dimensions, len(batch)),
            )

        partial_sums_df = map_chunks(
            sums_df, "direction", sum_directions, "place int, total long, words long"
        )
        means = dict(
            partial_sums_df.groupBy("place")
            .agg(F.sum("total") / F.sum("words"))
            .collect()
        )
        return np.array([means.get(dim, 0) for dim in range(self.dimensions)]) / 2**20

    def _directions(self, batch: pa.RecordBatch) -> np.ndarray:
        quantised = nibbles.binary_to_matrix(batch["direction"], self.dimensions).view(
            np.int8
        )
        return nibbles.normalise_rows(quantised.astype(np.float64))


@dataclass(frozen=True)
class WordVectors:
    """A table of each word's 64-bit hash `key`, count `n` and 4-bit quantised `vector`."""

    table: DataFrame
    dimensions: int

    @property
    def emphasis(self) -> np.ndarray:
        """Feature weights that give a whole vector the same influence as one summary feature."""
        return np.repeat(
            [self.dimensions**-0.5, 1], [2 * self.dimensions, NUM_SUMMARY_FEATURES]
        )

    def pool(
        self,
        docs: DataFrame,
        text: Column,
        transform: Callable[[np.ndarray], Columns],
        schema: str,
        max_frequent_words: int = vocabulary.MAX_FREQUENT_KEYS,
    ) -> DataFrame:
        """Pool word vectors per distinct text and `transform` the features into `schema` columns.

        The result is keyed by `DISTINCT_TEXT_COLUMNS`. The features are the mean and standard
        deviation of the text's word vectors, plus `NUM_SUMMARY_FEATURES` summaries: the norm of the
        mean, the log word count, the mean log term frequency and the rate of consecutive repeats.
        Out-of-vocabulary words have a zero vector, and a text without words has all-zero features.
        Up to `max_frequent_words` vectors are broadcast and the rest are joined.
        """
        packed_width = self.dimensions // 2
        is_frequent = vocabulary.is_frequent(self.table, max_frequent_words)
        frequent_rows = self.table.where(is_frequent).select("key", "vector").toArrow()
        packed = nibbles.binary_to_matrix(
            frequent_rows["vector"].combine_chunks(), packed_width
        )
        lookup = vocabulary.FrequentKeyTable(frequent_rows["key"].to_numpy(), packed)
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

        def compute_partial_features(texts: pa.Array) -> Columns:
            tokens = tokenise(texts, BYTE_CLASSES)
            keys = tokens.hashes()
            vectors, is_rare = broadcast_lookup.value.find(keys)
            sums, repetition = _sum_by_text(
                tokens, nibbles.unpack_unit_vectors(vectors)
            )
            rare_keys = vocabulary.build_rare_key_lists(
                keys[tokens.codes], is_rare[tokens.codes], tokens.bounds
            )
            return (
                to_list_array(sums),
                np.diff(tokens.bounds),
                to_list_array(repetition),
                rare_keys,
            )

        def finalise_features(*columns: pa.Array) -> Columns:
            sums, word_counts, repetition, rare_words = columns
            totals = to_matrix(sums) + _sum_rare_words(rare_words, packed_width)
            return transform(
                _features(totals, word_counts.to_numpy(), to_matrix(repetition))
            )

        sums_schema = "sums array<float>, size long, repetition array<double>"
        partial_df = compute_text_features(
            docs,
            text,
            compute_partial_features,
            f"{sums_schema}, rare {vocabulary.RARE_KEYS_TYPE}",
        )
        broadcast_lookup.destroy()
        rare_vectors = F.collect_list(F.struct("times", "vector")).alias("rare")
        joined_df = vocabulary.with_rare_key_aggregates(
            partial_df, self.table.where(~is_frequent), rare_vectors
        )
        inputs = [F.col(name) for name in ("sums", "size", "repetition", "rare")]
        pooled_df = joined_df.select(
            *DISTINCT_TEXT_COLUMNS,
            apply_arrow_udf(joined_df, inputs, finalise_features, schema).alias(
                "pooled"
            ),
        )
        return pooled_df.select(*DISTINCT_TEXT_COLUMNS, "pooled.*")


class _WordVectorAccumulator:
    """Memory-efficient accumulator for the word counts and vector sums of a single task."""

    def __init__(self, dimensions: int) -> None:
        # Keys are kept sorted, and `_rows` maps each one to its row in `_counts` and `_sums`.
        self._keys, self._rows, self._counts = (np.zeros(0, np.int64) for _ in range(3))
        self._sums = np.zeros((0, dimensions), np.int16)

    def __len__(self) -> int:
        return len(self._keys)

    def add(
        self, keys: np.ndarray, counts: np.ndarray, sums: np.ndarray
    ) -> Iterator[Columns]:
        """Accumulate distinct words, flushing any sums that would overflow as base-16 digits."""
        rows = self._rows_of(keys)
        sums += self._sums[rows]
        overflowing = np.flatnonzero(
            np.abs(sums).max(axis=1) > np.iinfo(self._sums.dtype).max
        )
        yield from _to_base16_digits(
            keys[overflowing], np.zeros_like(overflowing), sums[overflowing]
        )
        sums[overflowing] = 0
        self._sums[rows] = sums
        self._counts[rows] += counts

    def digits(self) -> Iterator[Columns]:
        for keys, rows in split_into_batches(self._keys, self._rows):
            yield from _to_base16_digits(keys, self._counts[rows], self._sums[rows])

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(keys)
        positions = np.searchsorted(self._keys, sorted_keys)
        new_indices = np.flatnonzero(
            positions == np.searchsorted(self._keys, sorted_keys, "right")
        )
        self._rows = np.insert(
            self._rows, positions[new_indices], len(self) + np.arange(len(new_indices))
        )
        self._keys = np.insert(
            self._keys, positions[new_indices], sorted_keys[new_indices]
        )
        self._counts.resize(len(self), refcheck=False)
        self._sums.resize((len(self), self._sums.shape[1]), refcheck=False)
        return self._rows[np.searchsorted(self._keys, keys)]


def _to_base16_digits(
    keys: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> Iterator[Columns]:
    """Encode the sums in base 16, one row per digit. Most words are rare and need only one row."""
    sums, shift = sums.astype(np.int32), 0
    while len(keys):
        digits = (sums - nibbles.LOWEST & 15) + nibbles.LOWEST
        yield keys, counts, np.full(len(keys), shift), nibbles.pack(digits)
        has_more = (sums != digits).any(axis=1)
        keys = keys[has_more]
        counts = 0 * counts[has_more]
        sums = (sums[has_more] - digits[has_more]) >> 4
        shift += 4


def _quantise_sums(keys: np.ndarray, sums: np.ndarray) -> Columns:
    """Return the keys, the counts (first column of `sums`) and the rest quantised to 8 bits."""
    return (
        keys,
        sums[:, 0],
        nibbles.matrix_to_binary(nibbles.quantise_rows(127, sums[:, 1:])),
    )


def _sum_by_text(tokens: Tokens, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum and sum of squares of word `vectors`, and its repetition features."""
    sums = np.zeros((len(tokens.bounds) - 1, 2, vectors.shape[1]), np.float32)
    repetition = np.zeros((len(sums), 2))
    for text_id, (start, end) in enumerate(pairwise(tokens.bounds)):
        if len(codes := tokens.codes[start:end]):
            unique_codes, counts = np.unique(codes, return_counts=True)
            text_vectors = vectors[unique_codes]
            weights = counts.astype(np.float32)
            sums[text_id] = weights @ text_vectors, weights @ (
                text_vectors * text_vectors
            )
            consecutive_repeats = np.count_nonzero(codes[1:] == codes[:-1])
            repetition[text_id] = counts @ np.log(counts) / len(
                codes
            ), consecutive_repeats / len(codes)
    return sums.reshape(len(sums), -1), repetition


def _sum_rare_words(rare_words: pa.Array, packed_width: int) -> np.ndarray:
    """Return the vector sum and sum of squares for each list of (`times`, `vector`) structs."""
    counts, packed = rare_words.flatten().flatten()
    vectors = nibbles.unpack_unit_vectors(
        nibbles.binary_to_matrix(packed, packed_width)
    )
    counts = counts.to_numpy()
    bounds = np.append(0, np.cumsum(rare_words.value_lengths().fill_null(0)))
    sums = np.zeros((len(rare_words), 2, vectors.shape[1]))
    for text_id in np.flatnonzero(np.diff(bounds)):
        span = slice(*bounds[text_id : text_id + 2])
        sums[text_id] = counts[span] @ vectors[span], counts[span] @ vectors[span] ** 2
    return sums.reshape(len(sums), -1)


def _features(
    sums: np.ndarray, word_counts: np.ndarray, repetition: np.ndarray
) -> np.ndarray:
    mean, mean_square = np.split(sums / np.maximum(word_counts, 1)[:, None], 2, axis=1)
    std = np.sqrt(np.maximum(mean_square - mean * mean, 0))
    summaries = np.linalg.norm(mean, axis=1), np.log1p(word_counts), repetition
    return np.column_stack([mean, std, *summaries])
