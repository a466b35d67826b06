"""Corpus-sized word or n-gram tables, and lookups of each text's keys in them.

Key frequencies are heavily skewed: a few keys make up nearly all of any text. The most frequent
keys, up to a fixed limit, are broadcast and looked up map-side. Only the remaining rare keys are
shuffled and joined with the table, so the table can be any size and the texts are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    chunk_slices,
    split_into_batches,
    map_batches,
)
from kioskflow.llm.core.by_text import TEXT_KEY, deduplicate_texts
from kioskflow.operators.joins import lookup

MAX_FREQUENT_KEYS = 2**20
RARE_KEYS_TYPE = "array<struct<key: long, times: int>>"

# Number of distinct keys a task pre-aggregates before flushing their counts to the shuffle.
KEYS_PER_TASK = 2**20


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the number of occurrences (`n`) of each `key` in the `text` column.

    `extract_keys` returns the keys of a chunk of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        text_chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )
        keys, counts = np.empty((2, 0), np.int64)
        for unique in map(
            np.unique_counts, chain.from_iterable(map(extract_keys, text_chunks))
        ):
            keys, counts = sum_by_key(
                np.append(keys, unique.values), np.append(counts, unique.counts)
            )
            if len(keys) > KEYS_PER_TASK:
                yield from split_into_batches(keys, counts)
                keys, counts = np.empty((2, 0), np.int64)
        yield from split_into_batches(keys, counts)

    return (
        map_batches(texts, count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `keys` and the sum of `values` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def is_frequent(counts: DataFrame, limit: int) -> Column:
    """Return a predicate on `n` that selects at most `limit` of the top rows of `counts`."""
    histogram = counts.groupBy(F.floor(8 * F.log2("n"))).agg(F.max("n"), F.count("*"))
    cumulative_rows = 0
    for bucket_max, bucket_rows in sorted(
        (bucket[1:] for bucket in histogram.collect()), reverse=True
    ):
        cumulative_rows += bucket_rows
        if cumulative_rows > limit:
            return F.col("n") > bucket_max
    return F.lit(True)


class FrequentKeyTable:
    """In-memory lookup table for the frequent keys, with one row of `values` per key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._index = pd.Index(keys)
        self._values = np.concatenate(
            [values, np.zeros((1, *values.shape[1:]), values.dtype)]
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for `keys` and a mask of the rare (missing) keys, which get zeros."""
        rows = self._index.get_indexer(keys)
        return self._values[rows], rows < 0


def build_rare_key_lists(
    keys: np.ndarray, is_rare: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return each text's rare keys as `RARE_KEYS_TYPE`. `bounds` delimits the texts in `keys`."""
    rare_positions = np.flatnonzero(is_rare)
    distinct_keys, codes = np.unique(keys[rare_positions], return_inverse=True)
    text_indices = np.searchsorted(bounds, rare_positions, "right") - 1
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    entries = pa.StructArray.from_arrays(
        [distinct_keys[pairs & 0xFFFFFFFF], counts], ["key", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(bounds))), entries
    )


def with_rare_key_aggregates(
    text_stats: DataFrame,
    table: DataFrame,
    *aggregates: Column,
    by: list[str] = TEXT_KEY
) -> DataFrame:
    """Deduplicate the texts and add `aggregates` over the `table` rows matching their `rare` keys.

    Aggregates can reference `times`, the number of occurrences of the key in the text. They are
    null for a text with no rare keys in the table.
    """
    rare_keys = text_stats.dropDuplicates(by).select(*by, F.inline("rare"))
    aggregated = lookup(rare_keys, table, "key", "inner").groupBy(by).agg(*aggregates)
    return deduplicate_texts(text_stats.drop("rare"), by).join(aggregated, by, "left")
