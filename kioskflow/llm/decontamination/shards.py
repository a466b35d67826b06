"""Search a shard of documents for benchmark windows using an FM-index."""

import string
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kioskflow.llm.core.spans import Span, merge_spans
from kioskflow.llm.core.texts import Tokens, expand_ranges, tokenise
from kioskflow.llm.decontamination.fm_index import FMIndex

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
WORD_BYTES = bytes(
    byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
    for byte in range(256)
)

# Index symbols. A separator terminates each document so that matches cannot span documents.
SEPARATOR, FIRST_WORD = 1, 2


class Hits(NamedTuple):
    """A document's maximal spans of matched words, and the IDs of the matching benchmark items."""

    word_spans: list[Span]
    item_ids: list[str]


def tokenise_words(texts: pa.Array) -> Tokens:
    return tokenise(pc.ascii_lower(texts), WORD_BYTES)


class BenchmarkWindows:
    """The n-grams to search for, stored as word ranges over a table of `id` and `text`."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = tokenise_words(items["text"].combine_chunks())
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self.codes = words.codes
        self.vocabulary = words.vocabulary
        self.starts, self.items = expand_ranges(words.bounds[:-1], window_counts)
        self.lengths = lengths[self.items]
        self.item_ids = items["id"].to_pylist()


class ShardIndex:
    """A serialisable index of a shard of documents, searchable without the original texts."""

    def __init__(self, words: Tokens) -> None:
        self._index = FMIndex(
            np.insert(words.codes + FIRST_WORD, words.bounds[1:], SEPARATOR)
        )
        self._vocabulary = words.vocabulary
        self._origins = words.bounds + np.arange(len(words.bounds))

    def search(self, windows: BenchmarkWindows) -> dict[int, Hits]:
        """Return the hits of each matching document, keyed by its position in the shard."""
        codes = pc.index_in(windows.vocabulary, value_set=self._vocabulary)
        symbols = pc.add(codes, FIRST_WORD).fill_null(-1).to_numpy()[windows.codes]
        # Most windows contain a word missing from the shard's vocabulary and can be skipped.
        missing_before = np.append(0, np.cumsum(symbols < 0))
        ends = windows.starts + windows.lengths
        candidates = np.flatnonzero(
            missing_before[windows.starts] == missing_before[ends]
        )
        lengths = windows.lengths[candidates]
        items = windows.items[candidates]
        first_rows, counts = self._index.search(
            symbols, windows.starts[candidates], lengths
        )

        # Identical windows match the same rows, so locate them once for all of their items.
        ids_by_phrase = defaultdict(set)
        for i in np.flatnonzero(counts):
            ids_by_phrase[first_rows[i], counts[i], lengths[i]].add(
                windows.item_ids[items[i]]
            )
        return self._locate(ids_by_phrase)

    def _locate(self, ids_by_phrase: dict[tuple, set]) -> dict[int, Hits]:
        first_rows, counts, lengths = (
            np.array(list(ids_by_phrase), np.int64).reshape(-1, 3).T
        )
        rows, phrases = expand_ranges(first_rows, counts)
        positions = self._index.locate(rows)
        docs = np.searchsorted(self._origins, positions, "right") - 1
        starts = positions - self._origins[docs]

        spans = defaultdict(list)
        ids = defaultdict(set)
        phrase_items = list(ids_by_phrase.values())
        for doc, start, end in np.column_stack(
            [docs, starts, starts + lengths[phrases]]
        ).tolist():
            spans[doc].append((start, end))
        for doc, phrase in set(zip(docs.tolist(), phrases.tolist(), strict=True)):
            ids[doc] |= phrase_items[phrase]
        return {
            doc: Hits(merge_spans(spans[doc]), sorted(ids[doc] - {None}))
            for doc in spans
        }
