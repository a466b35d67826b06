"""Map rare spelling variants to a frequent word at edit distance 1.

The vocabulary is too large for a single index. Words at edit distance 1 share a prefix or suffix
half, so these halves serve as blocking keys. Each word is a query in the blocks of its own two
halves, and a candidate in the two blocks that a word one letter shorter would have. Each task
indexes many blocks at once and returns only a neighbour count and the best neighbour per word,
never the pairs. Skewed blocks are split into tiles.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import Columns, map_groups, sanitise_text
from kioskflow.llm.core.groups import TILE_COLUMNS, assign_tiles
from kioskflow.llm.core.texts import segment_ids
from kioskflow.llm.spelling.bidirectional import LEFT, RIGHT
from kioskflow.llm.spelling.search import VocabularyIndex
from kioskflow.operators.chains import chain_ends
from kioskflow.sources.workspace import ScratchScope, tabulate

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
QUERIES_PER_BATCH = 4096


def explode_words(
    docs: DataFrame, min_length: int = 1, *, text_column: str = "text"
) -> DataFrame:
    """Return one row per maximal run of at least `min_length` `LETTER_PATTERN` characters.

    The `word` column holds the run with A-Z lowercased. It replaces the text column and any
    existing `word` column.
    """
    matches = F.regexp_extract_all(
        sanitise_text(text_column), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    word = F.col("word")
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    # `lower` is much faster, but would also change non-ASCII letters, so use it only on ASCII words.
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(lowercased)
    other_columns = (f"`{name}`" for name in docs.drop(text_column, "word").columns)
    return docs.select(*other_columns, F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    *,
    word_column: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    slice_rows: int = 2**14,
) -> DataFrame:
    """Aggregate word occurrences into one row per `word`, linked to its canonical spelling.

    Only words with at least `min_length` characters and `min_count` occurrences are included. Two
    such words are neighbours if they differ by one inserted, deleted or substituted code point.

    - `n`: the number of occurrences, and `n_near`: the number of neighbours;
    - `form`: the most frequent neighbour if its count is at least `dominance` times the word's,
      otherwise null. Ties are broken by code-point order. `form_n` is its count;
    - `root`: the end of the chain of `form` links, or the word itself if it has no `form`.

    Nulls are ignored, duplicate rows each count, and empty input gives empty output. Words are
    never truncated, and no other column is read. `slice_rows` is the size at which a block of words
    sharing a half is split into tiles; it does not affect the result.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be at least 1, and dominance more than 1")
    words = occurrences.select(sanitise_text(word_column).alias("word"))
    eligible_words = words.where(F.length("word") >= min_length)
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    with ScratchScope() as scratch:
        vocabulary = tabulate(word_counts.where(F.col("n") >= min_count))
        dominant_neighbour = F.when(
            -F.col("best.rarity") >= dominance * F.col("n"), F.col("best")
        )
        with_forms = tabulate(
            vocabulary.join(
                _find_neighbours(vocabulary, min_length, slice_rows), "word", "left"
            ).select(
                "word",
                dominant_neighbour["neighbour"].alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                (-dominant_neighbour["rarity"]).alias("form_n"),
            )
        )
        roots = chain_ends(with_forms.select("word", "form").toDF("node", "next"))
        with_roots = with_forms.join(
            roots.select("node", "end").toDF("word", "root"), "word"
        )
        result = with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        return scratch.keep(tabulate(result))


def _find_neighbours(
    vocabulary: DataFrame, min_length: int, slice_rows: int
) -> DataFrame:
    """Return `n_near` and `best` (a `neighbour` and its negated count) for words with neighbours."""

    def build_blocking_key(direction: int, shorter_by: int) -> Column:
        length = F.length("word") - shorter_by
        prefix = F.left("word", F.shiftright(length, 1))
        exact_half = (
            prefix
            if direction == RIGHT
            else F.right("word", length - F.shiftright(length, 1))
        )
        return F.struct(
            F.xxhash64(F.lit(direction), length, exact_half).alias("half"),
            F.lit(direction * (shorter_by == 0)).alias("seeks"),
            prefix.alias("head"),
            length.alias("size"),
        )

    blocking_keys = F.array(
        *(
            build_blocking_key(direction, shorter_by)
            for direction in (LEFT, RIGHT)
            for shorter_by in (0, 1)
        )
    )
    keyed_words = (
        vocabulary.select("*", F.inline(blocking_keys))
        .where(F.col("size") >= min_length)
        .drop("size")
    )
    tiles = assign_tiles(keyed_words, ["half"], "word", slice_rows)
    schema = "word string, n_near long, rarity long, neighbour string"
    return (
        map_groups(tiles, ["half", *TILE_COLUMNS], _search_tiles, schema)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct("rarity", "neighbour")).alias("best"),
        )
    )


def _search_tiles(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    tile_ids = segment_ids(bounds)
    in_multi_row_tile = np.diff(bounds)[tile_ids] > 1
    if not in_multi_row_tile.any():
        return
    # Assign word ids in rank order, so the best neighbour is the one with the lowest id.
    rows = rows.append_column("tile", pa.array(tile_ids)).filter(in_multi_row_tile)
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
    encoded = rows["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    counts, neighbour_counts = np.zeros((2, len(words)), np.int64)
    counts[word_ids], best_ids = rows["n"].to_numpy(), np.full(len(words), len(words))
    for pairs in _find_near_pairs(rows, word_ids, VocabularyIndex(words.to_pylist())):
        for source_ids, target_ids in (pairs, pairs[::-1]):
            np.add.at(neighbour_counts, source_ids, 1)
            np.minimum.at(best_ids, source_ids, target_ids)
    matched = np.flatnonzero(neighbour_counts)
    yield words.take(matched), neighbour_counts[matched], -counts[
        best_ids[matched]
    ], words.take(best_ids[matched])


def _find_near_pairs(
    rows: pa.RecordBatch, word_ids: np.ndarray, index: VocabularyIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the neighbour pairs within each tile, excluding those counted in another tile."""
    tile_ids, directions, slices = (
        rows[name].to_numpy() for name in ("tile", "seeks", "slice")
    )
    prefix_ids = rows["head"].dictionary_encode().indices.to_numpy()
    is_diagonal_tile = pc.equal(*rows.select(TILE_COLUMNS).columns).to_numpy(
        zero_copy_only=False
    )
    tile_word_keys, row_indices = np.unique(
        tile_ids << 32 | word_ids, return_index=True
    )
    for direction in (LEFT, RIGHT):
        queries = np.flatnonzero(directions == direction)
        for batch in np.split(
            queries, range(QUERIES_PER_BATCH, len(queries), QUERIES_PER_BATCH)
        ):
            query_indices, match_ids = index.one_edit_on(word_ids[batch], direction)
            lookup_keys = tile_ids[batch[query_indices]] << 32 | match_ids
            positions = np.minimum(
                np.searchsorted(tile_word_keys, lookup_keys), len(tile_word_keys) - 1
            )
            query_rows = batch[query_indices]
            match_rows = row_indices[positions]
            query_ids = word_ids[batch[query_indices]]
            keep_mask = tile_word_keys[positions] == lookup_keys
            keep_mask &= is_diagonal_tile[query_rows] | (
                slices[query_rows] != slices[match_rows]
            )
            # Deduplicate: equal-length words match each other, and an insertion may match on both halves.
            keep_mask &= (index.lengths[match_ids] > index.lengths[query_ids]) | (
                query_ids < match_ids
            )
            keep_mask &= (direction == RIGHT) | (
                prefix_ids[query_rows] != prefix_ids[match_rows]
            )
            yield query_ids[keep_mask], match_ids[keep_mask]
