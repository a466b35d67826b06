"""Exact substring deduplication using a distributed sparse suffix array.

Identical windows have identical anchors at the same offsets (see `anchors`), so only suffixes that
start at anchors need sorting, and suffixes with different anchors never need to be compared:

1. Texts are split into overlapping pieces, and all anchor hashes are counted. Segments (stretches)
   whose anchor occurs only once are filtered out, and a piece with no other segments is not shuffled.
2. The remaining segments are shuffled by anchor. Their suffixes are sorted forwards from the
   anchor, and again backwards from it. Two windows are equal if their common prefixes are long
   enough in both directions.
3. An anchor with too many segments is sorted in several partitions. Each forwards one copy of each
   of its windows to another pass, which repeats these steps with the whole window as the anchor.

Hashes are only used to group segments. Every removed byte has been compared with its duplicate.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kioskflow.llm.core.batches import (
    Columns,
    map_chunks,
    map_groups,
    unique_column_name,
    sanitise_text,
)
from kioskflow.llm.core.groups import SaltedTable
from kioskflow.llm.core.spans import (
    DOCUMENT_KEY,
    document_key,
    null_safe_key,
    with_spans_removed,
)
from kioskflow.llm.core.texts import flatten_bytes
from kioskflow.llm.dedup.anchors import (
    anchor_length,
    find_previous_duplicates,
    find_anchor_segments,
)
from kioskflow.llm.dedup.suffix_sort import sort_suffixes
from kioskflow.operators.key_filters import KeyFilter
from kioskflow.sources.workspace import ScratchScope, tabulate

# A piece is a slice of a document's `content` at byte offset `origin`. Each window is in one piece.
PIECE_KEY = (*DOCUMENT_KEY, "origin")
PIECE_KEY_SCHEMA = "doc long, text_hash long, origin long"

# Repetitive text can produce one segment per byte, so keep chunks small.
CHUNK_BYTES = 2**18


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    piece_bytes: int = 2**16,
    sort_rows: int = 1024,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including the first. They may be in the same document and may
    overlap, but never cross document boundaries. Adds these columns, replacing any existing ones:

    - `kept_bytes`: the remaining UTF-8 bytes of the text;
    - `kept_text`: the same as a string, with U+FFFD where a removal split a character;
    - `removed_spans`: the maximal removed byte ranges, in order.

    Every row is returned, and empty input gives empty output. Null text is treated as empty, and
    text shorter than `min_bytes` is unchanged. Ids may be null or duplicated; duplicate rows count
    as repeats of each other. Texts of any length are searched in full, in pieces of `piece_bytes`
    windows. `sort_rows` is the number of suffixes sorted together. Neither affects the result.
    """
    if min(min_bytes, piece_bytes) < 1 or sort_rows < 2:
        raise ValueError(
            "min_bytes and piece_bytes must be at least 1, and sort_rows at least 2"
        )
    key = document_key(id_column, text_column)
    content = sanitise_text(text_column).cast("binary")
    pieces = _split_into_pieces(
        docs.select(*key, content.alias("content")), min_bytes, piece_bytes
    )
    spans = reduce(DataFrame.union, _find_repeated_spans(pieces, min_bytes, sort_rows))
    temp_column = unique_column_name(docs, "cut")
    kept_bytes = F.col(temp_column)["kept"]
    new_columns = {
        "kept_bytes": kept_bytes,
        "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        "removed_spans": F.col(temp_column)["spans"],
    }
    return (
        with_spans_removed(docs, key, content, spans, temp_column)
        .withColumns(new_columns)
        .drop(temp_column)
    )


def _split_into_pieces(contents: DataFrame, window: int, size: int) -> DataFrame:
    num_pieces = F.greatest(F.ceil((F.length("content") - window + 1) / size), F.lit(1))
    # Include the hash in the exploded array, or Spark would recompute it for every piece.
    exploded = F.posexplode(F.array_repeat("text_hash", num_pieces.cast("int")))
    origin = F.col("number") * size
    return contents.select(
        "doc", exploded.alias("number", "text_hash"), "content"
    ).select(
        *DOCUMENT_KEY,
        origin.cast("long").alias("origin"),
        F.substring("content", origin + 1, size + window - 1).alias("content"),
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, sort_rows: int
) -> Iterator[DataFrame]:
    anchor, seed = anchor_length(window), 0
    while True:
        with ScratchScope() as scratch:
            spans_df = scratch.keep(
                tabulate(_run_dedup_pass(pieces, window, anchor, seed, sort_rows))
            )
        yield spans_df.where("content IS NULL").drop("content")

        unresolved_df = spans_df.where("content IS NOT NULL")
        if unresolved_df.isEmpty():
            return
        pieces = unresolved_df.select(
            *DOCUMENT_KEY, F.col("start").alias("origin"), "content"
        )
        anchor, seed = window, seed + 1


def _run_dedup_pass(
    pieces: DataFrame, window: int, anchor: int, seed: int, sort_rows: int
) -> DataFrame:
    """Return confirmed duplicate spans, plus spans with non-null `content` for the next pass."""
    hash_anchors = partial(
        _hash_segment_anchors, window=window, anchor=anchor, seed=seed
    )
    schema = f"{PIECE_KEY_SCHEMA}, anchor long, start int, lead int, size int, echo int"
    segments = SaltedTable(
        map_chunks(pieces, "content", hash_anchors, schema, CHUNK_BYTES)
    )
    start = F.col("origin") + F.col("start")
    run_length = F.col("echo")
    local_repeats = segments.rows.where(run_length > 0).select(
        *DOCUMENT_KEY, start, start + run_length, F.lit(None)
    )

    compare = partial(_compare_segments, window=window)
    schema = "doc long, text_hash long, start long, end long, content binary"
    candidates = _find_candidate_segments(pieces, segments, sort_rows)
    return map_groups(candidates, ["anchor", "part"], compare, schema).union(
        local_repeats
    )


def _find_candidate_segments(
    pieces: DataFrame, stretches: SaltedTable, sort_rows: int
) -> DataFrame:
    """Return segments with a repeated anchor as pieces, each assigned a `part` within its anchor."""
    candidates = stretches.with_totals(
        ["anchor"], F.count("*").alias("n"), having=F.col("n") > 1
    )
    num_parts = F.ceil(F.col("n") / sort_rows)
    part = F.pmod(F.xxhash64(*PIECE_KEY, "start", "anchor"), num_parts).alias("part")
    segment = F.struct(
        "start", "size", "lead", "anchor", part, (num_parts > 1).alias("in_parts")
    )
    # Two copies of its segments are enough to detect a duplicate row, however often it occurs.
    piece_key = null_safe_key(*PIECE_KEY).alias("piece")
    distinct = F.collect_set(segment)
    doubled = F.when(F.count("*") > F.size(distinct), F.concat(distinct, distinct))
    segment_lists = tabulate(
        candidates.groupBy(piece_key).agg(doubled.otherwise(distinct).alias("wanted"))
    )
    contents = _likely_listed(pieces.select(piece_key, "content"), segment_lists)
    joined = contents.dropDuplicates(["piece"]).join(segment_lists, "piece")
    schema = f"{PIECE_KEY_SCHEMA}, content binary, lead int, anchor long, part long, in_parts boolean"
    flattened = joined.select("piece.*", "content", "wanted").toDF(
        *PIECE_KEY, "content", "wanted"
    )
    return map_chunks(flattened, "content", _extract_segments, schema, CHUNK_BYTES)


def _likely_listed(pieces: DataFrame, lists: DataFrame) -> DataFrame:
    """Prefilter `pieces` to those in `lists` without a shuffle, allowing a few false positives."""
    digest = F.xxhash64("piece")
    key_filter = KeyFilter.of(lists.withColumn("digest", digest), "digest")
    return key_filter.apply(pieces.withColumn("digest", digest)).drop("digest")


def _hash_segment_anchors(
    pieces: pa.RecordBatch, window: int, anchor: int, seed: int
) -> Columns:
    """Return the anchor hash and position of each segment.

    A segment already seen in the same piece is a known duplicate and is not emitted again. The
    first segment in each run of known duplicates carries the length of the run in `echo`.
    """
    data, bounds = flatten_bytes(pieces["content"])
    starts, anchors, ends = segments = find_anchor_segments(
        data, bounds, window, anchor
    )
    piece_idx = np.searchsorted(bounds, starts, "right") - 1
    previous = find_previous_duplicates(data, segments, piece_idx)
    is_duplicate = previous >= 0
    is_duplicate[previous[is_duplicate]] = True

    run_labels = np.where(is_duplicate, piece_idx, -1)
    run_starts = np.flatnonzero(is_duplicate & (np.diff(run_labels, prepend=-1) != 0))
    run_ends = np.flatnonzero(is_duplicate & (np.diff(run_labels, append=-1) != 0))
    run_lengths = np.zeros(len(starts), np.int64)
    run_lengths[run_starts] = ends[run_ends] - starts[run_starts]

    emitted = np.flatnonzero((previous < 0) | (run_lengths > 0))
    raw = data.tobytes()
    digests = (
        xxh3_64_intdigest(raw[offset : offset + anchor], seed)
        for offset in anchors[emitted].tolist()
    )
    position_columns = (
        starts - bounds[piece_idx],
        anchors - starts,
        ends - starts,
        run_lengths,
    )
    return (
        *(pieces[name].take(piece_idx[emitted]) for name in PIECE_KEY),
        np.fromiter(digests, np.uint64, len(emitted)).view(np.int64),
        *(column[emitted] for column in position_columns),
    )


def _extract_segments(pieces: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(pieces["content"])
    piece_idx = np.repeat(
        np.arange(len(pieces)), pieces["wanted"].value_lengths().to_numpy()
    )
    start, size, *other_columns = pieces["wanted"].flatten().flatten()
    offsets = bounds[piece_idx] + start.to_numpy()
    return (
        *(pieces[name].take(piece_idx) for name in DOCUMENT_KEY),
        pieces["origin"].to_numpy()[piece_idx] + start.to_numpy(),
        list(_slice_bytes(data.tobytes(), offsets, offsets + size.to_numpy())),
        *other_columns,
    )


def _compare_segments(
    stretches: pa.RecordBatch, groups: np.ndarray, window: int
) -> Iterator[Columns]:
    """Yield the spans of duplicate windows, then the pieces for the next pass with their content."""
    data, bounds = flatten_bytes(stretches["content"])
    origins = stretches["origin"].to_numpy()
    anchor_offsets = stretches["lead"].to_numpy()
    is_duplicate, is_first = _match_windows(
        data, bounds, anchor_offsets, groups, window
    )

    rows, boundaries = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    rows, starts, ends = rows[::2], boundaries[::2], boundaries[1::2] + window - 1
    key_columns = (stretches[name].take(rows) for name in DOCUMENT_KEY)
    yield *key_columns, origins[rows] + starts, origins[rows] + ends, pa.nulls(
        len(rows)
    )

    is_partitioned = stretches["in_parts"].to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(is_partitioned & is_first.any(axis=1))
    starts = is_first[rows].argmax(axis=1)
    ends = is_first.shape[1] - is_first[rows, ::-1].argmax(axis=1) + window - 1
    contents = list(
        _slice_bytes(data.tobytes(), bounds[rows] + starts, bounds[rows] + ends)
    )
    key_columns = (stretches[name].take(rows) for name in DOCUMENT_KEY)
    yield *key_columns, origins[rows] + starts, origins[rows] + ends, contents


def _match_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (segment, window) masks of the duplicates and first occurrences within each group."""
    anchors = bounds[:-1] + anchor_offsets
    suffix_lengths = np.diff(bounds) - anchor_offsets
    max_windows = int(anchor_offsets.max()) + 1
    forward = sort_suffixes(_suffixes(data, anchors, suffix_lengths, window), groups)
    backward = sort_suffixes(
        _suffixes(data[::-1], len(data) - anchors, anchor_offsets, max_windows), groups
    )
    is_duplicate, is_first = np.zeros((2, len(anchor_offsets), max_windows), bool)
    for lookback in range(max_windows):
        rows = np.flatnonzero(
            (anchor_offsets >= lookback) & (suffix_lengths >= window - lookback)
        )
        window_ids = backward.prefix_classes(lookback) << 32 | forward.prefix_classes(
            window - lookback
        )
        unique = np.unique_all(window_ids[rows])
        is_duplicate[rows, anchor_offsets[rows] - lookback] = (
            unique.counts[unique.inverse_indices] > 1
        )
        first_rows = rows[unique.indices]
        is_first[first_rows, anchor_offsets[first_rows] - lookback] = True
    return is_duplicate, is_first


def _suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return `width` bytes from each start offset, zero-padded beyond the corresponding size."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width) < sizes[:, None])


def _slice_bytes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (
        raw[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
