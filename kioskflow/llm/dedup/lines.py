"""Deduplicate sequences of consecutive lines across a corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kioskflow.llm.core.batches import (
    Columns,
    map_chunks,
    unique_column_name,
    sanitise_text,
)
from kioskflow.llm.core.groups import SaltedTable
from kioskflow.llm.core.spans import DOCUMENT_KEY, document_key, with_spans_removed


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate windows of `window_lines` lines, keeping the first occurrence of each.

    Lines are split on line feeds and compared with surrounding ASCII whitespace stripped. Blank
    lines don't count towards a window and are removed only when inside a removed one. Windows
    overlap, are identified by a 128-bit hash, and are all evaluated against the original input.
    Occurrences are ordered by document ID, nulls first, and then by position in the text. Adds the
    following columns, replacing any with the same names:

    - `kept_text`: the remaining lines, joined by line feeds;
    - `removed_spans`: the maximal removed byte ranges, counting a line feed for each line;
    - `n_lines_removed`.

    All rows are returned. Null text is treated as empty, and a text with too few lines is left
    unchanged. Long texts are never truncated. Different texts with the same ID are ordered by hash.
    Rows with the same ID and text are treated as one document and get the same result. Empty input
    gives empty output.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    key = document_key(id_column, text_column)
    text = sanitise_text(text_column)
    contents = docs.select(*key, text.cast("binary").alias("content"))
    schema = "doc long, text_hash long, digest binary, start long, end long"
    windows = map_chunks(
        contents, "content", partial(_hash_line_windows, size=window_lines), schema
    )
    position = F.struct(*DOCUMENT_KEY, "start")
    repeated = SaltedTable(windows).with_totals(
        ["digest"],
        F.min(position).alias("first"),
        F.count("*").alias("n"),
        having=F.col("n") > 1,
    )
    duplicates = repeated.where(position != F.col("first"))

    result_column = unique_column_name(docs, "cut")
    terminated_text = F.concat(text, F.lit("\n"))
    kept_bytes = F.col(result_column)["kept"]
    spans = F.col(result_column)["spans"]
    lines_before = F.regexp_count(terminated_text, F.lit("\n"))
    lines_after = F.regexp_count(kept_bytes.cast("string"), F.lit("\n"))
    new_columns = {
        "kept_text": F.substring(kept_bytes, 1, F.length(kept_bytes) - 1).cast(
            "string"
        ),
        "removed_spans": spans,
        "n_lines_removed": F.when(F.size(spans) > 0, lines_before - lines_after)
        .otherwise(0)
        .cast("long"),
    }
    return (
        with_spans_removed(docs, key, terminated_text, duplicates, result_column)
        .withColumns(new_columns)
        .drop(result_column)
    )


def _hash_line_windows(docs: pa.RecordBatch, size: int) -> Columns:
    window_counts = []
    digests = []
    starts = []
    ends = []
    for content in docs["content"].to_pylist():
        lines, line_starts, line_ends = _non_blank_lines(content)
        n_windows = max(len(lines) - size + 1, 0)
        window_counts.append(n_windows)
        digests += [
            xxh3_128_digest(b"\n".join(lines[i : i + size])) for i in range(n_windows)
        ]
        starts += line_starts[:n_windows]
        ends += line_ends[size - 1 :]
    doc_indices = np.repeat(np.arange(len(docs)), window_counts)
    return (
        *(docs[name].take(doc_indices) for name in DOCUMENT_KEY),
        digests,
        starts,
        ends,
    )


def _non_blank_lines(content: bytes) -> tuple[list[bytes], list[int], list[int]]:
    """Return the trimmed non-blank lines and their start and end offsets, including line feeds."""
    lines, starts, ends, end = [], [], [], 0
    for line in content.split(b"\n"):
        start, end = end, end + len(line) + 1
        if trimmed := line.strip():
            lines.append(trimmed)
            starts.append(start)
            ends.append(end)
    return lines, starts, ends
