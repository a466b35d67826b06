"""Removing byte ranges from documents."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    unique_column_name,
    sanitise_text,
)
from kioskflow.operators.hot_keys import (
    SALT_COLUMN,
    has_hot_group,
    get_salt_count,
    explode_salts,
)
from kioskflow.sources.workspace import tabulate

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Documents are keyed by id and text hash, since ids may be null or duplicated.
DOCUMENT_KEY = ("doc", "text_hash")


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns."""
    key_columns = F.col(id_column).cast("long"), F.xxhash64(sanitise_text(text_column))
    return [
        column.alias(name)
        for column, name in zip(key_columns, DOCUMENT_KEY, strict=True)
    ]


def null_safe_key(*columns: Column | str) -> Column:
    """Combine long columns into a single struct key in which nulls compare equal.

    The key has the same type regardless of column nullability. Otherwise Spark would cast one side
    of a join and reshuffle it, even if it is already partitioned by that key.
    """
    fields = ", ".join(f"part_{i}: long" for i in range(len(columns)))
    return F.struct(*columns).cast(f"struct<{fields}>")


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(content: bytes, merged: list[Span]) -> bytes:
    offsets = [0, *(offset for span in merged for offset in span), len(content)]
    return b"".join(
        content[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def to_span_lists(spans: pa.Array) -> list[list[Span]]:
    """Convert an Arrow column of `SPANS_TYPE` to Python lists. Nulls become empty lists."""
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    pairs = zip(starts, ends, strict=True)
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    return [[next(pairs) for _ in range(count)] for count in counts]


def with_spans_removed(
    docs: DataFrame,
    key_columns: list[Column],
    content: Column,
    spans: DataFrame,
    output_column: str,
) -> DataFrame:
    """Add the struct `output_column` with the `kept` bytes of `content` and the merged `spans`.

    `spans` has one row per range to remove, with the `DOCUMENT_KEY` columns, `start` and `end`.
    """
    match_column = unique_column_name(docs, "found")
    span_lists = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    span_lists = tabulate(span_lists)
    inputs = [content.cast("binary"), F.col(match_column)["spans"]]
    result = apply_arrow_udf(
        docs, inputs, _remove_spans_batch, f"kept binary, spans {SPANS_TYPE}"
    )
    return (
        _join_document_lists(docs, key_columns, span_lists, match_column)
        .withColumn(output_column, result)
        .drop(match_column)
    )


def _join_document_lists(
    docs: DataFrame, key_columns: list[Column], span_lists: DataFrame, match_column: str
) -> DataFrame:
    """Left join each document's row of `span_lists` as the struct `match_column`, null if unmatched.

    Heavily duplicated documents are salted by each row's source partition id, which is stable
    across task retries.
    """
    conditions = [
        column.eqNullSafe(F.col(match_column)[name])
        for column, name in zip(key_columns, DOCUMENT_KEY, strict=True)
    ]
    hash_column = unique_column_name(docs, "document_id")
    salt_column = unique_column_name(docs, "salt")
    docs = docs.withColumn(hash_column, F.xxhash64(*key_columns))
    salt_count = None
    # A hot document key implies a hot id, so check ids first to avoid scanning the text column.
    if has_hot_group(docs.select(key_columns[0]), DOCUMENT_KEY[:1]):
        salt_count = get_salt_count(docs.select(hash_column), [hash_column])
    if salt_count is not None:
        docs = docs.withColumn(salt_column, F.pmod(F.spark_partition_id(), salt_count))
        span_lists = explode_salts(
            span_lists.withColumn(hash_column, F.xxhash64(*DOCUMENT_KEY)), salt_count
        )
        conditions.append(F.col(salt_column) == F.col(match_column)[SALT_COLUMN])
    # Span lists are far larger in memory than on disk, so never broadcast them. A shuffle hash join
    # also avoids sorting the documents.
    span_lists = span_lists.select(F.struct("*").alias(match_column)).hint(
        "shuffle_hash"
    )
    return docs.join(span_lists, conditions, "left").drop(hash_column, salt_column)


def _remove_spans_batch(contents: pa.Array, spans: pa.Array) -> Columns:
    merged = [merge_spans(doc_spans) for doc_spans in to_span_lists(spans)]
    return list(map(without_spans, contents.to_pylist(), merged)), merged
