"""Mark and remove passages that training documents share with a benchmark.

One FM-index is built per shard of documents and queried for every benchmark window. A small
benchmark is searched as soon as each index is built, so nothing is written or shuffled. For a
larger one, the indexes are materialised and searched one broadcast block at a time. Only the hits
are written between blocks, and the texts are not read again until the hits are joined back.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    rechunk_batches,
    map_batches,
    unique_column_name,
    sanitise_text,
)
from kioskflow.llm.core.blocks import split_broadcast_blocks
from kioskflow.llm.core.by_text import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    deduplicate_texts,
    select_keyed_texts,
    join_text_results,
)
from kioskflow.llm.core.spans import (
    SPANS_TYPE,
    merge_spans,
    to_span_lists,
    without_spans,
)
from kioskflow.llm.core.texts import Tokens
from kioskflow.llm.decontamination.shards import (
    Hits,
    ShardIndex,
    BenchmarkWindows,
    tokenise_words,
)
from kioskflow.operators.hot_keys import ROW_COUNT_COLUMN
from kioskflow.sources.workspace import (
    LARGE_VALUE_PARQUET_OPTIONS,
    ScratchScope,
    tabulate,
)

OVERLAP_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, removed_spans {SPANS_TYPE}, cut_text string"


def mark_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Find every n-gram of `window_words` words that a document shares with a benchmark item.

    Matching is case-insensitive for A to Z, and non-alphanumeric ASCII characters are treated as
    word separators. An item shorter than `window_words` is a single window. Adds the following
    columns, replacing any with the same names:

    - `n_words` and `n_hit`: the word count and the number of words covered by a matching window;
    - `item_ids`: the distinct IDs of the matched items, as sorted strings;
    - `removed_spans`: the byte ranges of the maximal runs of matched words;
    - `kept_text`: the text with those spans removed.

    All rows are returned, duplicate rows get the same result, and empty input gives empty output.
    Null text is treated as empty, and long texts are never truncated. An item with no words matches
    nothing; an item with a null ID is matched but omitted from `item_ids`. The benchmark is
    broadcast in blocks of up to `block_bytes`. Search cost is roughly independent of shard size, so
    shards grow from `shard_bytes` to the block size. Neither setting affects the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    hits_column = unique_column_name(docs, "hits")
    text = sanitise_text(text_column)
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("id"),
        sanitise_text(item_text_column).alias("text"),
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "id", "text"))
    benchmark_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if benchmark_bytes <= min(shard_bytes, block_bytes):
        windows = BenchmarkWindows(items.toArrow(), window_words)
        annotated = _search_single_block(docs, text, windows, hits_column, shard_bytes)
    else:
        blocks = split_broadcast_blocks(items, item_bytes, block_bytes)
        block_windows = (
            BenchmarkWindows(block.toArrow(), window_words) for block in blocks
        )
        shard_bytes = max(shard_bytes, benchmark_bytes // len(blocks))
        annotated = _search_stored_shards(
            docs, text, block_windows, hits_column, shard_bytes
        )
    overlap = F.col(hits_column)
    new_columns = {
        field: overlap[field]
        for field in ("n_words", "n_hit", "item_ids", "removed_spans")
    }
    new_columns["kept_text"] = F.coalesce(overlap["cut_text"], text)
    return annotated.withColumns(new_columns).drop(hits_column)


def _search_single_block(
    docs: DataFrame,
    text: Column,
    windows: BenchmarkWindows,
    output_column: str,
    shard_bytes: int,
) -> DataFrame:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(windows)

    def search_shard(texts: pa.Array) -> Columns:
        words = tokenise_words(texts)
        hits = ShardIndex(words).search(broadcast_windows.value)
        return _compute_overlaps(
            texts, words, (hits.get(doc, Hits([], [])) for doc in range(len(texts)))
        )

    return docs.withColumn(
        output_column,
        apply_arrow_udf(docs, [text], search_shard, OVERLAP_SCHEMA, shard_bytes),
    )


def _search_stored_shards(
    docs: DataFrame,
    text: Column,
    blocks: Iterable[BenchmarkWindows],
    output_column: str,
    shard_bytes: int,
) -> DataFrame:
    with ScratchScope() as scratch:
        keyed_texts = select_keyed_texts(docs, text)
        indexes = map_batches(
            keyed_texts, partial(_build_shard_indexes, size=shard_bytes), "shard binary"
        )
        shards = tabulate(indexes, LARGE_VALUE_PARQUET_OPTIONS)
        block_hits = reduce(
            DataFrame.union, (_find_hits(shards, windows) for windows in blocks)
        )
        aggregates = (
            F.flatten(F.collect_list(name)).alias(name) for name in Hits._fields
        )
        hits = scratch.keep(
            tabulate(
                block_hits.groupBy(TEXT_KEY).agg(
                    F.max(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN), *aggregates
                )
            )
        )

    def summarise_hits(texts: pa.Array, spans: pa.Array, ids: pa.Array) -> Columns:
        raw_hits = zip(to_span_lists(spans), ids.to_pylist(), strict=True)
        merged_hits = (
            Hits(merge_spans(word_spans), sorted(set(item_ids or ())))
            for word_spans, item_ids in raw_hits
        )
        return _compute_overlaps(texts, tokenise_words(texts), merged_hits)

    inputs = [text, *(F.col(output_column)[name] for name in Hits._fields)]
    overlaps = apply_arrow_udf(docs, inputs, summarise_hits, OVERLAP_SCHEMA)
    return join_text_results(docs, text, hits, output_column).withColumn(
        output_column, overlaps
    )


def _build_shard_indexes(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[Columns]:
    for batch in rechunk_batches(batches, "text", size):
        keys = np.column_stack(batch.select(TEXT_KEY).columns)
        yield ([pickle.dumps((keys, ShardIndex(tokenise_words(batch["text"]))))],)


def _find_hits(shards: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Return a materialised table of `Hits` for each distinct text with at least one match."""
    broadcast_windows = shards.sparkSession.sparkContext.broadcast(windows)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pickled_shard in (value for batch in batches for value in batch["shard"]):
            keys, shard = pickle.loads(pickled_shard.as_buffer())
            if hits := shard.search(broadcast_windows.value):
                yield *keys[list(hits)].T, *zip(*hits.values(), strict=True)

    schema = f"{TEXT_KEY_SCHEMA}, word_spans {SPANS_TYPE}, item_ids array<string>"
    block_hits = tabulate(
        deduplicate_texts(map_batches(shards, search_partition, schema))
    )
    broadcast_windows.destroy()
    return block_hits


def _compute_overlaps(texts: pa.Array, words: Tokens, hits: Iterable[Hits]) -> Columns:
    """Compute the `OVERLAP_SCHEMA` columns from each text's hits."""
    rows = []
    for doc, (word_spans, item_ids) in enumerate(hits):
        first, stop = words.bounds[doc : doc + 2]
        byte_spans = [
            (words.starts[first + start], words.ends[first + end - 1])
            for start, end in word_spans
        ]
        cut_text = (
            without_spans(texts[doc].as_py().encode(), byte_spans).decode()
            if word_spans
            else None
        )
        n_hit = sum(end - start for start, end in word_spans)
        rows.append((stop - first, n_hit, item_ids, byte_spans, cut_text))
    return list(zip(*rows, strict=True))
