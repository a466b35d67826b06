"""Near-duplicate detection with SimHash: find documents within a small Hamming distance.

Fingerprints are partitioned as in Manku et al., "Detecting Near-Duplicates for Web Crawling"
(2007): when split into more blocks than the maximum distance, two close fingerprints must agree on
the remaining blocks, so they share a bucket. Each bucket is self-joined using a binary trie. Tasks
return one edge per fingerprint rather than every matching pair, and no close pair is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    map_groups,
    unique_column_name,
    sanitise_text,
)
from kioskflow.llm.core.components import union_pairs, with_component_ids
from kioskflow.llm.core.groups import TILE_COLUMNS, SaltedTable, assign_tiles
from kioskflow.llm.core.spans import DOCUMENT_KEY, document_key, null_safe_key
from kioskflow.llm.core.texts import segment_ids
from kioskflow.llm.dedup.hamming_trie import FINGERPRINT_BITS, find_close_pairs
from kioskflow.sources.workspace import tabulate

HASH_SEED = 42
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)

# Shuffling one extra copy of a fingerprint costs about as much as this many more rows in its bucket.
SHUFFLE_COST = 64


def compute_simhash(content: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, with each bit set if over half the shingle hashes set it."""
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = 8192,
) -> DataFrame:
    """Return one row per document with its id, hex `fingerprint` and near-duplicate cluster id.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words`
    words is joined by spaces and hashed with XXH64; a shorter text is a single shingle. Fingerprints
    are connected if their Hamming distance is at most `max_distance`, and `component_id` is the
    smallest id in the document's connected component.

    A null text or one without words has fingerprint zero, which is matched like any other. Texts
    are never truncated. Duplicate input rows each produce an output row. A row with a null id can
    connect others but never supplies the cluster id, so a cluster of only such rows has a null id.
    No other columns are read, and empty input gives empty output. `slice_rows` is the size at which
    a bucket is split and does not affect the result.
    """
    clusters = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column, slice_rows
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    return clusters.select(
        F.col("doc").alias(id_column), hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = 8192,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`.

    The row with the smallest id is kept. Ties, including clusters whose ids are all null, are
    broken by text hash, and exact duplicates are reduced to one row.
    """
    clusters = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column, slice_rows
    )
    join_key = unique_column_name(docs, "chosen")
    canonical_df = clusters.where(F.col("doc").eqNullSafe(F.col("component_id")))
    canonical_df = (
        canonical_df.groupBy("root")
        .agg(F.min(null_safe_key(*DOCUMENT_KEY)).alias(join_key))
        .drop("root")
    )
    keyed_df = docs.withColumn(
        join_key, null_safe_key(*document_key(id_column, text_column))
    )
    return (
        keyed_df.dropDuplicates([join_key])
        .join(canonical_df, join_key, "semi")
        .drop(join_key)
    )


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two close fingerprints match under at least one.

    More blocks mean more masks but smaller buckets; the block count minimises the estimated cost.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (SHUFFLE_COST + bucket_size)

    block_count = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    boundaries = [FINGERPRINT_BITS * i // block_count for i in range(block_count + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [
        sum(subset) for subset in combinations(block_masks, block_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return edges between distinct `node` fingerprints with the connectivity of all close pairs."""
    masks = F.lit(bucket_masks(nodes.count(), max_distance)).cast("array<long>")
    exploded_df = nodes.select("node", F.explode(masks).alias("mask"))
    exploded_df = exploded_df.withColumn(
        "bits", F.col("node").bitwiseAND(F.col("mask"))
    )
    tiles = assign_tiles(exploded_df, ["mask", "bits"], "node", slice_rows)
    self_join = partial(_link_within_buckets, max_distance=max_distance)
    return map_groups(
        tiles, ["mask", "bits", *TILE_COLUMNS], self_join, "node long, root long"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    slice_rows: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )

    def hash_batch(contents: pa.Array) -> Columns:
        return [
            [
                compute_simhash(content, shingle_words)
                for content in contents.to_pylist()
            ]
        ]

    hashed = apply_arrow_udf(
        docs, [sanitise_text(text_column).cast("binary")], hash_batch, "node long"
    )
    key = document_key(id_column, text_column)
    fingerprints = SaltedTable(docs.select(*key, hashed["node"].alias("node")))
    nodes = tabulate(
        fingerprints.rows.groupBy("node").agg(F.min("doc").alias("first_id"))
    )
    edges = build_fingerprint_edges(nodes, max_distance, slice_rows)
    return fingerprints.with_lookup(with_component_ids(nodes, edges), ["node"])


def _link_within_buckets(
    rows: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[Columns]:
    values = rows["node"].to_numpy().view(np.uint64)
    values = values[np.lexsort((values, segment_ids(bounds)))]
    roots = np.arange(len(values))
    for left, right in find_close_pairs(values, bounds, max_distance, roots):
        union_pairs(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    yield values[non_roots].view(np.int64), values[roots[non_roots]].view(np.int64)
