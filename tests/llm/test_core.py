import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kioskflow.llm.core import nibbles, vocabulary
from kioskflow.llm.core.batches import (
    chunk_slices,
    rechunk_batches,
    map_groups,
    sanitise_text,
)
from kioskflow.llm.core.blocks import split_broadcast_blocks
from kioskflow.llm.core.by_text import (
    compute_text_features,
    deduplicate_texts,
    join_text_results,
)
from kioskflow.llm.core.components import find_component_roots
from kioskflow.llm.core.groups import TILE_COLUMNS, SaltedTable, assign_tiles
from kioskflow.llm.core.spans import (
    document_key,
    merge_spans,
    with_spans_removed,
    without_spans,
)
from kioskflow.sources.workspace import tabulate
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import (
    create_df,
    has_passthrough_columns,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import list_scratch_tables

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


@pytest.fixture
def spread_out(spark):
    """Split small inputs across many partitions and batches to simulate large ones."""
    original_conf = {key: spark.conf.get(key) for key in MULTI_PARTITION_CONF}
    for key, value in MULTI_PARTITION_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_chunk_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc"])
    assert list(chunk_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(chunk_slices(texts[:0], 10)) == []


def test_merges_adjacent_and_overlapping_spans():
    merged = merge_spans([(5, 7), (0, 2), (2, 3), (5, 6)])
    assert merged == [(0, 3), (5, 7)]
    assert without_spans(b"01234567", merged) == b"347"


def test_map_groups_keeps_groups_intact_across_batches(spark, spread_out):
    df = spark.range(500).select(F.floor(F.sqrt("id")).alias("key"))

    def get_group_sizes(batch, bounds):
        yield batch["key"].take(bounds[:-1]), np.diff(bounds)

    actual = map_groups(df, ["key"], get_group_sizes, "key long, n long").collect()
    assert sorted(actual) == sorted(Counter(int(n**0.5) for n in range(500)).items())


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, spread_out
):
    df = spark.range(6000).select(
        F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key")
    )
    joined_df = SaltedTable(df).with_totals(["key"], F.count("*").alias("n"))
    actual = collect_dicts(joined_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row["n"] for row in actual) == {3000: 3000, 1: 3000}
    assert (
        max(Counter(row["task"] for row in actual if row["key"] == 0).values())
        < 3000 / 5
    )


@pytest.mark.parametrize(
    ("hot_id", "hot_text", "kept"), [(7, "copy", b"opy"), (None, None, b"")]
)
def test_span_removal_distributes_hot_document_across_partitions(
    spark, spread_out, everything_hot, hot_id, hot_text, kept
):
    is_hot = F.col("id") % 3 == 0
    docs = spark.range(1200, numPartitions=16).select(
        F.when(is_hot, hot_id).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_hot, hot_text).otherwise("other").alias("text"),
    )
    key = document_key("doc_id", "text")
    first_byte_span = F.lit(0).cast("long").alias("start"), F.lit(1).cast("long").alias(
        "end"
    )
    spans = docs.where("text IS NOT NULL").select(*key, *first_byte_span)
    result_df = with_spans_removed(
        add_conflicting_columns(docs), key, sanitise_text("text"), spans, "cut"
    )
    actual = collect_dicts(result_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row["cut"]["kept"] for row in actual) == {kept: 400, b"ther": 800}
    assert (
        max(Counter(row["task"] for row in actual if row["text"] == hot_text).values())
        <= 200
    )
    assert has_passthrough_columns(actual)


def test_tiles_stay_small_and_cover_all_pairs_in_large_group(spark):
    df = spark.range(205).withColumn("key", (F.col("id") >= 200).cast("int"))
    tiled_df = assign_tiles(df, ["key"], "id", 25)
    tiles = [
        ids
        for *_, ids in tiled_df.groupBy("key", *TILE_COLUMNS)
        .agg(F.collect_list("id"))
        .collect()
    ]
    covered_pairs = {pair for ids in tiles for pair in combinations(sorted(ids), 2)}
    assert covered_pairs == {
        *combinations(range(200), 2),
        *combinations(range(200, 205), 2),
    }
    assert max(map(len, tiles)) < 80


def test_broadcast_blocks_are_bounded_and_contain_each_row_once(spark):
    block_dfs = split_broadcast_blocks(spark.range(100), F.lit(10), 400)
    blocks = [block.toArrow()["id"].to_pylist() for block in block_dfs]
    assert sorted(sum(blocks, [])) == list(range(100))
    assert max(map(len, blocks)) <= 41


def test_connected_components_of_path_star_and_random_graphs(spark, spread_out):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(150, 299)), (7, 7)]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    ] * 2
    expected = [
        pair
        for pair in enumerate(find_connected_components(500, edges))
        if pair[0] != pair[1]
    ]
    tables_before = list_scratch_tables(spark)
    roots_df = find_component_roots(create_df(spark, edges, "node long, root long"))
    assert sorted(roots_df.collect()) == expected
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_rechunk_combines_rows_across_batches():
    batches = [
        pa.record_batch({"text": ["a" * 9] * 5})[:num_rows]
        for num_rows in (1, 1, 0, 5, 1)
    ]
    assert [len(chunk) for chunk in rechunk_batches(batches, "text", 30)] == [3, 3, 2]


def test_nibbles_round_trip_full_range_and_unpack_zero_bytes_as_zero():
    values = np.arange(nibbles.LOWEST, nibbles.HIGHEST + 1)[:, None] * [1, 0, 1]
    unpacked = nibbles.unpack(nibbles.binary_to_matrix(nibbles.pack(values), 2))
    assert unpacked.tolist() == np.pad(values, ((0, 0), (0, 1))).tolist()
    assert not nibbles.unpack_unit_vectors(np.zeros((1, 2), np.uint8)).any()


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, 0), (12, 10), (500, 10), (1010, 1010)]
)
def test_frequent_key_count_never_exceeds_limit(spark, limit, expected):
    counts = create_df(
        spark, [(1,)] * 1000 + [(2**power,) for power in range(1, 11)], "n long"
    )
    assert counts.where(vocabulary.is_frequent(counts, limit)).count() == expected


def test_feature_join_distributes_hot_text_across_partitions(
    spark, spread_out, everything_hot
):
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    docs = add_conflicting_columns(
        spark.range(1200, numPartitions=16).select(text.alias("text"))
    )
    features_df = compute_text_features(
        docs, F.col("text"), lambda texts: [texts], "same string"
    )
    joined_df = join_text_results(
        docs, F.col("text"), tabulate(deduplicate_texts(features_df)), "known"
    )
    actual = collect_dicts(joined_df.withColumn("task", F.spark_partition_id()))
    assert len(actual) == 1200 and has_passthrough_columns(actual)
    assert all(row["known"] == {"same": row["text"]} for row in actual)
    assert (
        max(Counter(row["task"] for row in actual if row["text"] == "copy").values())
        <= 200
    )
