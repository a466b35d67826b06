import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kioskflow.sources import layers
from kioskflow.sources.layers import Journal, SummedTable, UpsertTable
from kioskflow.sources.workspace import tabulate
from kioskflow.streaming.batches import process_available_batches
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_query_plan,
    list_scratch_tables,
)

SCHEMA = "sack_id bigint, item_id int, amount bigint"
KEYS = ["sack_id", "item_id"]
BATCHES = [
    [(1, 1, 10), (1, None, 5), (2, 1, 20)],
    [],
    [(1, None, 1), (2, 1, None), (3, 1, 7)],
]
EXPECTED_ROWS = {
    Journal: [*BATCHES[0], *BATCHES[2]],
    SummedTable: [(1, 1, 10), (1, None, 6), (2, 1, 20), (3, 1, 7)],
    UpsertTable: [(1, 1, 10), (1, None, 1), (2, 1, None), (3, 1, 7)],
}


def build_table(table_cls, spark, path, batches):
    table = table_cls(spark, str(path), SCHEMA, KEYS, F.col("sack_id"))
    for batch_id, rows in enumerate(batches):
        table.add(create_df(spark, SCHEMA, rows), batch_id)
    return table


@pytest.mark.parametrize("kind", EXPECTED_ROWS)
def test_read_returns_same_rows_before_and_after_compaction(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(layers, "LAYERS_PER_COMPACTION", 3)
    table = build_table(kind, spark, tmp_path, BATCHES)
    assert_same_rows(table.read(), EXPECTED_ROWS[kind])

    table.compact()
    table.add(create_df(spark, SCHEMA, BATCHES[2]), batch=2)

    assert len(table.layers()) == 1
    assert_same_rows(table.read(), EXPECTED_ROWS[kind])


def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "LAYERS_PER_COMPACTION", 2)
    large_batch = [(sack_id, 1, 1) for sack_id in range(100)]
    table = build_table(
        SummedTable, spark, tmp_path, [large_batch, large_batch[:2], large_batch[:3]]
    )
    large_layer = table.layers()[0]

    table.compact()

    assert table.layers()[0] == large_layer and [
        layer.rows for layer in table.layers()
    ] == [100, 3]


def test_compaction_skips_batch_that_may_be_replayed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "LAYERS_PER_COMPACTION", 2)
    table = build_table(
        SummedTable, spark, tmp_path, [BATCHES[0], BATCHES[0], BATCHES[2]]
    )

    table.compact(before=2)

    assert [layer.batch for layer in table.layers()] == [1, 2]
    assert_same_rows(table.added_by(2), BATCHES[2])


def test_layer_count_stays_bounded_for_batches_spanning_full_key_range(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    for batch_id in range(100):
        rows = [
            (sack_id, batch_id, 1) for sack_id in (0, batch_id // 2 + 1, batch_id + 2)
        ]
        pq.write_table(
            create_arrow_table(StructType.fromDDL(SCHEMA), rows),
            input_dir / f"{batch_id}.parquet",
        )
    table = build_table(SummedTable, spark, tmp_path / "table", [])
    snapshots = []

    def process_batch(batch_df, batch_id):
        snapshots.append(table.layers())
        batch_df = tabulate(batch_df) if batch_id % 25 == 0 else batch_df
        table.matching(batch_df, batch_id)
        table.add(batch_df, batch_id)

    scratch_before = list_scratch_tables(spark)
    stream = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    process_available_batches(stream, str(tmp_path), process_batch, table)

    assert len(snapshots) == 100 and table.read().count() == 300
    assert max(map(len, snapshots)) <= layers.LAYERS_PER_COMPACTION + math.log2(100)
    assert sum(layer.rows for layer in set(sum(snapshots, []))) < 300 * math.log2(100)
    assert not list_scratch_tables(spark) - scratch_before


def test_matching_pushes_down_batch_key_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_RANGES", 3)
    boundary_rows = [(-(2**63), 1, 1), (2**63 - 1, 1, 1)]
    table = build_table(
        Journal,
        spark,
        tmp_path,
        [[(sack_id, 1, 1) for sack_id in range(1000)], boundary_rows],
    )
    lookup_rows = [(sack_id, 1, 1) for sack_id in (3, 500, 502, 990, 999)]

    result = table.matching(create_df(spark, SCHEMA, lookup_rows), before=2)

    assert_same_rows(result, lookup_rows)
    pushed_bounds = re.findall(
        r"OrEqual\(_place,(\d+)\)", get_query_plan(result, "formatted")
    )
    assert pushed_bounds == ["3", "3", "500", "502", "990", "999"]
    assert_same_rows(
        table.matching(create_df(spark, SCHEMA, boundary_rows), before=2), boundary_rows
    )
    assert_same_rows(
        table.matching(create_df(spark, SCHEMA, boundary_rows), before=1), []
    )
