"""Test that scratch tables are cleaned up after use and that no other data is deleted."""

from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kioskflow.operators.chains import chain_ends, chain_flows
from kioskflow.sources.workspace import (
    SHUFFLE_CLEANUP_KEY,
    ScratchScope,
    discard,
    materialize,
    tabulate,
)
from tests.support import list_scratch_tables


@pytest.mark.parametrize("write", [tabulate, materialize])
def test_scope_drops_scratch_tables_unless_retained(spark, write):
    tables_before = list_scratch_tables(spark)
    with ScratchScope():
        with ScratchScope() as inner_scope:
            retained_df = inner_scope.keep(write(write(spark.range(5)).where("id > 1")))
            assert len(list_scratch_tables(spark) - tables_before) == 2
        assert (
            len(list_scratch_tables(spark) - tables_before) == 1
            and retained_df.count() == 3
        )
    assert not list_scratch_tables(spark) - tables_before


def test_scope_drops_scratch_tables_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(PySparkException), ScratchScope():
        tabulate(tabulate(spark.range(5)).select((1 / F.col("id")).alias("inverse")))
    assert not list_scratch_tables(spark) - tables_before


def test_discard_drops_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    tables_before = list_scratch_tables(spark)
    scratch_df = tabulate(source_df)

    discard(source_df, scratch_df.select("id"))
    assert source_df.count() == scratch_df.count() == 3

    discard(scratch_df, scratch_df)
    assert not list_scratch_tables(spark) - tables_before and source_df.count() == 3


def test_shuffle_files_are_deleted_after_table_write(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    scratch_df = tabulate(spark.range(1000).repartition(4))
    deadline = monotonic() + 10
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert (
        scratch_df.count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )


@pytest.mark.parametrize("walk", [chain_ends, chain_flows])
def test_iterative_chain_traversal_retains_one_scratch_table(spark, walk):
    edges_df = (
        spark.range(20)
        .select("id", F.col("id") + 1, F.lit(1))
        .toDF("node", "next", "own")
    )
    tables_before = list_scratch_tables(spark)
    result_df = walk(edges_df)
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert result_df.select("end").distinct().collect() == [(19,)]
