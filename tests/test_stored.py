import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kioskflow.sources.catalog import publish, read_published
from kioskflow.sources.files import StoragePath
from kioskflow.sources.schemas import SchemaError
from kioskflow.sources.stored import StoredTable
from tests.support import assert_same_rows, create_df

SCHEMA = "part int, key int, amount bigint"
INITIAL_ROWS = [(1, 1, 10), (1, None, 11), (2, 1, 20), (-3, 1, 30)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, partition_by="part"
    )
    stored_table.replace(create_df(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def with_write_failure(df):
    return df.repartition(2).withColumn("amount", F.raise_error("lost").cast("long"))


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path), SCHEMA).read()
    assert (df.columns, df.count()) == (["part", "key", "amount"], 0)


def test_partition_overwrite_preserves_other_partitions(spark, table):
    dirs_before = table.live_folders()

    table.replace(create_df(spark, SCHEMA, [(1, 5, 50)]), partitions=[1, 2])

    assert_same_rows(table.read(), [(1, 5, 50), (-3, 1, 30)])
    assert table.partitions() == {"1", "2", "-3"}
    assert [
        Path(path).name for path in set(dirs_before) & set(table.live_folders())
    ] == ["part=-3"]


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(create_df(spark, SCHEMA, [(2, 5, 50)]), partitions=[1])
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_append_rejects_column_type_mismatch(spark, table):
    with pytest.raises(SchemaError, match="amount is double"):
        table.append(
            create_df(spark, "part int, key int, amount double", [(1, 1, 0.5)])
        )


def test_reads_are_snapshot_isolated(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, []))
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert_same_rows(table.read(), [])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    df = create_df(spark, SCHEMA, [(1, 5, 50)])
    with pytest.raises(PySparkException, match="lost"):
        table.append(with_write_failure(df), batch=0)
    assert_same_rows(table.read(), INITIAL_ROWS)

    table.append(df, batch=0)
    assert_same_rows(table.read(), [*INITIAL_ROWS, (1, 5, 50)])


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in [0, 0, 1, 2, 1, 3, 4, 5, 5, 6, 7, 8, 0]:
        reopened_table = StoredTable(spark, table.path, SCHEMA, partition_by="part")
        reopened_table.append(create_df(spark, SCHEMA, [(9, batch_id, 0)]), batch_id)
    assert_same_rows(table.read([9]), [(9, batch_id, 0) for batch_id in range(9)])


def test_upsert_inserts_updates_and_deletes(spark, table):
    changes_df = create_df(spark, SCHEMA, [(1, None, 12), (2, 1, None), (4, 1, 40)])
    table.upsert(changes_df, ["part", "key"], keep=F.col("amount") > 0)
    assert_same_rows(table.read(), [(1, 1, 10), (1, None, 12), (-3, 1, 30), (4, 1, 40)])


def test_accumulate_aggregates_increments_into_existing_rows(spark, table):
    increments_df = create_df(spark, SCHEMA, [(1, None, 1), (1, 2, 2)])
    for _ in range(2):
        table.accumulate(
            increments_df,
            ["part", "key"],
            lambda grouped: grouped.agg(F.sum("amount").alias("amount")),
            0,
        )
    assert_same_rows(table.read([1]), [(1, 1, 10), (1, None, 12), (1, 2, 2)])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = StoragePath(spark, str(tmp_path))
    directory.create_text("1.json", "первый")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert (directory.names(), directory.read_text("1.json")) == (["1.json"], "первый")


def test_publish_replaces_table_for_other_sessions(spark, tmp_path):
    output_dir = os.path.relpath(tmp_path / "planner's runs")
    publish(create_df(spark, SCHEMA, INITIAL_ROWS), "replaced", output_dir)
    publish(create_df(spark, SCHEMA, [(7, 7, 7)]), "replaced", output_dir)
    assert_same_rows(spark.newSession().table("replaced"), [(7, 7, 7)])

    with pytest.raises(PySparkException, match="lost"):
        publish(
            with_write_failure(create_df(spark, SCHEMA, INITIAL_ROWS)),
            "replaced",
            output_dir,
        )
    assert_same_rows(spark.table("replaced"), [(7, 7, 7)])

    assert_same_rows(publish(create_df(spark, SCHEMA, []), "replaced"), [])


def test_existing_reader_session_sees_latest_published_run(spark, tmp_path):
    reader_session = spark.newSession()
    for rows in (INITIAL_ROWS, [(7, 7, 7)]):
        publish(create_df(spark, SCHEMA, rows), "reread", str(tmp_path))
        assert_same_rows(reader_session.sql("SELECT * FROM reread"), rows)
        assert_same_rows(read_published(reader_session, "reread", str(tmp_path)), rows)
    with pytest.raises(FileNotFoundError):
        read_published(spark, "never_published", str(tmp_path))


READER_SCRIPT = """
import sys
from kioskflow.session import build_session
from kioskflow.sources.catalog import read_published
spark = build_session("reader", {"spark.master": "local[1]"})
print([tuple(row) for row in read_published(spark, "lasting", sys.argv[1]).collect()])
"""


def test_separate_application_reads_latest_published_run(spark, tmp_path):
    for rows in (INITIAL_ROWS, [(7, 7, 7)]):
        publish(create_df(spark, SCHEMA, rows), "lasting", str(tmp_path))
    command = [sys.executable, "-c", READER_SCRIPT, str(tmp_path)]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    )
    assert result.stdout.strip() == "[(7, 7, 7)]"


def test_publish_does_not_overwrite_table_it_does_not_own(spark):
    create_df(spark, SCHEMA, INITIAL_ROWS).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="is taken"):
        publish(create_df(spark, SCHEMA, []), "foreign_table")
    assert_same_rows(spark.table("foreign_table"), INITIAL_ROWS)
