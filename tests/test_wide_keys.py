"""Test that stored, sketch and streaming jobs preserve 19-digit IDs, like the two main reports."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kioskflow.operators.joins import lookup
from kioskflow.plans.registry import JOBS
from kioskflow.rules import DispatchRules
from kioskflow.sources.layers import Journal
from kioskflow.sources.normalised import load_normalised_tables
from kioskflow.sources.schemas import SCHEMAS, WIDE_ID, SchemaError
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.workspace import ScratchScope
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    run_sql,
    settings,
)
from tests.test_jobs_match_sql import SQL_BY_JOB

WIDE_ID_LIMIT = Decimal(10**19)


@pytest.fixture(scope="module")
def wide_dir(spark, messy_dir, tmp_path_factory) -> str:
    def widen_id(name: str):
        keep_value = (F.col(name) <= 0) | F.col(name).isin(
            *DispatchRules.catalogue_families
        )
        return (
            F.when(keep_value, F.col(name))
            .otherwise(WIDE_ID_LIMIT - F.col(name))
            .cast(WIDE_ID)
        )

    output_dir = tmp_path_factory.mktemp("wide")
    for table in SCHEMAS:
        df = spark.read.parquet(f"{messy_dir}/{table}.parquet")
        id_columns = {
            name: widen_id(name) for name in df.columns if name.endswith("_id")
        }
        df.withColumns(id_columns).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["forecast_region_refresh", "late_bookings_merge", "stream_check_matching"]
)
def test_stored_jobs_match_reference_sql(spark, wide_dir, name):
    assert_same_rows(JOBS[name](spark, wide_dir), run_sql(wide_dir, SQL_BY_JOB[name]))


def test_sketch_outlet_counts_match_for_wide_and_narrow_ids(spark, messy_dir, wide_dir):
    narrow_df, wide_df = (
        JOBS["approx_family_reach"](spark, path) for path in (messy_dir, wide_dir)
    )
    assert_same_rows(wide_df.drop("family_id"), narrow_df.drop("family_id"))


def test_reopened_table_preserves_id_type_from_first_write(spark, tmp_path):
    def open_tables() -> tuple[StoredTable, Journal]:
        append_only_table = Journal(
            spark, f"{tmp_path}/journal", "a_id long", ["a_id"], F.col("a_id")
        )
        return StoredTable(spark, f"{tmp_path}/stored", "a_id long"), append_only_table

    wide_df = create_df(
        spark, "a_id decimal(19,0)", [(WIDE_ID_LIMIT - 1,), (WIDE_ID_LIMIT - 2,)]
    )
    open_tables()[0].replace(wide_df)
    open_tables()[1].add(wide_df, 0)

    stored_table, append_only_table = open_tables()
    assert_same_rows(stored_table.read(), wide_df)
    assert_same_rows(
        append_only_table.matching(
            wide_df.where(F.col("a_id") == WIDE_ID_LIMIT - 1), 1
        ),
        [(WIDE_ID_LIMIT - 1,)],
    )
    with pytest.raises(SchemaError, match="a_id is bigint"):
        stored_table.append(spark.range(1).toDF("a_id"))


def test_large_join_sorts_wide_ids_by_hash_and_matches_exactly(spark):
    left_df = create_df(
        spark,
        "a_id decimal(19,0)",
        [(WIDE_ID_LIMIT - 1,), (WIDE_ID_LIMIT - 2,), (None,)],
    )
    right_df = create_df(
        spark,
        "a_id decimal(19,0), n int",
        [(WIDE_ID_LIMIT - 1, 1), (WIDE_ID_LIMIT - 3, 3), (None, 0)],
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup(left_df, right_df, "a_id", match_nulls=True)
        leading_sort_keys = re.findall(r"Sort \[.*?(\w+)#", get_query_plan(joined_df))
        assert_same_rows(
            joined_df, [(WIDE_ID_LIMIT - 1, 1), (WIDE_ID_LIMIT - 2, None), (None, 0)]
        )
    assert leading_sort_keys == ["_key_hash", "_other__key_hash"]


def test_sack_lines_join_is_materialized_and_survives_scope_exit(spark):
    sack_line_rows = [(WIDE_ID_LIMIT - 1, 5, 2), (WIDE_ID_LIMIT - 2, 5, 3)]
    source_tables = {
        "sack": create_df(
            spark, "sack_id decimal(19,0), shipment_id long", [(WIDE_ID_LIMIT - 1, 7)]
        ),
        "sack_line": create_df(
            spark, "sack_id decimal(19,0), item_id long, qty int", sack_line_rows
        ),
    }
    with ScratchScope():
        sack_lines_df = load_normalised_tables(source_tables.get).sack_lines
    assert "Join" not in get_query_plan(sack_lines_df)
    assert_same_rows(sack_lines_df, [(WIDE_ID_LIMIT - 1, 7, 5, 2)])
