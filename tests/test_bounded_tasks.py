"""Test that high-cardinality aggregations run in bounded-size tasks without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from kioskflow.operators import hot_keys
from kioskflow.operators.retail.evaluation import measure_order_stability
from kioskflow.plans.defaults import RUN_DATE
from kioskflow.plans.registry import JOBS
from tests.support import (
    assert_same_rows,
    get_query_plan,
    plans_run,
    run_sql,
    create_tables,
)
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_ID_SAMPLE", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 200)


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#\d+", exchange) for exchange in exchanges]


def verify_job_and_get_shuffle_keys(
    spark, job_name: str, data_dir: str
) -> list[list[str]]:
    """Assert that a job matches its reference SQL and return the keys of each shuffle."""
    with plans_run(spark) as plans:
        actual_df = JOBS[job_name](spark, data_dir)
    shuffle_keys = extract_shuffle_keys("".join([*plans, get_query_plan(actual_df)]))
    assert_same_rows(actual_df, run_sql(data_dir, SQL_BY_JOB[job_name]))
    return shuffle_keys


@pytest.mark.parametrize(("key", "detail"), [("id", "0"), ("0", "id"), ("0", "0")])
def test_partition_size_is_bounded_even_with_a_hot_key(spark, small_tasks, key, detail):
    df = spark.range(4000, numPartitions=100).selectExpr(
        f"{key} AS key", f"{detail} AS detail"
    )
    repartitioned_df = hot_keys.repartition_bounded(df, ["key"], ["detail"])
    partition_sizes_df = (
        repartitioned_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 500


def test_cube_does_not_shuffle_shipment_lines_per_request(
    spark, small_tasks, messy_dir
):
    shuffle_keys = verify_job_and_get_shuffle_keys(
        spark, "workload_cube_store", messy_dir
    )
    assert not any(
        {"leaflet_max_g", "shipment_id", "item_id"} <= set(keys)
        for keys in shuffle_keys
    )


def test_order_compliance_aggregates_bookings_after_repartitioning(
    spark, small_tasks, messy_dir
):
    shuffle_keys = verify_job_and_get_shuffle_keys(
        spark, "released_order_compliance", messy_dir
    )
    assert not any({"outlet_id", "item_id"} <= set(keys) for keys in shuffle_keys)


def test_elasticities_are_unchanged_with_small_tasks(spark, request, messy_dir):
    expected_df = JOBS["title_price_elasticity"](spark, messy_dir)
    request.getfixturevalue("small_tasks")
    with plans_run(spark) as plans:
        assert_same_rows(
            JOBS["title_price_elasticity"](spark, messy_dir), expected_df, 1e-6
        )
    assert not any(
        {"outlet_id", "item_id"} <= set(keys)
        for keys in extract_shuffle_keys("".join(plans))
    )


def test_sweep_does_not_shuffle_deliveries_per_shift(spark, small_tasks, messy_dir):
    shuffle_keys = verify_job_and_get_shuffle_keys(
        spark, "forecast_shift_sweep", messy_dir
    )
    assert not any({"outlet_id", "item_id"} <= set(keys) for keys in shuffle_keys)


def test_sweep_bounds_task_size_when_grid_is_much_larger_than_ledger(
    spark, small_tasks
):
    ids = range(40)
    tables = create_tables(
        spark,
        retail_ledger=[(1, i, i, i, "2024-10-01", 10, -7, 50, 1) for i in ids],
        outlets=[{"outlet_id": i} for i in ids],
        families=[{"family_id": i} for i in ids],
    )
    actual_df = measure_order_stability(tables, RUN_DATE, [0, 1, 2])
    partition_sizes_df = (
        actual_df.select(F.spark_partition_id().alias("task"), "runs")
        .groupBy("task")
        .sum("runs")
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(sizes) == 40 * 40 * 3 and max(sizes) <= 500


def test_quantile_delivery_counts_are_unchanged_with_small_tasks(
    spark, request, messy_dir
):
    exact_columns = "family_id", "deliveries", "below_target"
    expected_df = JOBS["sell_through_quantiles"](spark, messy_dir)
    request.getfixturevalue("small_tasks")
    actual_df = JOBS["sell_through_quantiles"](spark, messy_dir)
    assert extract_shuffle_keys(get_query_plan(actual_df)) == [
        ["family_id"],
        ["region_id", "outlet_id", "family_id"],
    ]
    assert_same_rows(
        actual_df.select(*exact_columns), expected_df.select(*exact_columns)
    )


def test_streaks_reuse_partitioning_from_booking_aggregation(
    spark, small_tasks, messy_dir
):
    shuffle_keys = verify_job_and_get_shuffle_keys(spark, "sellout_streaks", messy_dir)
    assert {tuple(keys) for keys in shuffle_keys} == {
        ("region_id", "outlet_id", "family_id")
    }


def test_workload_by_shipment_does_not_shuffle_line_aggregates(
    spark, small_tasks, messy_dir
):
    shuffle_keys = verify_job_and_get_shuffle_keys(
        spark, "workload_by_shipment", messy_dir
    )
    assert not any({"shipment_id", "product"} <= set(keys) for keys in shuffle_keys)
