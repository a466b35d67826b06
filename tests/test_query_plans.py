"""Test physical plan properties that only matter at scale."""

import re
from datetime import date
from itertools import takewhile

import pytest

from kioskflow.operators.retail.deliveries import get_window_deliveries
from kioskflow.operators.retail.forecast import Forecast
from kioskflow.periods import Period, history_window
from kioskflow.plans.defaults import RUN_DATE
from kioskflow.plans.inputs import open_tables
from kioskflow.plans.registry import JOBS
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_query_plan,
    plans_run,
    settings,
)

UNSCALABLE_OPERATORS = [
    "Cartesian",
    "NestedLoop",
    "Exchange SinglePartition",
    "BatchEvalPython",
]


@pytest.mark.parametrize(
    "name",
    [
        "assortment_scores",
        "capped_assortment",
        "dispatch_line_facts",
        "dispatch_line_reconciliation",
        "forecast_window_audit",
        "issue_stock_balance",
        "reference_integrity_audit",
        "workload_threshold_sweep",
    ],
)
def test_plan_has_no_unscalable_operators(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert [op for op in UNSCALABLE_OPERATORS if op in plan] == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(JOBS["delivery_demand"](spark, sample_dir), "formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "EqualTo(ready,1)" in pushed_filters
        and "LessThan(supply_ts,2024-12-15" in pushed_filters
    )
    assert "retail_price" not in plan and "booked_ts" not in plan


def test_period_id_bounds_are_pushed_down_to_every_sack_lines_scan(spark, sample_dir):
    plan = get_query_plan(JOBS["dispatch_workload"](spark, sample_dir), "formatted")
    scan_filters = re.findall(r"sack_lines.parquet\]\nPushedFilters: (.*)", plan)
    assert scan_filters and all(
        re.search(r"LessThanOrEqual\((shipment|sack)_id", filters)
        for filters in scan_filters
    )


def get_downstream_operators(plan: str, marker: str) -> list[str]:
    """Return the operators downstream of the single plan node containing `marker`."""
    lines = plan.splitlines()
    (marker_index,) = (i for i, line in enumerate(lines) if marker in line)
    ancestors, depth = [], len(lines[marker_index])
    for line in reversed(lines[: marker_index + 1]):
        op = line.lstrip(" :+-")
        if len(line) - len(op) < depth:
            ancestors = [*ancestors, op]
            depth = len(line) - len(op)
    return ancestors[1:]


def count_shuffles(operators: list[str]) -> int:
    return sum(op.startswith("Exchange") for op in operators)


LONG_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}

# Distinguishes the main sack_lines scan from the scans that only compute counts.
FULL_LINES_READ_SCHEMA = (
    "struct<sack_id:bigint,shipment_id:bigint,item_id:bigint,qty:int>"
)


@pytest.mark.parametrize(
    "name",
    [
        "dispatch_workload",
        "workload_summed_checks",
        "dispatch_line_facts",
        "line_shares",
    ],
)
@pytest.mark.parametrize("months", [1, 12])
def test_sack_lines_are_scanned_three_times_and_shuffled_at_most_twice(
    spark, sample_dir, name, months
):
    period = Period.of_months(date(2024, 1, 1), months)
    job_kwargs = vars(period) if name == "dispatch_workload" else {"period": period}
    with settings(spark, LARGE_DATA_CONF | LONG_METADATA_CONF), plans_run(
        spark
    ) as executed_plans:
        plan = get_query_plan(JOBS[name](spark, sample_dir, **job_kwargs))
    assert "".join([*executed_plans, plan]).count("sack_lines.parquet") == 3
    # Stop at the first aggregate: a report's three later shuffles only move aggregated rows.
    operators = get_downstream_operators(plan, FULL_LINES_READ_SCHEMA)
    assert (
        1
        <= count_shuffles(list(takewhile(lambda op: "Aggregate" not in op, operators)))
        <= 2
    )


def test_late_bookings_merge_scans_ledger_once(spark, sample_dir, tmp_path):
    for _ in range(2):
        with settings(spark, LONG_METADATA_CONF), plans_run(spark) as executed_plans:
            JOBS["late_bookings_merge"](spark, sample_dir, store=str(tmp_path)).count()
        assert "".join(executed_plans).count("retail_ledger.parquet") == 1


@pytest.mark.parametrize("numbered", [True, False])
def test_forecast_grid_is_ranked_without_shuffle_or_materialisation(
    spark, sample_dir, numbered
):
    forecast = Forecast(open_tables(spark, sample_dir), history_window(RUN_DATE))
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(forecast.ranked(numbered=numbered))
    assert count_shuffles(get_downstream_operators(plan, "BroadcastHashJoin")) == 0
    assert "ExistingRDD" not in plan
    assert ("so_far" in plan) == numbered


def test_window_filter_prunes_ledger_month_partitions(spark, messy_dir, tmp_path):
    JOBS["ledger_validated_load"](spark, messy_dir, store=str(tmp_path))
    ledger = open_tables(spark, f"{messy_dir},ledger={tmp_path}").retail_ledger
    window = history_window(RUN_DATE)

    pruned_df = get_window_deliveries(ledger, window)

    partition_filters = re.search(
        r"PartitionFilters: (.*)", get_query_plan(pruned_df, "formatted")
    )[1]
    assert ">= 2024-09-01" in partition_filters and "<= 2024-12-15" in partition_filters
    assert_same_rows(
        pruned_df, get_window_deliveries(ledger.drop("supply_month"), window)
    )
