"""Compare every job that has an exact result with its reference SQL, including column types."""

import pytest

from kioskflow.plans import (
    audits_sql,
    dispatch_sql,
    forecast_sql,
    modelling_sql,
    planning_sql,
    sales_sql,
    streams_sql,
    warehouse_sql,
    workload_sql,
)
from kioskflow.plans.registry import JOBS
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, settings

SQL_BY_JOB = {
    "retail_forecast": forecast_sql.RETAIL_FORECAST,
    "retail_forecast_one_region": forecast_sql.RETAIL_FORECAST_ONE_REGION,
    "forecast_republish": forecast_sql.RETAIL_FORECAST,
    "forecast_retention": forecast_sql.ORDER_HISTORY,
    "forecast_region_refresh": forecast_sql.FORECAST_REGION_REFRESH,
    "delivery_demand": forecast_sql.DELIVERY_DEMAND,
    "assortment_grid": forecast_sql.ASSORTMENT_GRID,
    "family_prices": forecast_sql.FAMILY_PRICES,
    "planned_issue_counts": forecast_sql.PLANNED_ISSUE_COUNTS,
    "outlet_family_demand": forecast_sql.OUTLET_FAMILY_DEMAND,
    "region_family_demand": forecast_sql.REGION_FAMILY_DEMAND,
    "assortment_scores": forecast_sql.ASSORTMENT_SCORES,
    "order_sizes": forecast_sql.ORDER_SIZES,
    "nonzero_orders": forecast_sql.NONZERO_ORDERS,
    "capped_assortment": forecast_sql.CAPPED_ASSORTMENT,
    "family_purchase_totals": planning_sql.FAMILY_PURCHASE_TOTALS,
    "order_packing_plan": planning_sql.ORDER_PACKING_PLAN,
    "short_supply_allocation": planning_sql.SHORT_SUPPLY_ALLOCATION,
    "order_book_merge": planning_sql.ORDER_BOOK_MERGE,
    "released_order_compliance": planning_sql.RELEASED_ORDER_COMPLIANCE,
    "forecast_shift_sweep": planning_sql.FORECAST_SHIFT_SWEEP,
    "forecast_backtest": planning_sql.FORECAST_BACKTEST,
    "forecast_feedback_replay": planning_sql.FORECAST_FEEDBACK_REPLAY,
    "forecast_constant_sweep": planning_sql.FORECAST_CONSTANT_SWEEP,
    "forecast_window_audit": planning_sql.FORECAST_WINDOW_AUDIT,
    "forecast_demand_coverage": planning_sql.FORECAST_DEMAND_COVERAGE,
    "locked_outlet_effect": planning_sql.LOCKED_OUTLET_EFFECT,
    "price_overstatement": planning_sql.PRICE_OVERSTATEMENT,
    "monthly_sell_through": sales_sql.MONTHLY_SELL_THROUGH,
    "sellout_streaks": sales_sql.SELLOUT_STREAKS,
    "outlet_revenue_classes": sales_sql.OUTLET_REVENUE_CLASSES,
    "title_profitability": sales_sql.TITLE_PROFITABILITY,
    "missed_outlet_issues": sales_sql.MISSED_OUTLET_ISSUES,
    "late_bookings_merge": sales_sql.COMPLETE_DELIVERIES,
    "issue_classes": dispatch_sql.ISSUE_CLASSES,
    "shipment_routing": dispatch_sql.SHIPMENT_ROUTING,
    "manifest_paperwork": dispatch_sql.MANIFEST_PAPERWORK,
    "retail_sort_types": dispatch_sql.RETAIL_SORT_TYPES,
    "shipment_tags": dispatch_sql.SHIPMENT_TAGS,
    "line_shares": dispatch_sql.LINE_SHARES,
    "line_picks": dispatch_sql.LINE_PICKS,
    "dispatch_line_facts": dispatch_sql.DISPATCH_LINE_FACTS,
    "sack_checked_totals": dispatch_sql.SACK_CHECKED_TOTALS,
    "manifest_share_all_time": dispatch_sql.MANIFEST_SHARE_ALL_TIME,
    "dispatch_workload": workload_sql.DISPATCH_WORKLOAD,
    "workload_summed_checks": workload_sql.WORKLOAD_SUMMED_CHECKS,
    "paper_by_form": workload_sql.PAPER_BY_FORM,
    "workload_by_suffix_pickup": workload_sql.WORKLOAD_BY_SUFFIX_PICKUP,
    "workload_by_shipment": workload_sql.WORKLOAD_BY_SHIPMENT,
    "branch_workload_rollup": workload_sql.BRANCH_WORKLOAD_ROLLUP,
    "workload_threshold_sweep": workload_sql.WORKLOAD_THRESHOLD_SWEEP,
    "workload_labour_hours": workload_sql.LABOUR_HOURS,
    "workload_cube_store": workload_sql.WORKLOAD_AT_ALL_LEVELS,
    "monthly_workload_backfill": workload_sql.MONTHLY_WORKLOAD,
    "unload_point_loads": warehouse_sql.UNLOAD_POINT_LOADS,
    "unload_chain_terminals": warehouse_sql.UNLOAD_CHAIN_TERMINALS,
    "issue_root_resolution": warehouse_sql.ISSUE_ROOT_RESOLUTION,
    "issue_stock_balance": warehouse_sql.ISSUE_STOCK_BALANCE,
    "receipt_lot_tracing": warehouse_sql.RECEIPT_LOT_TRACING,
    "co_packed_families": warehouse_sql.CO_PACKED_FAMILIES,
    "pack_size_options": warehouse_sql.PACK_SIZE_OPTIONS,
    "shipment_consolidation": warehouse_sql.SHIPMENT_CONSOLIDATION,
    "ledger_validated_load": audits_sql.LEDGER_CONTROL_TOTALS,
    "reference_integrity_audit": audits_sql.LINK_INTEGRITY,
    "dispatch_line_reconciliation": audits_sql.DISPATCH_LINE_RECONCILIATION,
    "weight_check_discrepancies": audits_sql.WEIGHT_CHECK_DISCREPANCIES,
    "supply_plan_fulfilment": audits_sql.SUPPLY_PLAN_FULFILMENT,
    "dispatched_vs_booked": audits_sql.DISPATCHED_VS_BOOKED,
    "booking_delay_profile": audits_sql.BOOKING_DELAY_PROFILE,
    "stream_outlet_demand": streams_sql.CYCLE_DEMAND,
    "stream_family_prices": streams_sql.PRICES_WITH_HISTORY,
    "stream_daily_picks": streams_sql.DAILY_PICKS,
    "stream_manifest_paperwork": streams_sql.PAPERWORK_WITH_SHIPMENTS,
    "stream_issue_classes": dispatch_sql.ISSUE_CLASSES,
    "stream_check_matching": streams_sql.CHECK_MATCHES,
    "family_demand_trends": modelling_sql.FAMILY_DEMAND_TRENDS,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_BY_JOB[name])

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "retail_forecast",
        "sellout_streaks",
        "dispatch_line_facts",
        "monthly_workload_backfill",
        "receipt_lot_tracing",
        "dispatch_line_reconciliation",
        "weight_check_discrepancies",
        "stream_check_matching",
    ],
)
def test_plans_for_large_skewed_data_match_reference_sql(
    spark, messy_dir, everything_hot, name
):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            JOBS[name](spark, messy_dir), run_sql(messy_dir, SQL_BY_JOB[name])
        )
