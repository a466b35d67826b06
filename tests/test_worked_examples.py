"""Test planning, sales, warehouse and audit jobs on small inputs against hand-calculated results.

The retail example has outlets A, B and C (locked). A orders 10 copies of Daily and 0 of Monthly.
B orders 5 of Daily and 1 of Monthly (a cold start). The dispatch example has one 7-page manifest
with 6 lines across shipments 1 (4 lines), 2 (retail) and 3 (excluded).
"""

from datetime import date, datetime

import pytest

from kioskflow.periods import Period
from kioskflow.plans.registry import JOBS
from kioskflow.rules import Labels
from tests import test_dispatch, test_forecast
from tests.support import assert_same_rows, collect_tuples, write_tables

JULY_PARAMS = {"run_date": date(2019, 7, 20)}
BACKTEST_PARAMS = {"tested_run_date": date(2019, 7, 20), "run_date": date(2019, 10, 20)}
MARCH_PARAMS = {"period": test_dispatch.MARCH}
REPORT_PARAMS = MARCH_PARAMS | {"run_date": test_dispatch.RUN_DATE}
LARGE = Labels.large_run
LEAFLET = Labels.leaflet
RETAIL = Labels.retail
OTHER = Labels.subscription


def make_sale(outlet_id, day, received, sold, price=10, booked=None):
    return (
        1,
        outlet_id,
        1,
        day,
        datetime(2024, 1, day),
        received,
        -sold,
        price,
        1,
        booked,
    )


def with_added_rows(inputs, **extra_rows):
    return inputs | {
        name: inputs.get(name, []) + rows for name, rows in extra_rows.items()
    }


RETAIL_INPUTS = test_forecast.INPUTS | {
    "issues": [
        (101, None, 10, 50, 3),
        (102, None, 10, 100, 4),
        (201, None, 20, 500, None),
    ]
}
# After the window, A sells 6 copies of Daily and B sells all 9 of Monthly (10.8 with the uplift).
BACKTEST_INPUTS = with_added_rows(
    RETAIL_INPUTS, retail_ledger=[(1, 1, 10, 102, "2019-07-01", 9, -6, 50, 1)]
)
DISPATCH_INPUTS = test_dispatch.INPUTS
SOLD_OUT_IN_TWO_BOOKINGS = [make_sale(1, 1, 10, 4), make_sale(1, 1, 0, 6)]

# Each case: job name, input tables, job parameters, columns to compare, expected rows.
CASES = [
    (
        "assortment_grid",
        RETAIL_INPUTS | {"outlets": [(2, "B", 1)]},
        JULY_PARAMS,
        "outlet_id family_id grid_no",
        [(1, 10, 1), (1, 20, 2), (3, 10, 5), (3, 20, 6)],
    ),
    (
        "nonzero_orders",
        RETAIL_INPUTS,
        JULY_PARAMS,
        "grid_no order_qty",
        [(1, 10), (3, 5), (4, 1)],
    ),
    (
        "family_purchase_totals",
        RETAIL_INPUTS,
        JULY_PARAMS,
        "region_id order_lines copies_per_issue cold_start_copies period_copies retail_value",
        [
            (region_id, *row)
            for region_id in (1, None)
            for row in ((2, 15, 0, 30, 3e3), (1, 1, 1, 4, 8e2))
        ],
    ),
    (
        "order_packing_plan",
        RETAIL_INPUTS,
        JULY_PARAMS,
        "outlet_id lines copies packs loose_copies weight_kg",
        [(1, 2, 20, 4, 4, 2.0), (2, 6, 14, 2, 2, 3.0)],
    ),
    (
        # A month earlier Monthly has 3 planned issues, so A's raw order is 1 / 0.7 / 3 = 0.48.
        "forecast_shift_sweep",
        RETAIL_INPUTS,
        JULY_PARAMS | {"shifts": [0, 1]},
        "outlet_id family_id cold_start_runs min_order max_order current_order",
        [
            (1, 10, 0, 10, 10, 10),
            (1, 20, 0, 0, 1, 0),
            (2, 10, 0, 5, 5, 5),
            (2, 20, 2, 1, 1, 1),
        ],
    ),
    (
        "forecast_backtest",
        BACKTEST_INPUTS,
        BACKTEST_PARAMS,
        "zone pairs ordered realised surplus shortage",
        [(1, 1, 10, 6.0, 4.0, 0.0), (2, 1, 1, 10.8, 0.0, 9.8)],
    ),
    (
        # A's rate is 6 without the uplift and 8 at 140%. At a target of 100%, B orders nothing.
        "forecast_constant_sweep",
        BACKTEST_INPUTS,
        BACKTEST_PARAMS | {"uplift_pcts": [100, 140], "sell_through_pcts": [50, 100]},
        "uplift_pct sell_through_pct ordered surplus",
        [
            (100, 50, 13, 6.0),
            (100, 100, 6, 0.0),
            (140, 50, 17, 10.0),
            (140, 100, 8, 2.0),
        ],
    ),
    (
        "forecast_window_audit",
        {"retail_ledger": [make_sale(1, 2, 5, 1), make_sale(1, 20, 5, 1)]},
        {"run_dates": [date(2024, 4, 20), date(2024, 5, 20)], "shifts": [0]},
        "window_start legacy_start window_rows legacy_rows",
        [
            (date(2023, 12, 15), date(2024, 12, 15), 2, 0),
            (date(2024, 1, 15), date(2024, 1, 15), 1, 1),
        ],
    ),
    (
        "forecast_demand_coverage",
        with_added_rows(
            RETAIL_INPUTS | {"planned_supplies": test_forecast.DAILY_PLAN},
            retail_ledger=[
                (1, *ids, 1, "2019-04-01", 9, -4, 5, 1) for ids in ((9, 99), (1, 99))
            ],
        ),
        JULY_PARAMS,
        "fate pairs demand",
        [
            ("forecast", 2, 21),
            ("unplanned_title", 1, 1),
            ("locked_outlet", 1, 3),
            ("unknown_outlet", 1, 4),
            ("unknown_title", 1, 4),
        ],
    ),
    (
        # With 7 more sold, A's rate of 8 for Monthly is halved by C. 4 / 0.7 / 4 rounds to 1.
        "locked_outlet_effect",
        with_added_rows(
            RETAIL_INPUTS, retail_ledger=[(1, 1, 20, 201, "2019-04-01", 9, -7, 200, 1)]
        ),
        JULY_PARAMS,
        "family_id locked_outlets cold_starts region_rate open_rate order_qty open_order_qty",
        [(20, 1, 1, 4.0, 8.0, 1, 3)],
    ),
    (
        "price_overstatement",
        RETAIL_INPUTS,
        JULY_PARAMS,
        "family_id sold price paid_price overstatement",
        [(10, 19, 100.0, 50.0, 1.0), (20, 4, 200.0, 200.0, 0.0)],
    ),
    (
        "released_order_compliance",
        with_added_rows(
            RETAIL_INPUTS,
            retail_ledger=[
                (1, outlet_id, 10, item_id, day, copies, 0, 50, 1)
                for outlet_id, item_id, day, copies in [
                    (1, 101, "2019-07-19", 99),
                    (1, 101, "2019-07-20", 4),
                    (1, 101, "2019-08-01", 6),
                    (1, 102, "2019-08-01", 11),
                    (2, 101, "2019-08-01", 4),
                    (3, 101, "2019-08-01", 2),
                ]
            ],
        ),
        {"run_dates": [JULY_PARAMS["run_date"]]},
        "family_id unordered below_order at_order above_order ordered received",
        [(10, 1, 1, 1, 1, 25, 27)],
    ),
    (
        "outlet_revenue_classes",
        {
            "retail_ledger": [
                make_sale(outlet_id, 1, 99, sold)
                for outlet_id, sold in enumerate([10, 70, 10, 6, 4, 0])
            ]
        },
        {},
        "outlet_id cumulative_share revenue_class",
        [(1, 0.7, "A"), (0, 0.8, "A"), (2, 0.9, "B"), (3, 0.96, "B"), (4, 1.0, "C")],
    ),
    (
        "booking_delay_profile",
        {
            "retail_ledger": [
                make_sale(1, 8, 5, 2, booked=f"2024-01-{day:02}")
                for day in (1, 14, 15, 29)
            ]
        },
        {},
        "weeks_late bookings sold share_entered",
        [(0, 2, 4, 0.5), (1, 1, 2, 0.75), (3, 1, 2, 1.0)],
    ),
    (
        "monthly_sell_through",
        {
            "retail_ledger": [
                *SOLD_OUT_IN_TWO_BOOKINGS,
                make_sale(1, 9, 5, 1),
                make_sale(2, 9, 5, 4),
            ]
        },
        {},
        "deliveries sellouts outlets received sold demand sell_through",
        [(3, 1, 2, 20, 15, 17, 0.75)],
    ),
    (
        "sellout_streaks",
        {
            "retail_ledger": [
                make_sale(1, day, 5, 4 if day in (3, 5) else 5) for day in range(1, 9)
            ]
        },
        {"min_length": 2},
        "first_item_id deliveries sold still_open",
        [(1, 2, 10, False), (6, 3, 15, True)],
    ),
    (
        "family_demand_trends",
        {
            "retail_ledger": [
                make_sale(1, 1, 99, 2),
                make_sale(1, 11, 99, 9),
                make_sale(1, 21, 99, 10),
            ]
        },
        {},
        "deliveries mean_demand slope intercept",
        [(3, 7.0, 0.4, 3.0)],
    ),
    (
        # Issue 7 is a variant of 5, so outlet 2 received issues 2 and 5 but missed 3 and 4.
        "missed_outlet_issues",
        {
            "retail_ledger": [make_sale(1, day, 5, 1) for day in range(1, 7)]
            + [make_sale(2, 2, 5, 1), make_sale(2, 3, 0, 0), make_sale(2, 7, 5, 1)],
            "issues": [*((item_id,) for item_id in range(1, 7)), (7, 5)],
        },
        {},
        "outlet_id canonical_item_id outlets_supplied gap_issues",
        [(2, 3, 1, 2), (2, 4, 1, 2)],
    ),
    (
        "shipment_tags",
        {
            "shipments": [
                (n or 0, 1, 1, n, 1, 1, 0, "2019-03-10") for n in (None, 1, 6, 10, 15)
            ]
        },
        MARCH_PARAMS,
        "shipment_id pickup",
        [(0, "notself"), (1, "notself"), (6, "self"), (10, "self"), (15, "self")],
    ),
    (
        # Only the route list has two pages, one per unload point. At these thresholds, no issue
        # is classified as a leaflet or a large run.
        "paper_by_form",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"leaflet_max_g": 5, "large_run_min": 1001},
        "product annex_pages route_list_pages",
        [(OTHER, 3 / 6, 1.0), (RETAIL, 1 / 6, 2 / 6)],
    ),
    (
        "workload_by_suffix_pickup",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"leaflet_max_g": 200},
        "product suffix_key pickup sacks items",
        [(LEAFLET, "/L", "notself", 1.5, 3), (RETAIL, "НЕТ", "notself", 1.0, 1)],
    ),
    (
        "workload_by_shipment",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"large_run_min": 1001},
        "shipment_no product shipments weight_kg",
        [
            ("100/L", OTHER, 0.5, 7.0),
            ("100/L", LEAFLET, 0.25, 1.0),
            ("101", RETAIL, 1.0, 1.4),
        ],
    ),
    (
        "workload_summed_checks",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"leaflet_max_g": 5, "large_run_min": 50},
        "product checked_qty",
        [(LARGE, 25), (RETAIL, None)],
    ),
    (
        # Issue 1 is shipped to both branches but counted once in the total.
        "branch_workload_rollup",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"leaflet_max_g": 200},
        "org_id product weight_kg items",
        [
            *((*keys, 8.0, 3) for keys in ((1, LEAFLET), (1, None), (None, LEAFLET))),
            *((*keys, 1.4, 1) for keys in ((2, RETAIL), (2, None), (None, RETAIL))),
            (None, None, 9.4, 3),
        ],
    ),
    (
        "workload_threshold_sweep",
        DISPATCH_INPUTS,
        REPORT_PARAMS | {"leaflet_limits": [9], "run_limits": [50, 51]},
        "large_run_min product weight_kg",
        [
            (50, LARGE, 8.0),
            (50, RETAIL, 1.4),
            (51, LARGE, 7.0),
            (51, OTHER, 1.0),
            (51, RETAIL, 1.4),
        ],
    ),
    (
        "monthly_workload_backfill",
        DISPATCH_INPUTS,
        {"months": [date(2019, 3, 1)], "leaflet_max_g": 200},
        "product checked_qty weight_kg",
        [(LEAFLET, 25, 8.0), (RETAIL, None, 1.4)],
    ),
    (
        # Norm 3 is not yet effective and norm 1 loses the tie-break. Manual sorting has no norm.
        "workload_labour_hours",
        with_added_rows(
            DISPATCH_INPUTS,
            labour_norms=[
                (1, "линия", "2019-03-10", *[99] * 6),
                (2, "ЛИНИЯ ", "2019-03-10", 30, 20, 10, 6, 3, None),
                (3, "линия", "2019-03-10 00:01", *[99] * 6),
            ],
        ),
        {"begin": datetime(2019, 3, 1), "end": datetime(2019, 4, 1)},
        "product norm_id hours",
        [(LARGE, 2, 45 / 60), (LEAFLET, 2, 15 / 60), (RETAIL, None, None)],
    ),
    (
        # The only retail line accounts for a whole sack, which takes 30 minutes.
        "title_profitability",
        with_added_rows(
            DISPATCH_INPUTS,
            labour_norms=[(1, "ручная", "2019-01-01", 0, 0, 30)],
            issue_costs=[(1, 6, 2)],
            retail_ledger=[
                (1, 1, 1, item_id, "2019-03-20", 10, -8, 10, 1) for item_id in (1, 2)
            ],
        ),
        REPORT_PARAMS,
        "valued unvalued revenue purchases credits profit hours profit_per_hour",
        [(1, 1, 80.0, 60.0, 4.0, 24.0, 0.5, 48.0)],
    ),
    (
        "manifest_share_all_time",
        DISPATCH_INPUTS,
        {"period": Period.fromisoformat("2019-03-01/2019-03-31")},
        "all_lines manifest_share period_lines period_portion",
        [(6, 1 / 6, 5, 5 / 6)],
    ),
    (
        "unload_point_loads",
        DISPATCH_INPUTS,
        MARCH_PARAMS,
        "unload_key shipments sacks copies weight_kg",
        [("HUB", 2, 3, 141, 9.0), ("ПВ 007", 1, 1, 7, 1.4)],
    ),
    (
        "issue_stock_balance",
        DISPATCH_INPUTS | {"issues": DISPATCH_INPUTS["issues"][:2]},
        {},
        "retail copies_in copies_out balance",
        [
            (0, 700, 0, 700),
            (0, 300, 0, 1000),
            (0, 0, 40, 960),
            (1, 40, 0, 40),
            (1, 0, 7, 33),
        ],
    ),
    (
        "receipt_lot_tracing",
        with_added_rows(
            DISPATCH_INPUTS | {"issues": DISPATCH_INPUTS["issues"][:2]},
            sack_lines=[(4, 3, 1, 700), (3, 2, 1, 50)],
        ),
        {},
        "receipt_id shipment_id copies days_in_stock",
        [
            *((1, 1, 35, 59), (1, 3, 665, 59), (2, 3, 40, 5), (2, None, 260, None)),
            *((3, 2, 40, 27), (None, 2, 17, None)),
        ],
    ),
    (
        "co_packed_families",
        with_added_rows(DISPATCH_INPUTS, sack_lines=[(5, 1, 3, 1)]),
        {},
        "family_a family_b sacks_both sacks_a sacks_b lift",
        [(1, 2, 1, 4, 2, 5 / 8), (1, 706, 1, 4, 1, 5 / 4)],
    ),
    (
        # Lines of 25, 10, 7 and 5 copies need 20 picks at a pack size of 10 and 11 at a size of 5.
        "pack_size_options",
        DISPATCH_INPUTS,
        MARCH_PARAMS,
        "family_id handfuls best_pack_size best_handfuls handfuls_saved",
        [(1, 20, 5, 11, 9), (2, 100, 100, 1, 99), (706, 1, None, 1, 0)],
    ),
    (
        "shipment_consolidation",
        DISPATCH_INPUTS,
        MARCH_PARAMS | {"sack_limit_kg": 4.5},
        "org_id shipments shipments_needed sacks sacks_needed",
        [(1, 2, 1, 3, 2), (2, 1, 1, 1, 1)],
    ),
    (
        "dispatch_line_reconciliation",
        with_added_rows(
            DISPATCH_INPUTS,
            shipments=[(4, 1, 1, 1, 1, 1, 0, "2019-05-01", "103")],
            sack_lines=[(8, 9, 1, 2), (9, 4, 1, 3), (2, 1, 99, 4)],
            weight_checks=[(2, 2, 1, "2019-03-11", 1, 25)],
        ),
        MARCH_PARAMS,
        "fate lines copies report_lines",
        [
            ("no_shipment", 1, 2, 0),
            ("out_of_period", 1, 3, 0),
            ("unknown_item", 1, 4, 0),
            ("unclassified", 1, 1, 0),
            ("excluded_number", 1, 5, 0),
            ("counted_once", 3, 117, 3),
            ("counted_repeatedly", 1, 25, 2),
        ],
    ),
    (
        "weight_check_discrepancies",
        with_added_rows(
            DISPATCH_INPUTS,
            weight_checks=[
                (2, 2, 1, "2019-03-11", 1, 24),
                (3, 2, 1, "2019-03-11", 4, 2),
                (4, 3, 3, None, 1, 9),
            ],
        ),
        {},
        "sack_id item_id packed_qty checked_qty kind",
        [
            (1, 1, 25, 24, "short"),
            (1, 3, 100, 0, "missing"),
            (1, 4, 0, 2, "foreign"),
            (3, 1, 7, 9, "over"),
        ],
    ),
    (
        "supply_plan_fulfilment",
        with_added_rows(
            DISPATCH_INPUTS,
            planned_supplies=[
                (1, 1, 7, 1, item_id, "2019-03-01") for item_id in (1, 2, 9)
            ],
        ),
        {},
        "contract_id planned_items on_time late never_received max_days_late",
        [(7, 3, 1, 1, 1, 4)],
    ),
    (
        "dispatched_vs_booked",
        with_added_rows(
            DISPATCH_INPUTS,
            retail_ledger=[
                (region_id, 1, 1, 2, None, 5, 0, 9, 1) for region_id in (1, 2)
            ],
        ),
        {},
        "region_id canonical_item_id dispatched booked difference seen_in",
        [(1, 1, 0, 5, -5, "ledger"), (2, 1, 7, 5, 2, "both")],
    ),
]


@pytest.mark.parametrize(
    ("job", "inputs", "settings", "columns", "expected"),
    CASES,
    ids=[case[0] for case in CASES],
)
def test_worked_example(spark, tmp_path, job, inputs, settings, columns, expected):
    result_df = JOBS[job](spark, write_tables(tmp_path, inputs), **settings)
    assert_same_rows(collect_tuples(result_df, *columns.split()), expected)


def test_integrity_audit_counts_null_and_orphaned_foreign_keys(spark, tmp_path):
    invalid_lines = [(1, None, 99, 1), (1, 1, 99, 1), (1, 1, 98, 1)]
    data_dir = write_tables(
        tmp_path, with_added_rows(DISPATCH_INPUTS, sack_lines=invalid_lines)
    )
    audit_rows = collect_tuples(JOBS["reference_integrity_audit"](spark, data_dir))
    counts_by_key = {foreign_key: counts for foreign_key, *counts in audit_rows}
    assert counts_by_key["sack_lines.item_id"] == [9, 0, 3, 2]
    assert counts_by_key["sack_lines.shipment_id"] == [9, 1, 0, 0]
    assert counts_by_key["retail_ledger.outlet_id"] == [0, 0, 0, 0]
