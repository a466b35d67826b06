"""Test the dispatch report against hand-calculated results for one manifest of three shipments."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kioskflow.functions import waybills
from kioskflow.functions.forms import count_form_pages
from kioskflow.functions.picks import pick_columns
from kioskflow.operators.dispatch import paperwork
from kioskflow.operators.dispatch.co_packing import find_co_packed_titles
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.workload import (
    SEGMENT_KEYS,
    fill_null_sort_type,
    summarise_workload,
)
from kioskflow.periods import Period
from kioskflow.plans import warehouse_sql, workload
from kioskflow.rules import DispatchRules, Forms, Labels
from kioskflow.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    run_sql,
    create_tables,
    write_tables,
)

MARCH = Period.fromisoformat("2019-03-01/2019-04-01")
RUN_DATE = date(2019, 5, 1)
RULES = DispatchRules(leaflet_max_g=20, large_run_min=1000)

RETAIL_SHIPMENT_AT_PERIOD_END = (2, 1, 1, 1, 2, 1, 1, "2019-04-01", "101")
EXCLUDED_SHIPMENT = (
    3,
    1,
    1,
    1,
    1,
    1,
    0,
    "2019-03-10",
    "102/\N{CYRILLIC CAPITAL LETTER VE}",
)
INPUTS = {
    "families": [(1, "Mag"), (2, "Leaf"), (706, "Catalogue")],
    "issues": [
        (1, None, 1, 200, 10),
        (2, 1, 1, 200, 10),
        (3, None, 2, 10, 0),
        (4, None, 706),
    ],
    "receipt_lines": [
        (1, 0, "2019-01-10", 1, 1, 700, 0, 200),
        (2, 0, "2019-03-05", 1, 2, 310, -10, 200),
        (2, 0, "2019-03-05", 1, 3, 50, 0, 10),
        (2, 0, "2019-03-05", 1, 4, 10, 0, 500),
        (3, 1, "2019-03-05", 2, 1, 40, 0, 200),
    ],
    "manifests": [(1, 1, 1, [1, 2, 3, 4, 5, 7])],
    "routes": [
        (1, "R1", 9, None, "7"),
        (2, "R2", None, None, "7"),
        (9, "Hub ", None, None, "1"),
    ],
    "destinations": [(1, "P1", 1, 1), (2, "P2", 2, 2, [{"sort_type": 3}])],
    "shipments": [
        (1, 1, 1, 1, 1, 1, 0, "2019-03-10", "100/L"),
        RETAIL_SHIPMENT_AT_PERIOD_END,
        EXCLUDED_SHIPMENT,
    ],
    "sack_lines": [
        (1, 1, 1, 25),
        (1, 1, 3, 100),
        (2, 1, 2, 10),
        (2, 1, 4, 1),
        (3, 2, 1, 7),
        (4, 3, 1, 5),
    ],
    "weight_checks": [(1, 1, 1, "2019-03-10", 1, 25)],
}


def build_dispatch(spark, rules=RULES, **extra_rows):
    rows_by_table = {
        name: base_rows + extra_rows.get(name, []) for name, base_rows in INPUTS.items()
    }
    return Dispatch(create_tables(spark, **rows_by_table), MARCH, rules)


def test_full_report_matches_expected_values_and_order(spark, tmp_path):
    report_df = workload.dispatch_workload(
        spark,
        write_tables(tmp_path, INPUTS),
        leaflet_max_g=20,
        begin=MARCH.begin,
        end=MARCH.end,
        run_date=RUN_DATE,
    )

    expected = {
        "sort_type": [0, 0, 3],
        "product": ["МАП под кр тир", "МАП под лист", "МАП роз"],
        "sort_mode": ["линия", "линия", "ручная"],
        "manifests": [2 / 6, 1 / 6, 1 / 6],
        "checked_qty": [25, None, None],
        "shipments": [0.5, 0.25, 1],
        "sacks": [1, 0.5, 1],
        "pack_picks": [2, 0, 0],
        "packs": [3, 0, 0],
        "loose_picks": [1, 0, 1],
        "loose_copies": [5, 0, 7],
        "pack_equiv": [3.5, 0, 0.7],
        "weight_kg": [7, 1, 1.4],
        "sleeve_kg": [0.035, 0.01125, 0.021],
        "paper_pages": [14 / 6, 7 / 6, 7 / 6],
        "items": [2, 1, 1],
    }
    actual = report_df.toArrow().to_pydict()
    assert actual == {name: pytest.approx(values) for name, values in expected.items()}


@pytest.mark.parametrize(
    ("summed", "expected"), [(False, (50, 1.5, 12.0)), (True, (50, 1.0, 7.0))]
)
def test_second_weight_check_duplicates_line_unless_checks_are_summed(
    spark, summed, expected
):
    dispatch = build_dispatch(spark, weight_checks=[(2, 2, 1, "2019-03-11", 1, 25)])
    report_df = summarise_workload(
        dispatch.reported_lines(RUN_DATE, summed_checks=summed), ["product"]
    )
    large_runs_df = report_df.where(F.col("product") == Labels.large_run)
    assert_same_rows(
        large_runs_df.select("checked_qty", "sacks", "weight_kg"), [expected]
    )


def test_variant_under_another_title_adds_class_and_duplicates_lines(spark):
    english_rules = DispatchRules(
        20, labels=Labels("retail", "leaflet", "large", "other")
    )
    dispatch = build_dispatch(
        spark,
        english_rules,
        issues=[(5, 1, 2)],
        receipt_lines=[(4, 0, "2019-03-06", 1, 5, 9, 0, 200)],
    )
    facts_df = dispatch.line_facts(RUN_DATE).where("sack_id = 1 AND item_id = 1")
    assert_same_rows(
        facts_df.select("product", "sack_share"), [("large", 0.5), ("other", 0.5)]
    )


def test_issue_with_only_null_corrections_is_not_classified(spark):
    dispatch = build_dispatch(
        spark,
        issues=[(6, None, 1)],
        receipt_lines=[(4, 0, "2019-03-06", 1, 6, 500, None, 200)],
    )
    classes_df = dispatch.classes().select(
        "retail", "canonical_item_id", "qty", "large_run"
    )
    assert_same_rows(
        classes_df, [(0, 1, 1000, True), (0, 3, 50, False), (1, 1, 40, False)]
    )


def test_null_sort_type_is_grouped_separately_from_zero(spark):
    dispatch = build_dispatch(
        spark,
        destinations=[(3, "P3", 2, 3, [{"sort_type": 0}])],
        shipments=[
            (n, 1, 1, 1, destination_id, 1, 1, "2019-03-09", "7")
            for n, destination_id in ((4, 1), (5, 3))
        ],
        sack_lines=[(5, 4, 1, 1), (6, 5, 1, 2)],
    )
    report_df = fill_null_sort_type(
        summarise_workload(dispatch.reported_lines(RUN_DATE), SEGMENT_KEYS)
    )
    retail_df = report_df.where(F.col("product") == Labels.retail)
    assert_same_rows(
        retail_df.select("sort_type", "loose_copies"), [(0, 1), (0, 2), (3, 7)]
    )


def test_effective_sort_type_uses_earliest_expiring_rule(spark):
    rules = [
        {"sort_type": 3},
        None,
        {"sort_type": 5, "valid_until": datetime(2019, 4, 10)},
    ]
    shipments_df = create_df(
        spark,
        "n int, sent timestamp_ntz, rules array<struct<sort_type:int, valid_until:timestamp_ntz>>",
        [
            (n, f"2019-{day}", rules)
            for n, day in enumerate(["04-09", "04-10", "05-01"])
        ],
    )
    sort_type = waybills.effective_sort_type(F.col("rules"), F.col("sent"), RUN_DATE)
    assert_same_rows(shipments_df.select("n", sort_type), [(0, 5), (1, 3), (2, None)])


def test_parses_suffix_reportability_and_sort_mode_from_waybill_number(spark):
    cyrillic_ve = "\N{CYRILLIC CAPITAL LETTER VE}"
    expected = [
        (f"1/{cyrillic_ve}", f"/{cyrillic_ve}", False, False, "ручная"),
        (f"1/{cyrillic_ve.lower()}", f"/{cyrillic_ve.lower()}", False, False, "ручная"),
        ("1/B", "/B", True, True, "ручная"),
        (f"{cyrillic_ve}1", "Нет", True, False, "ручная"),
        (f"1/123456789{cyrillic_ve}", "/123456789", True, False, "ручная"),
        ("1/2/l ", "/2/l ", True, True, "линия"),
        (None, None, False, False, "ручная"),
    ]
    waybill_number = F.col("number")
    suffix = waybills.waybill_suffix(waybill_number, Labels())
    actual_df = create_df(spark, "number string", expected).select(
        waybill_number,
        suffix,
        waybills.is_reportable(suffix),
        waybills.is_reportable(waybill_number),
        waybills.sort_mode(waybill_number, Labels()),
    )
    assert_same_rows(actual_df, expected)


def test_formats_wagon_names(spark):
    expected = [("7 ", "ПВ 007"), ("1234", "ПВ 123"), ("", "ПВ 000"), (None, None)]
    wagons_df = create_df(spark, "wagon string", expected)
    assert_same_rows(
        wagons_df.select("wagon", waybills.format_wagon_name(F.col("wagon"))), expected
    )


@pytest.mark.parametrize(
    ("form", "form_ids", "pages_by_rows"),
    [
        (Forms.annex, [5], {14: 1, 15: 2}),
        (Forms.general, [1, 1], {14: 1, 15: 2}),
        (Forms.unload_list, [4], {0: 0, 32: 1, 33: 2}),
        (Forms.route_list, [None, 3], {34: 1, 35: 2}),
        (Forms.trip_sheet, [2], {0: 1, 32: 1, 33: 2, 72: 2, 73: 3}),
        (Forms.register, [7, 7], {16: 1, 20: 2, 37: 3}),
        (Forms.register, [1, 2], {50: 0}),
        (Forms.register, None, {50: 0}),
    ],
)
def test_page_counts_at_page_boundaries(spark, form, form_ids, pages_by_rows):
    sizes_df = create_df(
        spark, "size int, ids array<int>", [(size, form_ids) for size in pages_by_rows]
    )
    pages_df = sizes_df.select(
        "size", count_form_pages(form, F.col("size"), F.col("ids"))
    )
    assert dict(collect_tuples(pages_df)) == pages_by_rows


def test_pages_are_rounded_up_per_trip_and_unload_point(spark):
    single_hub_rows = [
        (1, 1, route, "named", "Hub" if route % 2 else "HUB ") for route in range(35)
    ]
    multi_stop_rows = [(1, 2, route, None, f"point {route}") for route in range(33)]
    multi_trip_rows = [(1, trip, 0, "named", None) for trip in range(3, 16)]
    routing_df = create_df(
        spark,
        "manifest_id long, trip_id long, route_id long, route_name string, unload_name string",
        single_hub_rows + multi_stop_rows + multi_trip_rows,
    )

    manifests_df = create_df(spark, "manifests", INPUTS["manifests"])
    pages_df = paperwork.compute_page_counts(
        paperwork.count_shipments_per_stop(routing_df), manifests_df
    )

    assert pages_df.first().asDict() == {
        "manifest_id": 1,
        "shipments": 81,
        "annex_pages": 2,
        "general_pages": 2,
        "unload_list_pages": 1 + 2,
        "route_list_pages": 2 + 33 + 13,
        "trip_sheet_pages": 2 + 1 + 13,
        "register_pages": 3,
        "total_pages": 74,
    }


def test_lines_split_into_packs_and_loose_copies(spark):
    expected = [
        (25, 10, 2, 5, 1, 1),
        (20, 10, 2, 0, 1, 0),
        (7, 10, 0, 7, 0, 1),
        (-7, 5, -2, -2, 0, 0),
        (7, 0, 0, 0, 0, 0),
        (7, None, 0, 0, 0, 0),
        (None, 5, None, None, 0, 0),
    ]
    pick_cols = pick_columns(F.col("qty"), F.col("pack"), F.lit(1.0), RULES)
    picks_df = create_df(spark, "qty int, pack int", expected).withColumns(pick_cols)
    assert_same_rows(
        picks_df.drop("pack_equiv", "weight_kg", "line_sleeve_kg"), expected
    )


def test_tiling_sacks_preserves_co_packed_pairs(spark, messy_dir):
    tables = Tables.from_parquet(spark, messy_dir)
    pairs_df = find_co_packed_titles(
        tables.sack_lines, tables.issues, titles_per_tile=2
    )
    assert_same_rows(pairs_df, run_sql(messy_dir, warehouse_sql.CO_PACKED_FAMILIES))
