"""Workload reports that aggregate reported lines at several levels of granularity.

All reports share thirteen measures. Lines are pre-aggregated per issue within each report group,
which leaves few rows to subtotal or relabel and keeps the distinct issue count exact.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions import segments
from kioskflow.functions.numbers import coalesce_zero
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.paperwork import PAGE_COLUMNS
from kioskflow.operators.dispatch.shipments import with_tags
from kioskflow.operators.hot_keys import repartition_bounded
from kioskflow.rules import DispatchRules

SEGMENT_KEYS = ["sort_type", "product", "sort_mode"]

PICK_MEASURES = [
    "pack_picks",
    "packs",
    "loose_picks",
    "loose_copies",
    "pack_equiv",
    "weight_kg",
]


def _scale_by_repeats(value: Column) -> Column:
    return value * F.col("repeats")


def _allocated_pages(column: str) -> Column:
    return _scale_by_repeats(F.col(column) * F.col("manifest_share"))


def line_measures() -> dict[str, Column]:
    """Return a reported line's contribution to each measure, accounting for `repeats`."""
    return {
        "manifests": _scale_by_repeats(F.col("manifest_share")),
        "shipments": _scale_by_repeats(F.col("shipment_share")),
        "sacks": _scale_by_repeats(F.col("sack_share")),
        **{
            name: _scale_by_repeats(F.col(name))
            for name in [*PICK_MEASURES, "line_sleeve_kg"]
        },
        "paper_pages": _allocated_pages("total_pages"),
        "checked_qty": F.col("checked_qty"),
    }


def line_page_measures() -> dict[str, Column]:
    """Return the pages of each form allocated to a reported line, accounting for `repeats`."""
    return {column: _allocated_pages(column) for column in PAGE_COLUMNS}


def additive_measures() -> list[Column]:
    """Return sum expressions over reported lines. Their results can be re-aggregated."""
    return [F.sum(value).alias(name) for name, value in line_measures().items()]


def form_page_sums() -> list[Column]:
    return [F.sum(pages).alias(name) for name, pages in line_page_measures().items()]


def _aggregate_by_issue(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines.groupBy(*keys, "item_id").agg(*additive_measures())


def final_measures(rules: DispatchRules) -> list[Column]:
    """Return expressions that derive the thirteen measures from per-issue `additive_measures`."""
    sum_columns = ["manifests", "checked_qty", "shipments", "sacks", *PICK_MEASURES]
    return [
        *(F.sum(name).alias(name) for name in sum_columns),
        (rules.sleeve_kg_per_sack * F.sum("sacks") + F.sum("line_sleeve_kg")).alias(
            "sleeve_kg"
        ),
        F.sum("paper_pages").alias("paper_pages"),
        F.count_distinct("item_id").alias("items"),
    ]


def summarise_workload(
    lines: DataFrame, keys: Sequence[str], rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Aggregate reported lines into the thirteen measures, grouped by `keys`."""
    return _aggregate_by_issue(lines, keys).groupBy(*keys).agg(*final_measures(rules))


def fill_null_sort_type(report: DataFrame) -> DataFrame:
    """Replace a null `sort_type` with 0, without merging its row into an existing type 0 row."""
    return report.withColumn("sort_type", coalesce_zero("sort_type"))


def sum_pages_by_form(lines: DataFrame) -> DataFrame:
    """Sum the allocated pages of each form per segment."""
    return lines.groupBy(*SEGMENT_KEYS).agg(*form_page_sums())


def summarise_by_shipment(dispatch: Dispatch, run_date: date) -> DataFrame:
    """Aggregate the measures per shipment and product, then join the waybill labels."""
    keys = ["shipment_id", "product", "sort_type"]
    lines = dispatch.reported_lines(run_date)
    lines = repartition_bounded(
        lines, ["shipment_id"], ["item_id"], like=dispatch.sack_lines
    )
    totals = summarise_workload(lines, keys, dispatch.rules)
    tagged_shipments = with_tags(dispatch.sent, dispatch.rules)
    label_columns = [
        "product",
        "shipment_no",
        "sort_type",
        "sort_mode",
        "suffix",
        "pickup",
    ]
    measure_columns = totals.columns[len(keys) :]
    return totals.join(tagged_shipments, "shipment_id").select(
        "shipment_id", *label_columns, *measure_columns
    )


def rollup_by_branch(
    lines: DataFrame, rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Cube the measures by receiving branch and product, with `level` naming the grouping set."""
    levels = F.lit(["branch_product", "branch", "product", "total"])
    totals = (
        _aggregate_by_issue(lines, ["org_id", "product"])
        .cube("org_id", "product")
        .agg(levels[F.grouping_id().cast("int")].alias("level"), *final_measures(rules))
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def sweep_class_thresholds(
    dispatch: Dispatch,
    run_date: date,
    leaflet_limits: Sequence[int],
    run_limits: Sequence[int],
) -> DataFrame:
    """Compute the measures per product for every combination of the two class thresholds.

    Thresholds only affect a line's product label. Each class therefore gets an array with one label
    per combination, lines are aggregated once by that array, and only the aggregates are exploded.
    """
    threshold_grid = sorted(set(product(leaflet_limits, run_limits)))
    labels = [
        segments.product_segment(
            replace(
                dispatch.rules, leaflet_max_g=leaflet_limit, large_run_min=run_limit
            )
        )
        for leaflet_limit, run_limit in threshold_grid
    ]
    scenario_structs = [
        F.struct(
            F.lit(leaflet_limit).alias("leaflet_max_g"),
            F.lit(run_limit).alias("large_run_min"),
            F.col("labels")[index].alias("product"),
        )
        for index, (leaflet_limit, run_limit) in enumerate(threshold_grid)
    ]
    lines = dispatch.reported_lines(run_date, product=F.array(*labels))
    return (
        _aggregate_by_issue(lines.withColumnRenamed("product", "labels"), ["labels"])
        .select("*", F.inline(F.array(*scenario_structs)))
        .groupBy("leaflet_max_g", "large_run_min", "product")
        .agg(*final_measures(dispatch.rules))
    )
