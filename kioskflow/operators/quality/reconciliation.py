"""Reconciliation of planned, received, dispatched, reported and booked supplies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import QUANTITY_TYPE, all_not_null, coalesce_zero
from kioskflow.functions.picks import canonical_item
from kioskflow.functions.waybills import is_reportable
from kioskflow.operators.dispatch.checks import SACK_ITEM_KEYS
from kioskflow.operators.dispatch.classes import RECEIVED_ISSUE_KEYS
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.shipments import join_shipment_lines, with_tags
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import filter_confirmed
from kioskflow.periods import Period
from kioskflow.rules import DispatchRules
from kioskflow.sources.tables import Tables


def reconcile_sack_lines(
    tables: Tables, period: Period, rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Summarize all sack lines by report outcome: exclusion reason, counted once or counted repeatedly."""
    dispatch = Dispatch(tables, period, rules)
    shipments = with_tags(tables.shipments, rules).select(
        "shipment_id",
        "retail",
        F.coalesce(period.holds("sent_ts", include_end=True), F.lit(False)).alias(
            "in_period"
        ),
        is_reportable(F.col("suffix")).alias("reportable"),
    )
    issues = tables.issues.select("item_id", F.lit(True).alias("known_item"))
    class_counts = (
        dispatch.products()
        .groupBy(*RECEIVED_ISSUE_KEYS)
        .agg(F.sum("classes").alias("classes"))
    )
    exclusion_reason = (
        F.when(F.col("in_period").isNull(), "no_shipment")
        .when(~F.col("in_period"), "out_of_period")
        .when(F.col("known_item").isNull(), "unknown_item")
        .when(F.col("classes").isNull(), "unclassified")
        .when(~F.col("reportable"), "excluded_number")
    )
    report_line_count = F.col("classes") * F.coalesce("check_rows", F.lit(1))
    count_status = F.when(report_line_count == 1, "counted_once").otherwise(
        "counted_repeatedly"
    )
    lines = tables.sack_lines
    return (
        lookup(lines, issues, "item_id", hot_in=lines)
        .transform(lookup, dispatch.check_counts(), SACK_ITEM_KEYS, hot_in=lines)
        .transform(lookup, shipments, "shipment_id", hot_in=lines)
        .transform(lookup, class_counts, RECEIVED_ISSUE_KEYS, hot_in=lines)
        .withColumn("left_out", exclusion_reason)
        .groupBy(F.coalesce("left_out", count_status).alias("fate"))
        .agg(
            F.count("*").alias("lines"),
            coalesce_zero(F.sum("qty")).alias("copies"),
            coalesce_zero(
                F.sum(F.when(F.col("left_out").isNull(), report_line_count))
            ).alias("report_lines"),
        )
    )


def compute_plan_fulfilment(supplies: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count each contract's planned issues whose first warehouse receipt was on time, late or missing."""
    due_dates = (
        supplies.where(all_not_null("contract_id", "item_id", "supply_ts"))
        .groupBy("contract_id", "item_id")
        .agg(F.min(truncate_to_day("supply_ts")).alias("due"))
    )
    first_receipts = (
        receipts.where(F.col("qty_received") > 0)
        .groupBy("item_id")
        .agg(F.min(truncate_to_day("receipt_ts")).alias("arrived"))
    )
    delay_days = F.date_diff("arrived", "due")
    days_late = F.when(delay_days > 0, delay_days)
    return (
        lookup(due_dates, first_receipts, "item_id")
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("planned_items"),
            F.count_if(delay_days <= 0).alias("on_time"),
            F.count(days_late).alias("late"),
            F.count_if(delay_days.isNull()).alias("never_received"),
            F.avg(days_late).alias("mean_days_late"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def reconcile_dispatched_and_booked(tables: Tables) -> DataFrame:
    """Compare retail copies dispatched with copies booked in by outlets, per region and canonical issue."""
    destination_regions = tables.destinations.select(
        "destination_id", F.col("org_id").alias("region_id")
    )
    retail_shipments = tables.shipments.where(F.col("retail") == 1)
    regional_shipments = lookup(
        retail_shipments,
        destination_regions,
        "destination_id",
        "inner",
        hot_in=retail_shipments,
    )
    dispatched = (
        join_shipment_lines(
            regional_shipments.select("shipment_id", "region_id"), tables.sack_lines
        )
        .groupBy("region_id", "item_id")
        .agg(coalesce_zero(F.sum("qty")).alias("dispatched"))
    )
    booked = (
        filter_confirmed(tables.retail_ledger)
        .groupBy("region_id", "item_id")
        .agg(coalesce_zero(F.sum("received")).alias("booked"))
    )
    dispatched_qty = F.sum("dispatched")
    booked_qty = F.sum("booked").cast(QUANTITY_TYPE)
    seen_in = (
        F.when(dispatched_qty.isNull(), "ledger")
        .when(booked_qty.isNull(), "dispatch")
        .otherwise("both")
    )
    return (
        dispatched.unionByName(booked, allowMissingColumns=True)
        .where(all_not_null("region_id", "item_id"))
        .transform(lookup, tables.issues.select("item_id", "main_item_id"), "item_id")
        .groupBy("region_id", canonical_item().alias("canonical_item_id"))
        .agg(
            coalesce_zero(dispatched_qty).alias("dispatched"),
            coalesce_zero(booked_qty).alias("booked"),
            (coalesce_zero(dispatched_qty) - coalesce_zero(booked_qty))
            .cast(QUANTITY_TYPE)
            .alias("difference"),
            seen_in.alias("seen_in"),
        )
    )
