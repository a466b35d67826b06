"""Classify issues as large runs or leaflets based on warehouse receipts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.picks import canonical_item
from kioskflow.functions.segments import is_large_run, is_leaflet
from kioskflow.functions.text import normalise_name
from kioskflow.operators.joins import lookup
from kioskflow.periods import Periods
from kioskflow.rules import DispatchRules
from kioskflow.sources.tables import Tables

RECEIVED_ISSUE_KEYS = ["retail", "item_id"]
CLASS_KEYS = ["retail", "family_key", "canonical_item_id"]


def aggregate_receipts(
    receipts: DataFrame, period: Periods, rules: DispatchRules
) -> DataFrame:
    """Aggregate receipts per retail flag and issue over a period and its lookback. Supports streaming input."""
    eligible_receipts = receipts.where(F.col("receipt_type").isin(*rules.receipt_types))
    return (
        period.select(
            eligible_receipts, "receipt_ts", lookback_days=rules.lookback_days
        )
        .groupBy(*period.keys, *RECEIVED_ISSUE_KEYS)
        .agg(
            F.sum("qty_received").alias("qty_received"),
            F.sum("qty_error").alias("qty_error"),
            F.min("weight_g").alias("min_weight_g"),
            F.bool_or(F.col("receipt_ts") >= period.start()).alias("in_period"),
        )
    )


def with_class_keys(
    totals: DataFrame, tables: Tables, rules: DispatchRules
) -> DataFrame:
    """Add class keys to the output of `aggregate_receipts`, dropping catalogues and unknown titles."""
    issues = tables.issues.select(
        "item_id", "family_id", canonical_item().alias("canonical_item_id")
    )
    titles = tables.families.where(
        ~F.col("family_id").isin(*rules.catalogue_families)
    ).select("family_id", normalise_name("family_name").alias("family_key"))
    return lookup(
        lookup(totals, issues, "item_id", "inner"), titles, "family_id", "inner"
    )


def classify_receipts(
    totals: DataFrame, rules: DispatchRules, period_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each class's quantity, minimum weight and flags, and whether it `qualifies` for reports.

    A class qualifies if it has a receipt within the period itself and a positive net quantity. If
    `qty_error` is null on every line (as opposed to 0), the net quantity is null and the class does
    not qualify.
    """
    net_qty = F.sum("qty_received") + F.sum("qty_error")
    return (
        totals.groupBy(*period_keys, *CLASS_KEYS)
        .agg(
            net_qty.alias("qty"),
            F.min("min_weight_g").alias("min_weight_g"),
            (F.bool_or("in_period") & (net_qty > 0)).alias("qualifies"),
        )
        .withColumns({"large_run": is_large_run(rules), "leaflet": is_leaflet(rules)})
    )
