"""Aggregate and reconcile weight checks, in which sacks are opened and their contents counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.joins import lookup

SACK_ITEM_KEYS = ["sack_id", "item_id"]


def sum_checked_quantities(checks: DataFrame) -> DataFrame:
    """Sum the checked quantity per sack and issue across all `checks`."""
    return (
        checks.where(all_not_null(*SACK_ITEM_KEYS))
        .groupBy(*SACK_ITEM_KEYS)
        .agg(
            F.sum("qty").alias("checked_qty"),
            F.count("*").alias("check_lines"),
            F.count_distinct("check_id").alias("checks"),
        )
    )


def find_check_discrepancies(checks: DataFrame, sack_lines: DataFrame) -> DataFrame:
    """Return the issues whose quantity in a sack's latest check differs from the packed quantity."""
    # Struct ordering puts nulls first, so a check without a timestamp is treated as the oldest.
    latest_check_id = F.max(F.struct("checked_ts", "check_id"))["check_id"].alias(
        "check_id"
    )
    latest_checks = (
        checks.where(all_not_null("sack_id")).groupBy("sack_id").agg(latest_check_id)
    )

    def sum_quantities(
        lines: DataFrame, join_keys: list[str], output_column: str
    ) -> DataFrame:
        return (
            lookup(
                lines.where(all_not_null("item_id")),
                latest_checks,
                join_keys,
                "inner",
                hot_in=lines,
            )
            .groupBy(*SACK_ITEM_KEYS, "check_id")
            .agg(coalesce_zero(F.sum("qty")).alias(output_column))
        )

    packed_totals = sum_quantities(sack_lines, ["sack_id"], "packed_qty")
    checked_totals = sum_quantities(checks, ["sack_id", "check_id"], "checked_qty")
    packed_qty = F.col("packed_qty")
    checked_qty = F.col("checked_qty")
    discrepancy_kind = (
        F.when(checked_qty.isNull(), "missing")
        .when(packed_qty.isNull(), "foreign")
        .when(checked_qty < packed_qty, "short")
        .otherwise("over")
    )
    return (
        packed_totals.join(checked_totals, [*SACK_ITEM_KEYS, "check_id"], "full")
        .withColumn("kind", discrepancy_kind)
        .fillna(0, ["packed_qty", "checked_qty"])
        .where(packed_qty != checked_qty)
    )
