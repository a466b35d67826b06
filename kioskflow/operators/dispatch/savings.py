"""Estimated workload savings from alternative pack sizes and shipment consolidation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import all_not_null, round_float_noise, coalesce_zero
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.loads import aggregate_sacks
from kioskflow.operators.dispatch.shipments import join_shipment_lines
from kioskflow.operators.joins import lookup


def find_best_pack_sizes(
    dispatch: Dispatch, candidate_sizes: Sequence[int]
) -> DataFrame:
    """Find the pack size that minimises handling units (`handfuls`) for each title.

    A handling unit is a full pack or a loose copy; issues without a pack size are picked loose.
    Ties go to the smaller size, and `best_pack_size` is null unless a candidate improves on the
    current sizes. Lines are pre-aggregated by quantity, so each candidate is cheap to evaluate.
    """
    if min(candidate_sizes) < 1:
        raise ValueError("A pack holds at least one copy")

    def sum_handling_units(size_column: str) -> Column:
        return F.sum(
            F.col("count") * F.expr(f"qty DIV {size_column} + qty % {size_column}")
        )

    current_size = F.greatest("pack_size", F.lit(1)).alias("present_size")
    packed_lines = dispatch.sack_lines.where(F.col("qty") > 0)
    candidate_totals = (
        join_shipment_lines(dispatch.sent, packed_lines)
        .transform(
            lookup, dispatch.tables.issues, "item_id", "inner", hot_in=packed_lines
        )
        .where(all_not_null("family_id"))
        .groupBy("family_id", "qty", current_size)
        .count()
        .withColumn("pack_size", F.explode(F.lit(sorted(set(candidate_sizes)))))
        .groupBy("family_id", "pack_size")
        .agg(
            F.sum("count").alias("lines"),
            sum_handling_units("present_size").alias("handfuls"),
            sum_handling_units("pack_size").alias("handfuls_then"),
        )
    )
    is_improvement = F.col("handfuls_then") < F.col("handfuls")
    best_candidate = F.min(
        F.when(is_improvement, F.struct("handfuls_then", "pack_size"))
    )
    min_units = F.coalesce(best_candidate["handfuls_then"], "handfuls")
    return candidate_totals.groupBy("family_id", "lines", "handfuls").agg(
        best_candidate["pack_size"].alias("best_pack_size"),
        min_units.alias("best_handfuls"),
        (F.col("handfuls") - min_units).alias("handfuls_saved"),
    )


def estimate_consolidation_savings(
    dispatch: Dispatch, sack_limit_kg: float
) -> DataFrame:
    """Estimate the shipments and sacks needed per branch if each delivery were one shipment.

    A delivery is everything sent to one destination on the same trip and day. Its sack count is
    its weight divided by `sack_limit_kg`, rounded up and clamped between one and the actual count.
    """
    if sack_limit_kg <= 0:
        raise ValueError("A sack must be able to hold something")
    shipments = dispatch.sent.where(all_not_null("destination_id", "trip_id"))
    deliveries = (
        aggregate_sacks(shipments, dispatch.sack_lines, dispatch.tables.issues)
        .groupBy("destination_id", "trip_id", truncate_to_day("sent_ts"))
        .agg(
            F.count_distinct("shipment_id").alias("shipments"),
            F.count_distinct("sack_id").alias("sacks"),
            coalesce_zero(F.sum("weight_kg")).alias("weight_kg"),
        )
    )
    sacks_by_weight = F.greatest(
        F.ceil(round_float_noise(F.col("weight_kg") / sack_limit_kg)), F.lit(1)
    )
    return (
        lookup(deliveries, dispatch.tables.destinations, "destination_id")
        .groupBy("org_id")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.count("*").alias("shipments_needed"),
            F.sum("sacks").alias("sacks"),
            F.sum(F.least("sacks", sacks_by_weight)).alias("sacks_needed"),
        )
    )
