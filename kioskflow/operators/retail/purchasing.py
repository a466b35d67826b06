"""Purchase totals, packing plans and short-supply allocation for forecast orders."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.picks import pick_columns
from kioskflow.operators.joins import lookup
from kioskflow.operators.ordering import with_row_numbers
from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.operators.retail.forecast import COLD_START_ZONE
from kioskflow.rules import DispatchRules
from kioskflow.sources.workspace import tabulate


def filter_placed_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders with a positive quantity."""
    return orders.where(F.col("order_qty") > 0)


def compute_purchase_totals(orders: DataFrame) -> DataFrame:
    """Total the copies to buy per title and region; national totals have a null `region_id`."""
    copies = F.col("order_qty")
    cold_start_copies = F.when(F.col("zone") == COLD_START_ZONE, copies).otherwise(0)
    period_copies = copies * F.col("planned_issues")
    return (
        filter_placed_orders(orders)
        .groupingSets(
            [["family_id", "region_id"], ["family_id"]], "family_id", "region_id"
        )
        .agg(
            F.count("*").alias("order_lines"),
            F.sum(copies).alias("copies_per_issue"),
            F.sum(cold_start_copies).alias("cold_start_copies"),
            F.sum(period_copies).alias("period_copies"),
            F.sum(period_copies * F.col("price")).alias("retail_value"),
        )
    )


def build_packing_plan(
    orders: DataFrame, issues: DataFrame, rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Total the picks, weight and film for each outlet's orders over all planned issues.

    Future issues are assumed to have the pack size and weight of the title's latest issue.
    """
    latest_issues = issues.groupBy("family_id").agg(
        F.max_by("pack_size", "item_id").alias("pack_size"),
        F.max_by("weight_g", "item_id").alias("weight_g"),
    )
    valid_pack_size = F.when(F.col("pack_size") > 0, F.col("pack_size"))
    picks = pick_columns(F.col("order_qty"), valid_pack_size, F.col("weight_g"), rules)
    del picks["pack_equiv"]
    line_metrics = {"lines": F.lit(1), "copies": F.col("order_qty"), **picks}
    totals = [
        F.sum(metric * F.col("planned_issues")).alias(name)
        for name, metric in line_metrics.items()
    ]
    lines = lookup(filter_placed_orders(orders), latest_issues, "family_id")
    return lines.groupBy("region_id", "outlet_id").agg(*totals)


def _multiply_divmod(
    amount: Column, numerator: Column, denominator: Column
) -> tuple[Column, Column]:
    """Return quotient and remainder of `amount * numerator / denominator`, exact beyond 64 bits."""
    product = amount.cast("decimal(19,0)") * numerator.cast("decimal(19,0)")
    return F.call_function("div", product, denominator), (product % denominator).cast(
        "long"
    )


def allocate_short_supply(orders: DataFrame, coverage: Fraction) -> DataFrame:
    """Allocate whole copies pro rata when print runs meet only `coverage` of each title's orders.

    Uses the largest remainder method: each order gets its share rounded down, and leftover copies
    go to the orders with the largest remainders. Ties go to the lowest outlet id, then region id.
    """
    if not 0 <= coverage <= 1:
        raise ValueError(f"Coverage must lie between 0 and 1, not {coverage}")
    lines = tabulate(filter_placed_orders(orders).select(*PAIR_KEYS, "order_qty"))
    supply, _ = _multiply_divmod(
        F.col("ordered"), F.lit(coverage.numerator), F.lit(coverage.denominator)
    )
    share, remainder = _multiply_divmod(
        F.col("order_qty"), F.col("family_supply"), F.col("ordered")
    )

    # Equal quantities get equal shares, so the leftover can be computed from counts per quantity.
    qty_counts = lines.groupBy("family_id", "order_qty").count()
    total_ordered = F.sum(F.col("order_qty") * F.col("count")).alias("ordered")
    supplies = (
        qty_counts.groupBy("family_id")
        .agg(total_ordered)
        .withColumn("family_supply", supply)
    )
    print_runs = tabulate(
        lookup(qty_counts, supplies, "family_id")
        .groupBy("family_id", "ordered", "family_supply")
        .agg(
            (F.col("family_supply") - F.sum(share * F.col("count"))).alias("left_over")
        )
    )

    ranked = with_row_numbers(
        lookup(lines, print_runs, "family_id").withColumn("remainder", remainder),
        ["family_id", F.desc("remainder"), "outlet_id", "region_id"],
        {"turn": ["family_id"]},
    )
    extra_copy = (F.col("turn") <= F.col("left_over")).cast("long")
    return ranked.select(
        *PAIR_KEYS,
        "order_qty",
        "family_supply",
        (share + extra_copy).alias("allocated"),
    )
