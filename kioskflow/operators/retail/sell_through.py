"""Sell-through metrics computed over the full ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_month
from kioskflow.functions.estimates import (
    hll_sketch,
    estimate_distinct_count,
    approx_quantiles,
)
from kioskflow.functions.numbers import DEMAND_TYPE, QUANTITY_TYPE, all_not_null
from kioskflow.operators.hot_keys import has_hot_group
from kioskflow.operators.ordering import with_running_totals
from kioskflow.operators.retail.deliveries import (
    DELIVERY_KEYS,
    PAIR_KEYS,
    get_complete_deliveries,
    filter_confirmed,
)


def compute_monthly_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries, sell-outs and sell-through per region, title and month."""
    totals = deliveries.groupBy(
        "region_id", "family_id", truncate_to_month("supply_ts").alias("month_start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.count_if("sold_out").alias("sellouts"),
        F.count_distinct("outlet_id").alias("outlets"),
        F.sum("received").cast(QUANTITY_TYPE).alias("received"),
        F.sum("sold").cast(QUANTITY_TYPE).alias("sold"),
        F.sum("demand").cast(DEMAND_TYPE).alias("demand"),
    )
    received = F.col("received").cast("double")
    sold = F.col("sold").cast("double")
    return totals.withColumn("sell_through", F.when(received > 0, sold / received))


def find_sellout_streaks(ledger: DataFrame, min_length: int) -> DataFrame:
    """Find streaks of at least `min_length` consecutive sold-out deliveries per outlet and title.

    This is a gaps-and-islands query: deliveries in the same streak have the same number of later
    deliveries that did not sell out. If that number is 0, the streak is still open.
    """
    with_streak_ids = with_running_totals(
        get_complete_deliveries(ledger).select(*DELIVERY_KEYS, "sold", "sold_out"),
        [*PAIR_KEYS, F.desc("supply_ts"), F.desc("item_id")],
        (~F.col("sold_out")).cast("int"),
        {"later_breaks": PAIR_KEYS},
        split=has_hot_group(ledger, PAIR_KEYS),
    )
    first_delivery = F.min(F.struct("supply_ts", "item_id"))
    return (
        with_streak_ids.where("sold_out")
        .groupBy(*PAIR_KEYS, "later_breaks")
        .agg(
            first_delivery["supply_ts"].alias("first_ts"),
            first_delivery["item_id"].alias("first_item_id"),
            F.max("supply_ts").alias("last_ts"),
            F.count("*").alias("deliveries"),
            F.sum("sold").cast(QUANTITY_TYPE).alias("sold"),
        )
        .where(F.col("deliveries") >= min_length)
        .withColumn("still_open", F.col("later_breaks") == 0)
        .drop("later_breaks")
    )


def summarise_sell_through_distribution(
    deliveries: DataFrame, target: float
) -> DataFrame:
    """Return approximate sell-through quantiles per title, and the exact count below `target`."""
    received, sold = F.col("received"), F.col("sold")
    sell_through = sold.cast("double") / received.cast("double")
    return (
        deliveries.where((received > 0) & sold.isNotNull())
        .groupBy("family_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(sold < received * Decimal(str(target))).alias("below_target"),
            *approx_quantiles(sell_through, p10=0.1, p50=0.5, p90=0.9),
        )
    )


def estimate_outlet_reach(ledger: DataFrame) -> DataFrame:
    """Estimate distinct outlets per title and month; all-time rows have a null `month_start`.

    The all-time estimate merges the monthly HLL sketches, so the ledger is scanned once.
    """
    monthly_sketches = (
        filter_confirmed(ledger)
        .where(all_not_null("family_id", "outlet_id", "supply_ts"))
        .groupBy("family_id", truncate_to_month("supply_ts").alias("month"))
        .agg(F.count("*").alias("bookings"), hll_sketch("outlet_id").alias("outlets"))
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("family_id", "month_start")
        .agg(
            F.sum("bookings").alias("bookings"),
            estimate_distinct_count("outlets").alias("outlets"),
        )
    )
