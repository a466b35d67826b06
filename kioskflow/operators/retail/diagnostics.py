"""Diagnostics for demand excluded and bias introduced by the forecast rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import (
    DEMAND_TYPE,
    QUANTITY_TYPE,
    all_not_null,
    coalesce_zero,
)
from kioskflow.functions.orders import raw_order, round_order_quantity
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.titles import planned_issues
from kioskflow.periods import Period
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables


def compute_demand_coverage(
    tables: Tables, window: Period, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Summarize each region's supplied pairs and demand by their first forecast exclusion reason, if any."""
    outlets = tables.outlets.select("outlet_id", F.lit(True).alias("outlet_listed"))
    titles = tables.families.select("family_id", F.lit(True).alias("title_listed"))
    planned_counts = planned_issues(tables.planned_supplies, tables.issues, window)
    coverage_status = (
        F.when(F.col("locked"), "locked_outlet")
        .when(F.col("outlet_listed").isNull(), "unknown_outlet")
        .when(F.col("title_listed").isNull(), "unknown_title")
        .when(F.col("planned_issues").isNull(), "unplanned_title")
        .otherwise("forecast")
    )
    return (
        lookup(Demand.of(tables, window, rules).supplied, outlets, "outlet_id")
        .transform(lookup, titles, "family_id")
        .transform(lookup, planned_counts, "family_id")
        .groupBy("region_id", coverage_status.alias("fate"))
        .agg(
            F.count("*").alias("pairs"),
            coalesce_zero(F.sum("demand")).cast(DEMAND_TYPE).alias("demand"),
        )
    )


def measure_locked_outlet_impact(
    tables: Tables, window: Period, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Measure how much locked outlets lower their titles' regional rate and cold-start order quantity.

    All cold starts of a title in a region get the same order, so they are counted, not listed.
    """
    demand = Demand.of(tables, window, rules)
    locked_by_title = demand.supplied.where("locked").groupBy(*demand.title_keys)
    pairs_with_history = demand.history().where(
        F.coalesce("received", "sold").isNotNull()
    )
    planned_counts = planned_issues(tables.planned_supplies, tables.issues, window)
    titles = (
        demand.titles()
        .join(
            locked_by_title.agg(F.count("*").alias("locked_outlets")), demand.title_keys
        )
        .join(
            pairs_with_history.groupBy(*demand.title_keys).count(),
            demand.title_keys,
            "left",
        )
        .transform(lookup, demand.regions(), demand.region_keys)
        .transform(lookup, planned_counts, "family_id")
    )
    region_rate = F.col("region_rate")
    outlet_count = F.col("family_outlets")
    open_rate = F.try_divide(
        region_rate * outlet_count, outlet_count - F.col("locked_outlets")
    )
    order_args = (
        F.col("avg_issues"),
        F.col("planned_issues"),
        F.lit(rules.sell_through),
    )
    return titles.select(
        *demand.title_keys,
        "locked_outlets",
        (F.col("grid_outlets") - coalesce_zero("count")).alias("cold_starts"),
        region_rate,
        open_rate.alias("open_rate"),
        round_order_quantity(
            raw_order(region_rate, *order_args), F.lit(True), rules
        ).alias("order_qty"),
        round_order_quantity(
            raw_order(open_rate, *order_args), F.lit(True), rules
        ).alias("open_order_qty"),
    )


def compute_price_gaps(ledger: DataFrame, window: Period) -> DataFrame:
    """Compare the price the forecast uses for each title with the average price paid in `window`."""
    price = F.col("retail_price")
    copies = -F.col("sold_signed")
    is_sale = (
        window.holds("supply_ts") & (F.col("ready") == 1) & (copies > 0) & (price > 0)
    )
    sold_qty = F.when(is_sale, copies)
    return (
        ledger.where(all_not_null("region_id", "family_id"))
        .groupBy("region_id", "family_id")
        .agg(
            F.sum(sold_qty).cast(QUANTITY_TYPE).alias("sold"),
            F.max(price).alias("price"),
            (F.sum(sold_qty * price) / F.sum(sold_qty)).alias("paid_price"),
        )
        .where(all_not_null("sold"))
        .withColumn("overstatement", F.col("price") / F.col("paid_price") - 1)
    )
