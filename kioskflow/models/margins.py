"""Order quantities that maximise expected profit, using the newsvendor model with Poisson demand."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.models.censored import estimate_demand_rates
from kioskflow.models.solvers import compute_poisson_stock_levels
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import PAIR_KEYS, get_complete_deliveries
from kioskflow.operators.retail.titles import get_highest_prices
from kioskflow.sources.tables import Tables

# Subtracted from the target service level to break ties in favour of the smaller order.
TIE_TOLERANCE = 1e-6


def compute_optimal_orders(tables: Tables) -> DataFrame:
    """Compute the optimal per-issue order, expected sales and profit for each open outlet and title.

    An extra copy is profitable while its probability of sale times `margin` exceeds its probability
    of return times `return_loss`. The order is 0 if the margin is not positive. It is null if the
    rate or cost terms are unknown, or if returns cost nothing, which makes the optimum unbounded.
    """
    locked_outlets = tables.outlets.where(F.col("is_locked") == 1)
    deliveries = get_complete_deliveries(tables.retail_ledger)
    rates = lookup(
        estimate_demand_rates(deliveries), locked_outlets, "outlet_id", "anti"
    )
    prices = (
        get_highest_prices(tables.retail_ledger)
        if tables.prices is None
        else tables.prices
    )
    rate = F.col("demand_rate")
    margin = F.col("margin")
    loss = F.col("return_loss")
    service_level = F.when(margin <= 0, 0.0).when(
        loss > 0, margin / (margin + loss) - TIE_TOLERANCE
    )
    order_qty = F.col("best.stock").cast("long")
    expected_sold = F.col("best.sold")
    return (
        lookup(
            rates,
            prices.select("region_id", "family_id", "price"),
            ["region_id", "family_id"],
        )
        .transform(lookup, _get_latest_terms(tables), "family_id")
        .withColumn("margin", F.col("price") - F.col("terms.unit_cost"))
        .withColumn(
            "return_loss", F.col("terms.unit_cost") - F.col("terms.return_credit")
        )
        .withColumn("best", _solve_poisson_stock(rate, service_level))
        .select(
            *PAIR_KEYS,
            rate,
            margin,
            loss,
            order_qty.alias("order_qty"),
            expected_sold.alias("expected_sold"),
            (margin * expected_sold - loss * (order_qty - expected_sold)).alias(
                "expected_profit"
            ),
        )
    )


def _get_latest_terms(tables: Tables) -> DataFrame:
    """Return each title's latest known cost terms, which are assumed to apply to future issues."""
    known_costs = tables.issue_costs.where(all_not_null("unit_cost", "return_credit"))
    latest_terms = F.max(F.struct("item_id", "unit_cost", "return_credit")).alias(
        "terms"
    )
    return (
        known_costs.join(tables.issues, "item_id")
        .groupBy("family_id")
        .agg(latest_terms)
    )


def _solve_poisson_stock(rate: Column, service_level: Column) -> Column:
    @F.pandas_udf("stock double, sold double")
    def solve(rates: pd.Series, service_levels: pd.Series) -> pd.DataFrame:
        valid = (rates.notna() & service_levels.notna()).to_numpy()
        results = np.full((2, len(rates)), np.nan)
        results[:, valid] = compute_poisson_stock_levels(
            rates.to_numpy()[valid], service_levels.to_numpy()[valid]
        )
        return pd.DataFrame({"stock": results[0], "sold": results[1]})

    return solve(rate, service_level)
