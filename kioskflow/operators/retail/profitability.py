"""Retail profit per title, relative to warehouse labour hours."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.dispatch.labour import compute_daily_hours
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    filter_complete_bookings,
    aggregate_bookings,
)
from kioskflow.periods import Period
from kioskflow.sources.tables import Tables


def compute_title_profits(tables: Tables, period: Period, run_date: date) -> DataFrame:
    """Return each title's delivery financials and retail dispatch hours for the period."""
    lines = (
        Dispatch(tables, period).reported_lines(run_date).where(F.col("retail") == 1)
    )
    hours = compute_daily_hours(lines, tables.labour_norms, ["family_id"]).select(
        "family_id", "hours"
    )
    financials = _aggregate_financials_by_issue(tables, period)
    sums = (coalesce_zero(F.sum(name)).alias(name) for name in financials.columns[1:])
    profit = F.col("revenue") - F.col("purchases") + F.col("credits")
    profit_per_hour = F.when(F.col("hours") > 0, profit / F.col("hours"))
    return (
        financials.unionByName(
            hours.where(all_not_null("family_id")), allowMissingColumns=True
        )
        .groupBy("family_id")
        .agg(*sums, coalesce_zero(F.sum("hours")).alias("hours"))
        .select(
            *financials.columns,
            profit.alias("profit"),
            "hours",
            profit_per_hour.alias("profit_per_hour")
        )
    )


def _aggregate_financials_by_issue(tables: Tables, period: Period) -> DataFrame:
    """Aggregate revenue, purchases and return credits per issue.

    A delivery is `valued` if its quantities, price, unit cost and return credit are all non-null.
    """
    bookings = period.select(
        filter_complete_bookings(tables.retail_ledger), "supply_ts"
    )
    received, sold = F.col("received"), F.col("sold")
    is_priced = all_not_null("received", "sold", "price")
    has_costs = all_not_null("unit_cost", "return_credit")

    def sum_if_priced(value: Column) -> Column:
        return F.sum(F.when(is_priced, value)).cast("double")

    issue_totals = (
        aggregate_bookings(bookings, F.max("retail_price").alias("price"))
        .groupBy("family_id", "item_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_priced).alias("priced"),
            sum_if_priced(sold * F.col("price")).alias("takings"),
            sum_if_priced(received).alias("bought"),
            sum_if_priced(F.greatest(received - sold, F.lit(0))).alias("returned"),
        )
    )
    valued_count = F.when(has_costs, F.col("priced")).otherwise(0)
    return lookup(issue_totals, tables.issue_costs, "item_id").select(
        "family_id",
        valued_count.alias("valued"),
        (F.col("deliveries") - valued_count).alias("unvalued"),
        F.when(has_costs, F.col("takings")).alias("revenue"),
        F.when(has_costs, F.col("bought") * F.col("unit_cost")).alias("purchases"),
        F.when(has_costs, F.col("returned") * F.col("return_credit")).alias("credits"),
    )
