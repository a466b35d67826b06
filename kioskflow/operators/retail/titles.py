"""Prices and planned issue counts per title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.periods import Periods


def get_highest_prices(ledger: DataFrame) -> DataFrame:
    """Return the highest price ever booked per region and title, including unconfirmed bookings."""
    return (
        ledger.where(all_not_null("region_id", "family_id"))
        .groupBy("region_id", "family_id")
        .agg(F.max("retail_price").alias("price"))
    )


def planned_issues(
    supplies: DataFrame, issues: DataFrame, window: Periods
) -> DataFrame:
    """Count each title's distinct planned supply timestamps under retail contracts in `window`."""
    retail_supplies = window.select(supplies.where(F.col("retail") == 1), "supply_ts")
    supply_times = retail_supplies.select(
        *window.keys, "item_id", "supply_ts"
    ).distinct()
    item_titles = issues.where(all_not_null("family_id")).select("item_id", "family_id")
    return (
        lookup(supply_times, item_titles, "item_id", "inner")
        .groupBy(*window.keys, "family_id")
        .agg(F.count_distinct("supply_ts").alias("planned_issues"))
    )
