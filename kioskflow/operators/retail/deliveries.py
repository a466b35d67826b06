"""Aggregate ledger bookings into deliveries.

A delivery is one issue supplied to one outlet at one time. It may span several booking rows:
receipts, sales and corrections. These must be summed before its sell-out status can be determined.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import DEMAND_TYPE, QUANTITY_TYPE, all_not_null
from kioskflow.operators.hot_keys import repartition_bounded
from kioskflow.periods import Periods
from kioskflow.rules import ForecastRules

PAIR_KEYS = ["region_id", "outlet_id", "family_id"]
DELIVERY_KEYS = [*PAIR_KEYS, "item_id", "supply_ts"]


def filter_confirmed(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("ready") == 1)


def filter_complete_bookings(ledger: DataFrame) -> DataFrame:
    """Return confirmed bookings with no nulls in their delivery key."""
    return filter_confirmed(ledger).where(all_not_null(*DELIVERY_KEYS))


def repartition_by_pair(bookings: DataFrame) -> DataFrame:
    """Repartition bookings into size-bounded partitions, co-locating each outlet-title pair if it fits."""
    return repartition_bounded(bookings, PAIR_KEYS, DELIVERY_KEYS[len(PAIR_KEYS) :])


def aggregate_bookings(
    bookings: DataFrame, *extra_aggs: Column, runs: Sequence[str] = ()
) -> DataFrame:
    """Return one row per delivery and run, with `received` and `sold` totals and any `extra_aggs`.

    Most deliveries have only one or two bookings, so map-side aggregation would save little and
    the bookings are shuffled first.
    """
    return aggregate_bookings_without_repartition(
        repartition_by_pair(bookings), *extra_aggs, runs=runs
    )


def aggregate_bookings_without_repartition(
    bookings: DataFrame, *extra_aggs: Column, runs: Sequence[str] = ()
) -> DataFrame:
    """Like `aggregate_bookings`, but start with a partial aggregation in the existing partitions."""
    return bookings.groupBy(*runs, *DELIVERY_KEYS).agg(
        F.sum("received").cast(QUANTITY_TYPE).alias("received"),
        (-F.sum("sold_signed")).cast(QUANTITY_TYPE).alias("sold"),
        *extra_aggs,
    )


def supply_clustering_key() -> Column:
    """Return the clustering key for deliveries in a layered table: supply day, then issue hash."""
    epoch_day = F.unix_date(truncate_to_day("supply_ts")).cast("long")
    return F.shiftleft(epoch_day, 24) + F.pmod(F.xxhash64("item_id"), F.lit(2**24))


def is_sold_out() -> Column:
    """Return whether a delivery sold out, or false if either quantity is null."""
    return F.coalesce(F.col("received") <= F.col("sold"), F.lit(False))


def with_demand(
    deliveries: DataFrame, uplift: Decimal | Column = ForecastRules.sellout_uplift
) -> DataFrame:
    """Add `sold_out` and `demand`. Demand equals sales, multiplied by `uplift` for sold-out deliveries."""
    demand = F.when(is_sold_out(), F.col("sold") * uplift).otherwise(F.col("sold"))
    return deliveries.withColumns(
        {"sold_out": is_sold_out(), "demand": demand.cast(DEMAND_TYPE)}
    )


def get_complete_deliveries(
    ledger: DataFrame, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Return all deliveries in the ledger that have a complete key, with their demand."""
    return with_demand(
        aggregate_bookings(filter_complete_bookings(ledger)), rules.sellout_uplift
    )


def get_window_deliveries(ledger: DataFrame, window: Periods) -> DataFrame:
    """Return the deliveries in a forecast's history window. Ids other than `region_id` may be null."""
    history = window.span.select(filter_confirmed(ledger), "supply_ts").where(
        all_not_null("region_id")
    )
    return window.select(aggregate_bookings(history), "supply_ts")
