"""Maintain prices and demand from the stream of ledger bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.dates import forecast_cycle_start
from kioskflow.functions.numbers import DEMAND_TYPE, QUANTITY_TYPE, all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    DELIVERY_KEYS,
    PAIR_KEYS,
    filter_complete_bookings,
    aggregate_bookings,
    supply_clustering_key,
    with_demand,
)
from kioskflow.rules import ForecastRules
from kioskflow.sources.layers import SummedTable
from kioskflow.sources.stored import StoredTable
from kioskflow.streaming.batches import (
    process_available_batches,
    process_aggregate_updates,
)

PRICES_SCHEMA = """
    region_id bigint, family_id bigint, price double, price_since timestamp_ntz, bookings bigint
"""

DELIVERIES_SCHEMA = f"""
    region_id bigint, outlet_id bigint, family_id bigint, item_id bigint, supply_ts timestamp_ntz,
    received {QUANTITY_TYPE}, sold {QUANTITY_TYPE}
"""

DEMAND_SCHEMA = f"""
    region_id bigint, outlet_id bigint, family_id bigint, cycle_start date, deliveries bigint,
    sellouts bigint, received {QUANTITY_TYPE}, demand {DEMAND_TYPE}
"""


def get_price_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/prices", PRICES_SCHEMA)


def maintain_prices(bookings: DataFrame, store: str) -> DataFrame:
    """Maintain the maximum price per title and region, and the time it was first booked."""
    table = get_price_table(bookings.sparkSession, store)
    keys = ["region_id", "family_id"]
    price = F.col("retail_price")
    booked_ts = F.col("booked_ts")
    price_sort_key = F.when(
        price.isNotNull(), F.struct(-price, booked_ts.isNull(), booked_ts)
    )
    prices = (
        bookings.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.max(price).alias("price"),
            F.min(price_sort_key)["booked_ts"].alias("price_since"),
            F.count("*").alias("bookings"),
        )
    )
    process_aggregate_updates(
        prices, store, lambda updates, _: table.upsert(updates, keys)
    )
    return table.read()


def maintain_demand(
    bookings: DataFrame, store: str, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Maintain sellout-adjusted demand by outlet, title and forecast cycle.

    A later booking can add or remove a delivery's sellout uplift, so per-delivery totals are stored
    as state. Each batch updates demand by the difference between the new and previous contributions
    of the affected deliveries.
    """
    spark = bookings.sparkSession
    keys = [*PAIR_KEYS, "cycle_start"]
    deliveries = SummedTable(
        spark,
        f"{store}/deliveries",
        DELIVERIES_SCHEMA,
        DELIVERY_KEYS,
        supply_clustering_key(),
    )
    demand = SummedTable(
        spark, f"{store}/demand", DEMAND_SCHEMA, keys, F.unix_date("cycle_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries.add(aggregate_bookings(batch_df), batch_id)
        deltas = deliveries.added_by(batch_id)
        demand.add(
            _compute_demand_deltas(
                deliveries.matching(deltas, batch_id), deltas, rules
            ),
            batch_id,
        )

    complete_bookings = filter_complete_bookings(bookings).select(
        *DELIVERY_KEYS, "received", "sold_signed"
    )
    process_available_batches(
        complete_bookings, store, process_batch, deliveries, demand
    )
    return demand.read()


def _compute_demand_deltas(
    previous_totals: DataFrame, deltas: DataFrame, rules: ForecastRules
) -> DataFrame:
    """Compute the demand changes from applying `deltas` to the deliveries' `previous_totals`."""
    quantity_cols = "received", "sold"
    old_state = F.col("was")

    def apply_delta(name: str) -> Column:
        return (
            F.coalesce(F.col(name) + old_state[name], name, old_state[name])
            .cast(QUANTITY_TYPE)
            .alias(name)
        )

    def compute_net_change(value: Column) -> Column:
        return F.sum(F.when(F.col("is_new"), value).otherwise(-value))

    old_state_df = previous_totals.select(
        *DELIVERY_KEYS,
        F.struct(*quantity_cols, F.lit(False).alias("is_new")).alias("was"),
    )
    new_state = F.struct(*map(apply_delta, quantity_cols), F.lit(True).alias("is_new"))
    states = lookup(deltas, old_state_df, DELIVERY_KEYS).select(
        *DELIVERY_KEYS, F.inline(F.array(new_state, old_state))
    )
    return (
        with_demand(states.where(all_not_null("is_new")), rules.sellout_uplift)
        .groupBy(*PAIR_KEYS, forecast_cycle_start("supply_ts").alias("cycle_start"))
        .agg(
            compute_net_change(F.lit(1)).alias("deliveries"),
            compute_net_change(F.col("sold_out").cast("int")).alias("sellouts"),
            compute_net_change(F.col("received")).cast(QUANTITY_TYPE).alias("received"),
            compute_net_change(F.col("demand")).cast(DEMAND_TYPE).alias("demand"),
        )
    )
