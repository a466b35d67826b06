"""Stored tables for the national forecast and the order book of standing orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.operators.retail.forecast import RANKED_SCHEMA, Forecast
from kioskflow.operators.retail.purchasing import filter_placed_orders
from kioskflow.periods import history_window
from kioskflow.rules import ForecastRules
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import ScratchScope

FORECAST_SCHEMA = f"{RANKED_SCHEMA}, shift int"

ORDER_BOOK_SCHEMA = """
    region_id bigint, outlet_id bigint, family_id bigint, previous_qty bigint, order_qty bigint,
    status string, changed_on date
"""


def open_forecast_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, FORECAST_SCHEMA, partition_by="region_id")


def store_forecast(
    table: StoredTable,
    tables: Tables,
    run_date: date,
    shift: int = 0,
    region_id: int | None = None,
    rules: ForecastRules = ForecastRules(),
) -> None:
    """Run the forecast and overwrite one region's partition, or all. An empty result clears it."""
    partitions = None if region_id is None else [region_id]
    with ScratchScope():
        ranked = Forecast(
            tables, history_window(run_date, shift), rules, region_id
        ).ranked()
        table.replace(ranked.withColumn("shift", F.lit(shift)), partitions)


def open_order_book_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ORDER_BOOK_SCHEMA)


def revise_order_book(
    order_book: DataFrame, orders: DataFrame, run_date: date
) -> DataFrame:
    """Merge `orders` into the order book, marking each row opened, changed, kept or closed.

    An order that is already closed and is not placed again is left unchanged.
    """
    updates = filter_placed_orders(orders).select(
        *PAIR_KEYS, F.col("order_qty").alias("wanted_qty")
    )
    old_qty = coalesce_zero("order_qty")
    new_qty = coalesce_zero("wanted_qty")
    status = (
        F.when(new_qty == 0, "closed")
        .when(old_qty == 0, "opened")
        .when(old_qty == new_qty, "kept")
        .otherwise("changed")
    )
    return order_book.join(updates, PAIR_KEYS, "full").select(
        *PAIR_KEYS,
        F.when((old_qty == 0) & (new_qty == 0), F.col("previous_qty"))
        .otherwise(old_qty)
        .alias("previous_qty"),
        new_qty.alias("order_qty"),
        status.alias("status"),
        F.when(old_qty == new_qty, F.col("changed_on"))
        .otherwise(run_date)
        .alias("changed_on"),
    )


def merge_forecast_run(
    order_book: StoredTable,
    tables: Tables,
    run_date: date,
    rules: ForecastRules = ForecastRules(),
) -> None:
    """Run the forecast and merge its orders, unless this run or a later one is already merged."""
    batch_id = run_date.toordinal()
    if not order_book.has_batch(batch_id):
        with ScratchScope():
            orders = Forecast(tables, history_window(run_date), rules).listed_orders()
            order_book.replace(
                revise_order_book(order_book.read(), orders, run_date), batch=batch_id
            )
