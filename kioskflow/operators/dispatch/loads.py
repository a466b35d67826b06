"""Warehouse flow metrics: loads per trip, sack weights and stock balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.estimates import approx_quantiles
from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.functions.picks import canonical_item, weight_kg
from kioskflow.functions.text import normalise_name
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.shipments import join_shipment_lines
from kioskflow.operators.joins import lookup
from kioskflow.sources.tables import Tables


def aggregate_sacks(
    shipments: DataFrame, sack_lines: DataFrame, issues: DataFrame
) -> DataFrame:
    """Sum `copies` and `weight_kg` per shipment and sack. Each is null if no line has a value."""
    sack_totals = (
        lookup(sack_lines, issues, "item_id", hot_in=sack_lines)
        .groupBy("shipment_id", "sack_id")
        .agg(
            F.sum("qty").alias("copies"),
            F.sum(weight_kg(F.col("qty"), F.col("weight_g"))).alias("weight_kg"),
        )
    )
    return lookup(sack_totals, shipments, "shipment_id", "inner", hot_in=sack_lines)


def aggregate_unload_loads(dispatch: Dispatch) -> DataFrame:
    """Aggregate shipments, sacks, copies and weight per day, trip and unload point."""
    routed_shipments = dispatch.routing().select(
        "shipment_id",
        truncate_to_day("sent_ts").alias("sent_date"),
        "trip_id",
        normalise_name("unload_name").alias("unload_key"),
    )
    return (
        aggregate_sacks(routed_shipments, dispatch.sack_lines, dispatch.tables.issues)
        .drop("shipment_id")
        .unionByName(routed_shipments, allowMissingColumns=True)
        .groupBy("sent_date", "trip_id", "unload_key")
        .agg(
            F.count("shipment_id").alias("shipments"),
            F.count_distinct("sack_id").alias("sacks"),
            coalesce_zero(F.sum("copies")).alias("copies"),
            coalesce_zero(F.sum("weight_kg")).alias("weight_kg"),
        )
    )


def summarise_sack_weights(tables: Tables) -> DataFrame:
    """Return the sack count, maximum weight and approximate weight quantiles per channel type."""
    return (
        aggregate_sacks(tables.shipments, tables.sack_lines, tables.issues)
        .where(all_not_null("weight_kg"))
        .groupBy("channel_type")
        .agg(
            F.count("*").alias("sacks"),
            F.max("weight_kg").alias("max_kg"),
            *approx_quantiles("weight_kg", p50_kg=0.5, p90_kg=0.9, p99_kg=0.99),
        )
    )


def compute_stock_balance(tables: Tables) -> DataFrame:
    """Compute daily copies in, copies out and running balance per retail flag and canonical item.

    Movements are pre-aggregated by day, so each window partition has at most one row per day.
    """

    def aggregate_daily(df: DataFrame, ts_column: str, copies_agg: Column) -> DataFrame:
        dated_df = df.where(all_not_null(ts_column))
        return dated_df.groupBy(
            "retail", "item_id", truncate_to_day(ts_column).alias("stock_date")
        ).agg(copies_agg)

    received_qty = F.sum(
        coalesce_zero("qty_received").cast("long") + coalesce_zero("qty_error")
    )
    inbound = aggregate_daily(
        tables.receipt_lines, "receipt_ts", received_qty.alias("copies_in")
    )
    shipment_lines = join_shipment_lines(tables.shipments, tables.sack_lines)
    outbound = aggregate_daily(
        shipment_lines, "sent_ts", F.sum("qty").alias("copies_out")
    )
    daily_totals = (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .transform(lookup, tables.issues, "item_id", "inner")
        .groupBy("retail", canonical_item().alias("canonical_item_id"), "stock_date")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("copies_in", "copies_out")
            )
        )
    )
    window = Window.partitionBy("retail", "canonical_item_id").orderBy("stock_date")
    return daily_totals.withColumn(
        "balance", F.sum(F.col("copies_in") - F.col("copies_out")).over(window)
    )
