"""FIFO allocation of dispatched copies to the receipt waybills they arrived on.

Cumulative quantities are computed per issue, separately for receipts (lots) and shipments (draws).
Each lot and draw then covers an interval, and the overlap of two intervals is the allocated
quantity. A single sweep over the interval boundaries finds all overlaps, which avoids joining lots
to draws that they don't supply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.functions.picks import canonical_item
from kioskflow.operators.dispatch.shipments import join_shipment_lines
from kioskflow.operators.joins import lookup
from kioskflow.operators.ordering import with_running_maxima, with_running_totals
from kioskflow.sources.tables import Tables

STOCK_KEYS = ["retail", "canonical_item_id"]
MOVEMENT_TYPES = ["lot", "draw"]


def trace_lots(tables: Tables) -> DataFrame:
    """Allocate `copies` from receipts to shipments per retail flag and canonical item.

    Copies still in stock have a null `shipment_id`. Copies shipped in excess of all receipts have
    a null `receipt_id`.
    """
    movement_type = F.col("side")
    position = F.col("number")
    order = [*STOCK_KEYS, "side", "moved_ts", "waybill"]
    intervals = with_running_totals(
        _get_stock_movements(tables), order, F.col("copies"), {"end": order[:3]}
    )
    start = F.col("end") - F.col("copies")
    opening_interval = F.when(position == start, F.struct("end", "waybill", "moved_ts"))
    boundaries = (
        intervals.withColumn("number", F.explode(F.array(start, "end")))
        .groupBy(*STOCK_KEYS, position)
        .agg(
            *(
                F.max(F.when(movement_type == name, opening_interval)).alias(name)
                for name in MOVEMENT_TYPES
            )
        )
    )
    lot, draw = (
        F.when(F.col(name)["end"] > position, F.col(name)) for name in MOVEMENT_TYPES
    )
    days_in_stock = F.date_diff(
        draw["moved_ts"].cast("date"), lot["moved_ts"].cast("date")
    )
    return (
        with_running_maxima(boundaries, STOCK_KEYS, "number", MOVEMENT_TYPES)
        .select(
            *STOCK_KEYS,
            lot["waybill"].alias("receipt_id"),
            draw["waybill"].alias("shipment_id"),
            (F.least(lot["end"], draw["end"]) - position).alias("copies"),
            days_in_stock.alias("days_in_stock"),
        )
        .where(all_not_null("copies"))
    )


def _get_stock_movements(tables: Tables) -> DataFrame:
    """Return lots and draws as net copies per waybill and canonical item, where positive."""

    def to_movements(
        movement_type: str,
        df: DataFrame,
        id_column: str,
        ts_column: str,
        copies: Column,
    ) -> DataFrame:
        columns = (
            "retail",
            "item_id",
            F.lit(movement_type),
            id_column,
            ts_column,
            copies,
        )
        dated_df = df.where(all_not_null(ts_column)).select(*columns)
        return dated_df.toDF(
            "retail", "item_id", "side", "waybill", "moved_ts", "copies"
        )

    received_qty = coalesce_zero("qty_received").cast("long") + coalesce_zero(
        "qty_error"
    )
    lots = to_movements(
        "lot", tables.receipt_lines, "receipt_id", "receipt_ts", received_qty
    )
    shipment_lines = join_shipment_lines(tables.shipments, tables.sack_lines)
    draws = to_movements(
        "draw", shipment_lines, "shipment_id", "sent_ts", F.col("qty").cast("long")
    )
    return (
        lookup(lots, tables.issues, "item_id", "inner", hot_in=tables.receipt_lines)
        .union(
            lookup(draws, tables.issues, "item_id", "inner", hot_in=tables.sack_lines)
        )
        .groupBy(
            "retail", canonical_item().alias("canonical_item_id"), "side", "waybill"
        )
        .agg(F.min("moved_ts").alias("moved_ts"), F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
    )
