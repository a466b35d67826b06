"""Warehouse jobs for stock movements, routing, picking and packing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kioskflow.models.zones import ZoneRules, optimize_zone_layout
from kioskflow.operators.dispatch import daily_sketches, hierarchies, loads, savings
from kioskflow.operators.dispatch.co_packing import (
    find_co_packed_titles,
    get_distinct_sack_titles,
)
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.lots import trace_lots
from kioskflow.periods import Period
from kioskflow.plans.defaults import PERIOD
from kioskflow.plans.inputs import open_tables
from kioskflow.sources.workspace import new_scratch_path


def unload_point_loads(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Aggregate daily shipments, sacks and weight by trip and unload point.

    One row per day, trip and unload point. Lines are not filtered by class or waybill.
    """
    return loads.aggregate_unload_loads(Dispatch(open_tables(spark, data_dir), period))


def unload_chain_terminals(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Resolve each route's unload chain to its terminal hub and count shipments along the chain.

    One row per route and mode (air or rail). The hub is null if the chain contains a cycle.
    """
    tables = open_tables(spark, data_dir)
    return hierarchies.resolve_unload_terminals(
        tables.routes, Dispatch(tables, period).routing()
    )


def issue_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested variants to their root issue and sum the dispatched copies per root.

    One row per issue. The root is null if the chain of main items contains a cycle.
    """
    tables = open_tables(spark, data_dir)
    return hierarchies.resolve_issue_roots(tables.issues, tables.sack_lines)


def issue_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's daily running stock balance from receipts and dispatched lines.

    One row per retail flag, main issue and day with a stock movement. The opening balance is 0.
    """
    return loads.compute_stock_balance(open_tables(spark, data_dir))


def receipt_lot_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dispatched copies to receipts in FIFO order and compute their days in stock.

    One row per retail flag, main issue and matched receipt and shipment. A null shipment marks
    remaining stock; a null receipt marks copies dispatched in excess of all receipts.
    """
    return trace_lots(open_tables(spark, data_dir))


def co_packed_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that co-occur in sacks, so they can be placed together for picking.

    One row per pair of titles that share a sack.
    """
    tables = open_tables(spark, data_dir)
    return find_co_packed_titles(tables.sack_lines, tables.issues)


def picking_zone_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: int = ZoneRules.zones,
    load_percent: int = ZoneRules.load_percent,
) -> DataFrame:
    """Assign titles to picking zones to reduce zone visits per sack without overloading a zone.

    One row per title found in any sack, including its baseline zone from load balancing alone.
    """
    tables = open_tables(spark, data_dir)
    sack_titles = get_distinct_sack_titles(tables.sack_lines, tables.issues)
    return optimize_zone_layout(sack_titles, ZoneRules(zones, load_percent))


def pack_size_options(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    pack_sizes: Sequence[int] = (5, 10, 20, 25, 40, 50, 100),
) -> DataFrame:
    """Find the pack size to request from each title's printer to minimise picking effort.

    One row per title, with the packs and loose copies handled at the current and best sizes. The
    best size is null if no candidate reduces the effort.
    """
    dispatch = Dispatch(open_tables(spark, data_dir), period)
    return savings.find_best_pack_sizes(dispatch, pack_sizes)


def shipment_consolidation(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    sack_limit_kg: float = 14.5,
) -> DataFrame:
    """Estimate the waybills and sacks needed per branch if same-day shipments were consolidated.

    One row per receiving branch, with the actual and required counts.
    """
    dispatch = Dispatch(open_tables(spark, data_dir), period)
    return savings.estimate_consolidation_savings(dispatch, sack_limit_kg)


def sack_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sack weight quantiles per channel type, as a basis for handling norms.

    One row per channel type. Count and maximum are exact; quantile rank error is at most 0.1%.
    """
    return loads.summarise_sack_weights(open_tables(spark, data_dir))


def approx_dispatch_distincts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 28,
    redo: Sequence[date] = (),
    store: str | None = None,
) -> DataFrame:
    """Store daily sketches and estimate rolling distinct counts from the sketches alone.

    One row per retail flag and day with lines, over a window of `days` days ending on that day.
    A new store gets a full load. Later runs read input only for the new or changed days in `redo`.
    """
    tables = open_tables(spark, data_dir)
    sketch_table = daily_sketches.open_sketch_table(
        spark, store or new_scratch_path(spark, "daily-sketches")
    )
    if not sketch_table.exists():
        sketch_table.replace(
            daily_sketches.build_daily_summaries(tables.sack_lines, tables.shipments)
        )
    elif redo:
        daily_sketches.recompute_days(sketch_table, tables, redo)
    return daily_sketches.estimate_rolling_distinct_counts(sketch_table.read(), days)
