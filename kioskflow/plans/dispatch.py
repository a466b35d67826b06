"""Jobs for each stage of the dispatch report, from receipts and shipments to line-level facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kioskflow.operators.dispatch import shipments
from kioskflow.operators.dispatch.checks import sum_checked_quantities
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.shares import compute_lifetime_manifest_shares
from kioskflow.periods import Period
from kioskflow.plans.defaults import PERIOD, RUN_DATE
from kioskflow.plans.inputs import open_tables
from kioskflow.rules import DispatchRules

LINE_COLUMNS = ["shipment_id", "sack_id", "item_id", "qty"]
TAG_COLUMNS = ["sort_mode", "suffix", "pickup"]
SHARE_COLUMNS = ["manifest_share", "shipment_share", "sack_share"]
PICK_COLUMNS = [
    "packs",
    "loose_copies",
    "pack_picks",
    "loose_picks",
    "pack_equiv",
    "weight_kg",
    "line_sleeve_kg",
]


def issue_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
) -> DataFrame:
    """Flag large print runs and lightweight leaflets among the issues received in a period.

    One row per retail flag, title name and main issue.
    """
    rules = DispatchRules(leaflet_max_g, large_run_min)
    return Dispatch(open_tables(spark, data_dir), period, rules).classes()


def shipment_routing(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Resolve each shipment's channel, trip, route and unload point.

    One row per shipment in the period that has a trip, a channel and a route.
    """
    routing = Dispatch(open_tables(spark, data_dir), period).routing()
    return routing.select(
        "shipment_id",
        "manifest_id",
        "channel_type",
        "trip_id",
        "route_id",
        "route_name",
        "unload_name",
    )


def manifest_paperwork(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Count the pages required per manifest for each of the six form types.

    One row per manifest with a routed shipment in the period.
    """
    return Dispatch(open_tables(spark, data_dir), period).paperwork()


def retail_sort_types(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Look up the destination branch's sort rule as of each retail shipment's dispatch time.

    One row per retail shipment without an exclusion marker. `sort_type` is null if no rule applies.
    """
    tables = open_tables(spark, data_dir)
    eligible_shipments = shipments.filter_shipments_by_period(
        tables.shipments, period
    ).where(shipments.is_sort_type_eligible())
    enriched_shipments = shipments.with_sort_type(
        eligible_shipments, tables.destinations, run_date
    )
    return enriched_shipments.select("shipment_id", "sort_type")


def shipment_tags(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Tag each shipment with its sort mode, waybill suffix and pickup type.

    One row per shipment in the period.
    """
    period_shipments = shipments.filter_shipments_by_period(
        open_tables(spark, data_dir).shipments, period
    )
    return shipments.with_tags(period_shipments).select("shipment_id", *TAG_COLUMNS)


def line_shares(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Allocate each manifest, shipment and sack across its lines, for costing by any segment.

    One row per sack line in the period. The shares of a manifest or shipment sum to 1.
    """
    lines = Dispatch(open_tables(spark, data_dir), period).line_shares()
    return lines.select(*LINE_COLUMNS, "manifest_id", *SHARE_COLUMNS)


def line_picks(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Compute the full packs, loose copies, weight and sleeve film usage of each dispatched line.

    One row per sack line in the period that has a matching issue.
    """
    return (
        Dispatch(open_tables(spark, data_dir), period)
        .line_picks()
        .select(*LINE_COLUMNS, *PICK_COLUMNS)
    )


def dispatch_line_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
) -> DataFrame:
    """Build the line-level fact table for the workload reports, keeping join fan-out duplicates.

    One row per sack line, matching issue class and matching weight check row.
    """
    rules = DispatchRules(leaflet_max_g, large_run_min)
    facts = Dispatch(open_tables(spark, data_dir), period, rules).line_facts(run_date)
    segment_columns = ["sort_type", "product", *TAG_COLUMNS]
    return facts.select(
        *LINE_COLUMNS,
        "manifest_id",
        *segment_columns,
        "checked_qty",
        "total_pages",
        *SHARE_COLUMNS,
        *PICK_COLUMNS,
    )


def sack_checked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantities recorded by weight checks, with no date filter.

    One row per sack and issue. Repeated checks are summed, not deduplicated.
    """
    return sum_checked_quantities(open_tables(spark, data_dir).weight_checks)


def manifest_share_all_time(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Allocate each manifest across its lines from all periods, to avoid double counting it.

    One row per manifest that has lines, with the fraction of its lines that fall in the period.
    """
    tables = open_tables(spark, data_dir)
    return compute_lifetime_manifest_shares(tables.shipments, tables.sack_lines, period)
