"""Filter shipments by period and enrich them with sorting and routing attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions import waybills
from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.periods import Periods
from kioskflow.rules import DispatchRules
from kioskflow.sources.tables import Tables

AIR = "air"
RAIL = "rail"


def filter_shipments_by_period(shipments: DataFrame, period: Periods) -> DataFrame:
    """Return shipments sent in `period`. Unlike for receipts and checks, the end is inclusive."""
    return period.select(shipments, "sent_ts", include_end=True)


def join_shipment_lines(shipments: DataFrame, sack_lines: DataFrame) -> DataFrame:
    """Inner join `sack_lines` to `shipments` on `shipment_id`."""
    return lookup(sack_lines, shipments, "shipment_id", "inner", hot_in=sack_lines)


def with_tags(
    shipments: DataFrame, rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Add the `sort_mode`, `suffix` and `pickup` (delivery mode) columns."""
    shipment_no = F.col("shipment_no")
    return shipments.withColumns(
        {
            "sort_mode": waybills.sort_mode(shipment_no, rules.labels),
            "suffix": waybills.waybill_suffix(shipment_no, rules.labels),
            "pickup": waybills.delivery_mode(F.col("channel_type"), rules),
        }
    )


def is_sort_type_eligible() -> Column:
    """Return true for retail shipments with no exclusion marker anywhere in `shipment_no`."""
    return (F.col("retail") == 1) & waybills.is_reportable(F.col("shipment_no"))


def with_sort_type(
    shipments: DataFrame, destinations: DataFrame, run_date: date
) -> DataFrame:
    """Add the receiving branch's `org_id` and its `sort_type` effective at `sent_ts`."""
    branches = destinations.select("destination_id", "org_id", "sort_rules")
    effective_type = waybills.effective_sort_type(
        F.col("sort_rules"), F.col("sent_ts"), run_date
    )
    return (
        lookup(shipments, branches, "destination_id", hot_in=shipments)
        .withColumn("sort_type", F.when(is_sort_type_eligible(), effective_type))
        .drop("sort_rules")
    )


def get_unload_links(routes: DataFrame) -> DataFrame:
    """Explode routes into one row per `mode`, with the linked unload route as `unload_id`."""
    unload_id = F.when(F.col("mode") == AIR, F.col("air_unload_id")).otherwise(
        F.col("rail_unload_id")
    )
    return routes.withColumn("mode", F.explode(F.lit([AIR, RAIL]))).withColumn(
        "unload_id", unload_id
    )


def _resolve_destination_routes(tables: Tables) -> DataFrame:
    """Resolve the route and unload point for each destination and mode.

    The unload point is the name of the linked route, falling back to the wagon name.
    """
    hubs = tables.routes.select("route_id", F.rtrim("route_name")).toDF(
        "unload_id", "hub_name"
    )
    unload_name = F.coalesce(
        "hub_name", waybills.format_wagon_name(F.col("wagon"))
    ).alias("unload_name")
    return (
        get_unload_links(
            lookup(tables.destinations, tables.routes, "route_id", "inner")
        )
        .transform(lookup, hubs, "unload_id")
        .select("destination_id", "mode", "route_id", "route_name", unload_name)
    )


def route_shipments(
    shipments: DataFrame, tables: Tables, rules: DispatchRules = DispatchRules()
) -> DataFrame:
    """Add `mode` and `unload_name`, keeping only shipments with a trip, a channel and a route.

    A shipment is transported with its manifest, so `channel_type` is taken from the manifest.
    """
    mode = F.when(F.col("channel_type") == rules.air_channel_type, AIR).otherwise(RAIL)
    manifest_channels = tables.manifests.where(all_not_null("channel_id")).withColumn(
        "mode", mode
    )
    destination_routes = _resolve_destination_routes(tables)
    return (
        shipments.where(all_not_null("trip_id"))
        .drop("channel_id", "channel_type")
        .transform(lookup, manifest_channels, "manifest_id", "inner", hot_in=shipments)
        .transform(
            lookup,
            destination_routes,
            ["destination_id", "mode"],
            "inner",
            hot_in=shipments,
        )
    )
