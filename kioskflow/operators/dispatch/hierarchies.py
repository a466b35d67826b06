"""Resolve issue variants and route unload links transitively, where the report follows only one hop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.functions.picks import canonical_item
from kioskflow.operators.chains import chain_ends, chain_flows
from kioskflow.operators.dispatch.shipments import get_unload_links
from kioskflow.operators.joins import lookup


def resolve_issue_roots(issues: DataFrame, sack_lines: DataFrame) -> DataFrame:
    """Resolve each issue's root via `main_item_id`, and sum the copies dispatched per issue and per root."""
    roots = chain_ends(issues.select("item_id", "main_item_id").toDF("node", "next"))
    issue_totals = sack_lines.groupBy("item_id").agg(F.sum("qty").alias("copies"))
    resolved = (
        issues.select("item_id", canonical_item().alias("canonical_item_id"))
        .join(
            roots.withColumnsRenamed({"node": "item_id", "end": "root_item_id"}),
            "item_id",
        )
        .join(issue_totals, "item_id", "left")
        .withColumn("copies", coalesce_zero("copies"))
    )
    root_totals = resolved.groupBy("root_item_id").agg(
        F.sum("copies").alias("root_copies")
    )
    return lookup(resolved, root_totals, "root_item_id")


def resolve_unload_terminals(routes: DataFrame, routing: DataFrame) -> DataFrame:
    """Resolve each route's terminal hub by air and by rail, and count the shipments through the route."""
    shipment_counts = routing.groupBy("route_id", "mode").count()
    links = (
        get_unload_links(routes)
        .join(shipment_counts, ["route_id", "mode"], "left")
        .select("mode", "route_id", "unload_id", coalesce_zero("count"))
        .toDF("mode", "node", "next", "own")
    )
    return chain_flows(links, ["mode"]).select(
        F.col("node").alias("route_id"),
        "mode",
        F.col("end").alias("terminal_route_id"),
        "hops",
        F.col("own").alias("own_shipments"),
        F.col("through").alias("through_shipments"),
    )
