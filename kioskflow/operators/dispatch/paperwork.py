"""Page counts for the six forms that accompany a manifest.

The forms list trips, unload points, routes and shipments. Counts are rolled up that hierarchy one
level at a time, which avoids distinct counts and never collects a whole manifest in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.forms import count_form_pages
from kioskflow.functions.text import normalise_name
from kioskflow.operators.joins import lookup
from kioskflow.rules import Form, Forms

STOP_KEYS = ["manifest_id", "trip_id", "unload_key", "route_id"]

PAGE_COLUMNS = [
    "annex_pages",
    "general_pages",
    "unload_list_pages",
    "route_list_pages",
    "trip_sheet_pages",
    "register_pages",
]


def count_shipments_per_stop(
    routed_shipments: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Count routed shipments per manifest, trip, unload point and route. Counts are additive."""
    return (
        routed_shipments.withColumn("unload_key", normalise_name("unload_name"))
        .groupBy(*run_keys, *STOP_KEYS)
        .agg(
            F.count("*").alias("shipments"),
            F.count("route_name").alias("named_shipments"),
        )
    )


def compute_page_counts(
    stop_counts: DataFrame,
    manifests: DataFrame,
    forms: Forms = Forms(),
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `shipments`, pages per form and `total_pages` for each manifest in `stop_counts`."""

    def count_pages(form: Form, row_count: Column) -> Column:
        return count_form_pages(form, row_count, F.col("form_ids"))

    def sum_columns(*columns: str) -> list[Column]:
        return [F.sum(column).alias(column) for column in columns]

    manifest_keys = [*run_keys, "manifest_id"]
    unload_counts = stop_counts.groupBy(*manifest_keys, "trip_id", "unload_key").agg(
        F.count("*").alias("routes"), *sum_columns("shipments", "named_shipments")
    )
    trip_counts = (
        lookup(
            unload_counts, manifests.select("manifest_id", "form_ids"), "manifest_id"
        )
        .groupBy(*manifest_keys, "form_ids", "trip_id")
        .agg(
            count_pages(forms.unload_list, F.count("unload_key")).alias(
                "unload_list_pages"
            ),
            F.sum(count_pages(forms.route_list, F.col("routes"))).alias(
                "route_list_pages"
            ),
            count_pages(forms.trip_sheet, F.sum("named_shipments")).alias(
                "trip_sheet_pages"
            ),
            *sum_columns("shipments"),
        )
    )
    manifest_counts = trip_counts.groupBy(*manifest_keys, "form_ids").agg(
        count_pages(forms.annex, F.count("*")).alias("annex_pages"),
        count_pages(forms.general, F.count("*")).alias("general_pages"),
        count_pages(forms.register, F.sum("shipments")).alias("register_pages"),
        *sum_columns(
            "shipments", "unload_list_pages", "route_list_pages", "trip_sheet_pages"
        ),
    )
    total_pages = sum(F.col(column) for column in PAGE_COLUMNS)
    return manifest_counts.select(
        *manifest_keys, "shipments", *PAGE_COLUMNS, total_pages.alias("total_pages")
    )
