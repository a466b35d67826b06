"""Maintain picks, paperwork, issue classes and weight check results from warehouse streams."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.dispatch import classes, paperwork, shipments
from kioskflow.operators.dispatch.checks import SACK_ITEM_KEYS
from kioskflow.operators.dispatch.lines import build_picked_lines
from kioskflow.operators.joins import join_many_to_many, lookup
from kioskflow.operators.key_filters import prefilter_by_batch_keys
from kioskflow.periods import Period
from kioskflow.rules import DispatchRules
from kioskflow.sources.layers import Journal, SummedTable, UpsertTable
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import tabulate
from kioskflow.streaming.batches import (
    process_available_batches,
    process_aggregate_updates,
)

PICKS_SCHEMA = """
    sent_date date, retail int, sort_mode string, lines bigint, pack_picks bigint, packs bigint,
    loose_picks bigint, loose_copies bigint, weight_kg double
"""

STOPS_SCHEMA = """
    manifest_id bigint, trip_id bigint, unload_key string, route_id bigint, shipments bigint,
    named_shipments bigint
"""

PAGES_SCHEMA = """
    manifest_id bigint, shipments bigint, annex_pages bigint, general_pages bigint,
    unload_list_pages bigint, route_list_pages bigint, trip_sheet_pages bigint,
    register_pages bigint, total_pages bigint
"""

RECEIVED_SCHEMA = """
    retail int, item_id bigint, qty_received bigint, qty_error bigint, min_weight_g double,
    in_period boolean, batch bigint
"""

CLASSES_SCHEMA = """
    retail int, family_key string, canonical_item_id bigint, qty bigint, min_weight_g double,
    large_run boolean, leaflet boolean
"""

# Packed and checked lines share one append-only table. Only checked lines have a `check_line_id`.
LINES_SCHEMA = """
    sack_id bigint, item_id bigint, qty int, check_line_id bigint, checked_ts timestamp_ntz
"""

MATCHES_SCHEMA = """
    check_line_id bigint, sack_id bigint, item_id bigint, checked_ts timestamp_ntz, packed_qty int,
    checked_qty int, difference bigint
"""


def maintain_daily_picks(
    sack_lines: DataFrame,
    tables: Tables,
    store: str,
    rules: DispatchRules = DispatchRules(),
) -> DataFrame:
    """Maintain line, pick and weight totals by day, retail flag and sort mode."""
    table = StoredTable(sack_lines.sparkSession, f"{store}/picks", PICKS_SCHEMA)
    keys = ["sent_date", "retail", "sort_mode"]
    sent_shipments = shipments.with_tags(
        tables.shipments.where(all_not_null("sent_ts")), rules
    ).select(
        "shipment_id",
        truncate_to_day("sent_ts").alias("sent_date"),
        "retail",
        "sort_mode",
    )

    def sum_measures(grouped: GroupedData) -> DataFrame:
        measures = (name for name in table.schema.names if name not in keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in measures))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_shipments = prefilter_by_batch_keys(
            sent_shipments, batch_df, "shipment_id"
        )
        lines = build_picked_lines(batch_df, batch_shipments, tables.issues, rules)
        deltas = sum_measures(lines.withColumn("lines", F.lit(1)).groupBy(*keys))
        table.accumulate(deltas, keys, sum_measures, batch_id)

    process_available_batches(sack_lines, store, process_batch)
    return table.read()


def maintain_paperwork(
    shipment_stream: DataFrame,
    tables: Tables,
    period: Period,
    store: str,
    rules: DispatchRules = DispatchRules(),
) -> DataFrame:
    """Maintain page counts per manifest, fully recomputing any manifest with new shipments."""
    spark = shipment_stream.sparkSession
    manifest_id = F.col("manifest_id")
    stops = SummedTable(
        spark, f"{store}/stops", STOPS_SCHEMA, paperwork.STOP_KEYS, manifest_id
    )
    pages = UpsertTable(
        spark, f"{store}/pages", PAGES_SCHEMA, ["manifest_id"], manifest_id
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifests = prefilter_by_batch_keys(tables.manifests, batch_df, "manifest_id")
        routed = shipments.route_shipments(
            batch_df, tables.replacing(manifests=manifests), rules
        )
        stops.add(paperwork.count_shipments_per_stop(routed), batch_id)
        stop_deltas = stops.added_by(batch_id)
        stop_totals = (
            stop_deltas.union(stops.matching(stop_deltas.select(manifest_id), batch_id))
            .groupBy(*paperwork.STOP_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in ("shipments", "named_shipments"))
            )
        )
        pages.add(
            paperwork.compute_page_counts(stop_totals, manifests, rules.forms), batch_id
        )

    process_available_batches(
        shipments.filter_shipments_by_period(shipment_stream, period),
        store,
        process_batch,
        stops,
        pages,
    )
    return pages.read()


def get_class_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/classes", CLASSES_SCHEMA)


def maintain_classes(
    receipts: DataFrame,
    tables: Tables,
    period: Period,
    store: str,
    rules: DispatchRules = DispatchRules(),
) -> DataFrame:
    """Maintain issue classes, upserting or deleting each class as its totals change."""
    spark = receipts.sparkSession
    receipt_table = StoredTable(spark, f"{store}/received", RECEIVED_SCHEMA)
    class_table = get_class_table(spark, store)

    def reclassify(updates: DataFrame, batch_id: int) -> None:
        tagged_updates = updates.withColumn("batch", F.lit(batch_id).cast("long"))
        receipt_table.upsert(tagged_updates, classes.RECEIVED_ISSUE_KEYS)
        totals = classes.with_class_keys(receipt_table.read(), tables, rules)
        affected_keys = (
            totals.where(F.col("batch") == batch_id)
            .select(*classes.CLASS_KEYS)
            .distinct()
        )
        affected_totals = lookup(
            totals, affected_keys, classes.CLASS_KEYS, "semi", match_nulls=True
        )
        class_table.upsert(
            classes.classify_receipts(affected_totals, rules),
            classes.CLASS_KEYS,
            keep=F.col("qualifies"),
        )

    process_aggregate_updates(
        classes.aggregate_receipts(receipts, period, rules), store, reclassify
    )
    return class_table.read()


def match_checks(sack_lines: DataFrame, checks: DataFrame, store: str) -> DataFrame:
    """Join checked lines to packed lines on sack and issue, regardless of arrival order.

    Each matching pair is appended exactly once, by the batch in which its later row arrives.
    """
    spark = sack_lines.sparkSession
    sack_id = F.col("sack_id")
    line_history = Journal(
        spark, f"{store}/lines", LINES_SCHEMA, SACK_ITEM_KEYS, sack_id
    )
    matches = Journal(
        spark, f"{store}/matches", MATCHES_SCHEMA, ["check_line_id"], sack_id
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        line_history.add(batch_df, batch_id)
        new_lines = line_history.added_by(batch_id)
        old_lines = line_history.matching(new_lines, batch_id)
        matches.add(
            _find_new_matches(
                tabulate(old_lines) if batch_id else old_lines, new_lines
            ),
            batch_id,
        )

    lines = (
        checks.select(*SACK_ITEM_KEYS, "qty", "check_line_id", "checked_ts")
        .unionByName(
            sack_lines.select(*SACK_ITEM_KEYS, "qty"), allowMissingColumns=True
        )
        .where(all_not_null(*SACK_ITEM_KEYS))
    )
    process_available_batches(lines, store, append_matches, line_history, matches)
    return matches.read()


def _find_new_matches(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return pairs of matching packed and checked lines where at least one is in `new_lines`."""
    is_check = F.col("check_line_id").isNotNull()

    def join_packed_to_checked(lines: DataFrame, checks: DataFrame) -> DataFrame:
        packed = lines.where(~is_check).select(
            *SACK_ITEM_KEYS, F.col("qty").alias("packed_qty")
        )
        checked = checks.where(is_check).withColumnRenamed("qty", "checked_qty")
        return join_many_to_many(packed, checked, SACK_ITEM_KEYS, "inner", packed)

    return (
        join_packed_to_checked(new_lines, old_lines.union(new_lines))
        .unionByName(join_packed_to_checked(old_lines, new_lines))
        .withColumn(
            "difference", F.col("checked_qty").cast("long") - F.col("packed_qty")
        )
    )
