"""Daily HyperLogLog sketches for approximate distinct counts over any date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.estimates import hll_sketch, estimate_distinct_count
from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.dispatch.shipments import join_shipment_lines
from kioskflow.operators.key_filters import prefilter_by_batch_keys
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables

SCHEMA = "retail int, day date, lines bigint, items binary, manifests binary"


def open_sketch_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, SCHEMA)


def build_daily_summaries(sack_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the line count and HLL sketches of issues and manifests per retail flag and day."""
    return (
        join_shipment_lines(shipments.where(all_not_null("sent_ts")), sack_lines)
        .groupBy("retail", truncate_to_day("sent_ts").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            hll_sketch("item_id").alias("items"),
            hll_sketch("manifest_id").alias("manifests"),
        )
    )


def recompute_days(
    summaries: StoredTable, tables: Tables, days: Sequence[date]
) -> None:
    """Recompute the summaries for `days`, prefiltering sack lines by those days' shipment IDs."""
    shipments = tables.shipments.where(truncate_to_day("sent_ts").isin(*days))
    recomputed = build_daily_summaries(
        prefilter_by_batch_keys(tables.sack_lines, shipments, "shipment_id"), shipments
    )
    summaries.replace(
        summaries.read().where(~F.col("day").isin(*days)).unionByName(recomputed)
    )


def estimate_rolling_distinct_counts(
    summaries: DataFrame, window_days: int
) -> DataFrame:
    """Count lines and estimate distinct issues and manifests over the trailing window of each summary."""
    if window_days < 1:
        raise ValueError(f"A period has at least one day, not {window_days}")
    window_end_dates = F.sequence("day", F.date_add("day", window_days - 1))
    return (
        summaries.withColumn("sent_date", F.explode(window_end_dates))
        .groupBy("retail", "sent_date")
        .agg(
            F.sum("lines").alias("lines"),
            estimate_distinct_count("items").alias("items"),
            estimate_distinct_count("manifests").alias("manifests"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("last_day") == F.col("sent_date"))
        .drop("last_day")
    )
