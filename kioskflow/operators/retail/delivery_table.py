"""A persisted deliveries table, loaded incrementally from batches of bookings.

Sales and corrections can be booked months after the supply. Each batch upserts only the deliveries
that it has bookings for, updating their totals and recomputing their sell-out status.

Each batch's metadata records its booking time range and a checksum of its bookings. A later run
resumes from the first batch where either differs, and rewrites that batch and all subsequent ones.
This ensures no booking is lost or double-counted, even if the ledger or cutoffs change between runs.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kioskflow.functions.dates import timestamp_ntz_lit
from kioskflow.functions.numbers import DEMAND_TYPE, QUANTITY_TYPE
from kioskflow.operators.retail.deliveries import (
    DELIVERY_KEYS,
    filter_complete_bookings,
    aggregate_bookings_without_repartition,
    supply_clustering_key,
    with_demand,
)
from kioskflow.rules import ForecastRules
from kioskflow.sources.layers import UpsertTable
from kioskflow.sources.workspace import tabulate

SCHEMA = f"""
    region_id bigint, outlet_id bigint, family_id bigint, item_id bigint, supply_ts timestamp_ntz,
    received {QUANTITY_TYPE}, sold {QUANTITY_TYPE}, sold_out boolean, demand {DEMAND_TYPE}, bookings bigint,
    first_batch int, last_batch int
"""


def open_delivery_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, SCHEMA, DELIVERY_KEYS, supply_clustering_key())


def merge_ledger(
    table: UpsertTable,
    ledger: DataFrame,
    cutoffs: Sequence[date],
    *,
    closed_only: bool = False,
    rules: ForecastRules = ForecastRules(),
) -> list[int]:
    """Merge the ledger into the table and return the indexes of the batches written.

    Batches end at the `cutoffs`, and bookings with a null `booked_ts` go into the first. A final
    open-ended batch holds all later bookings, unless `closed_only` is set. The ledger is scanned
    once, and a second time only if a previously closed batch has changed.
    """
    cutoffs = sorted(cutoffs)
    batch_ranges = [f"{start}/{end}" for start, end in pairwise(["", *cutoffs, ""])]
    batch_ranges = batch_ranges[:-1] if closed_only else batch_ranges
    stored_metadata = [layer.note for layer in table.layers()]
    bookings = filter_complete_bookings(ledger).withColumn(
        "batch", _batch_index(cutoffs)
    )
    bookings = bookings.where(F.col("batch") < len(batch_ranges))

    num_matching_ranges = _common_prefix_length(
        [entry["span"] for entry in stored_metadata], batch_ranges[: len(cutoffs)]
    )
    batch_totals = _aggregate_batches_from(bookings, num_matching_ranges)
    metadata = [
        {"span": span, "content": fingerprint}
        for span, fingerprint in zip(
            batch_ranges, _compute_batch_fingerprints(batch_totals, batch_ranges)
        )
    ]
    num_unchanged = _common_prefix_length(stored_metadata, metadata)
    if num_unchanged < num_matching_ranges:
        batch_totals = _aggregate_batches_from(bookings, num_unchanged)

    pending_batches = list(range(num_unchanged, len(batch_ranges)))
    if pending_batches:
        changes = batch_totals.where(F.col("batch") >= num_unchanged)
        states = tabulate(
            _compute_states_per_batch(
                table.matching(changes, num_unchanged), changes, rules
            )
        )
        for batch in pending_batches:
            table.restate(
                states.where(F.col("last_batch") == batch), batch, metadata[batch]
            )
    table.rewind(len(batch_ranges))
    return pending_batches


def _batch_index(cutoffs: Sequence[date]) -> Column:
    cutoff_flags = (
        F.when(F.col("booked_ts") >= timestamp_ntz_lit(cutoff), 1).otherwise(0)
        for cutoff in cutoffs
    )
    return F.size(F.array_remove(F.array(F.lit(0), *cutoff_flags), 0))


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    """Return the number of leading elements that are equal in both sequences."""
    matches = [a == b for a, b in zip(left, right)]
    return [*matches, False].index(False)


def _aggregate_batches_from(bookings: DataFrame, start_batch: int) -> DataFrame:
    """Aggregate bookings per batch and delivery.

    Batches before `start_batch` are only needed for change detection, so each collapses to one row.
    """
    row_hash = F.xxhash64(*DELIVERY_KEYS, "received", F.lit(0), "sold_signed")
    needs_detail = F.col("batch") >= start_batch
    hashed = bookings.withColumn("checksum", F.shiftright(row_hash, 32))
    masked = hashed.withColumns(
        {key: F.when(needs_detail, F.col(key)) for key in DELIVERY_KEYS}
    )
    fingerprint_aggs = F.count("*").alias("bookings"), F.sum("checksum").alias(
        "checksum"
    )
    return tabulate(
        aggregate_bookings_without_repartition(
            masked, *fingerprint_aggs, runs=["batch"]
        )
    )


def _compute_batch_fingerprints(
    batch_totals: DataFrame, batch_ranges: Sequence[str]
) -> list[str | None]:
    """Return a "count:checksum" fingerprint of each batch's bookings, or None for an empty batch."""
    fingerprint_aggs = F.sum("bookings"), F.sum(F.col("checksum").cast("decimal(28,0)"))
    fingerprints = dict(
        batch_totals.groupBy("batch").agg(F.concat_ws(":", *fingerprint_aggs)).collect()
    )
    return [fingerprints.get(batch) for batch in range(len(batch_ranges))]


def _compute_states_per_batch(
    previous_states: DataFrame, changes: DataFrame, rules: ForecastRules
) -> DataFrame:
    """Compute running totals for the changed deliveries, with at most one row per delivery and batch."""
    changes = changes.withColumns(
        {"first_batch": F.col("batch"), "last_batch": F.col("batch")}
    )
    running_window = Window.partitionBy(*DELIVERY_KEYS).orderBy("last_batch")
    running_totals = previous_states.unionByName(
        changes, allowMissingColumns=True
    ).select(
        *DELIVERY_KEYS,
        *(
            F.sum(name).over(running_window).cast(QUANTITY_TYPE).alias(name)
            for name in ("received", "sold")
        ),
        F.sum("bookings").over(running_window).alias("bookings"),
        F.min("first_batch").over(running_window).alias("first_batch"),
        "last_batch",
    )
    return with_demand(running_totals, rules.sellout_uplift)
