"""Structured Streaming jobs that read input tables as file streams.

Each job processes the files not yet ingested into its `store`, either `files_per_batch` at a time
or all at once, and returns the table it maintains there.
"""

from pyspark.sql import DataFrame, SparkSession

from kioskflow.periods import Period
from kioskflow.plans.defaults import PERIOD
from kioskflow.sources.tables import Tables, read_stream
from kioskflow.sources.workspace import new_scratch_path
from kioskflow.streaming import dispatch, retail
from kioskflow.streaming.batches import STATE_PARTITIONS, create_small_state_session


def stream_outlet_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each outlet's corrected demand per title and cycle as bookings arrive.

    One row per region, outlet, title and monthly cycle starting on the 15th.
    """
    bookings_df = read_stream(spark, data_dir, "retail_ledger", files_per_batch)
    return retail.maintain_demand(
        bookings_df, store or new_scratch_path(spark, "outlet-demand")
    )


def stream_family_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update each title's price per region to avoid rescanning the ledger.

    One row per region and title, with the time at which its price was first booked.
    """
    store = store or new_scratch_path(spark, "family-prices")
    session = create_small_state_session(spark, state_partitions)
    retail.maintain_prices(
        read_stream(session, data_dir, "retail_ledger", files_per_batch), store
    )
    return retail.get_price_table(spark, store).read()


def stream_daily_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily picks and weight per sort mode as sack lines arrive.

    One row per day, retail flag and sort mode. Shipments must exist before their lines arrive.
    """
    return dispatch.maintain_daily_picks(
        read_stream(spark, data_dir, "sack_lines", files_per_batch),
        Tables.from_parquet(spark, data_dir),
        store or new_scratch_path(spark, "daily-picks"),
    )


def stream_manifest_paperwork(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each manifest's page counts as its shipments arrive.

    One row per manifest, matching `manifest_paperwork` for the shipments processed so far.
    """
    return dispatch.maintain_paperwork(
        read_stream(spark, data_dir, "shipments", files_per_batch),
        Tables.from_parquet(spark, data_dir),
        period,
        store or new_scratch_path(spark, "manifest-paperwork"),
    )


def stream_issue_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    store: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Update the large-run and leaflet classification of issues as receipts arrive.

    The result matches `issue_classes` for the receipts processed so far.
    """
    store = store or new_scratch_path(spark, "issue-classes")
    session = create_small_state_session(spark, state_partitions)
    receipts_df = read_stream(session, data_dir, "receipt_lines", files_per_batch)
    dispatch.maintain_classes(
        receipts_df, Tables.from_parquet(session, data_dir), period, store
    )
    return dispatch.get_class_table(spark, store).read()


def stream_check_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the weight check and sack line streams and compute the quantity difference per match.

    One row per checked and packed line pair with the same sack and issue, in any arrival order.
    """
    return dispatch.match_checks(
        read_stream(spark, data_dir, "sack_lines", files_per_batch),
        read_stream(spark, data_dir, "weight_checks", files_per_batch),
        store or new_scratch_path(spark, "check-matching"),
    )
