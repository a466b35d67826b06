"""Even allocation of manifests, shipments and sacks across their lines.

Every line counts towards a share, regardless of its item or quantity and even if a report later
filters it out. Shares are aggregated from line counts and joined back, because a window would have
to process the largest manifest in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.hot_keys import ROW_COUNT_COLUMN
from kioskflow.operators.joins import lookup
from kioskflow.periods import Period


def count_sack_lines(sack_lines: DataFrame) -> DataFrame:
    """Count `sack_lines` per shipment and sack, as `ROW_COUNT_COLUMN`."""
    return sack_lines.groupBy("shipment_id", "sack_id").agg(
        F.count("*").alias(ROW_COUNT_COLUMN)
    )


def _with_line_count(shipments: DataFrame, line_counts: DataFrame) -> DataFrame:
    shipment_totals = line_counts.groupBy("shipment_id").agg(
        F.sum(ROW_COUNT_COLUMN).alias("lines")
    )
    return shipments.join(shipment_totals, "shipment_id")


def compute_manifest_shares(
    shipments: DataFrame, line_counts: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each manifest's per-line `manifest_share`, counting only the given shipments."""
    return (
        _with_line_count(shipments, line_counts)
        .groupBy(*run_keys, "manifest_id")
        .agg((1 / F.sum("lines")).alias("manifest_share"))
    )


def with_shipment_share(shipments: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add the per-line `shipment_share`, dropping shipments that have no lines."""
    counted_shipments = _with_line_count(shipments, line_counts)
    return counted_shipments.withColumn("shipment_share", 1 / F.col("lines")).drop(
        "lines"
    )


def compute_sack_shares(line_counts: DataFrame, sack_lines: DataFrame) -> DataFrame:
    """Compute the per-line `sack_share` for each shipment and sack in `line_counts`.

    The denominator is the sack's total number of rows in `sack_lines`.
    """
    sack_shares = sack_lines.groupBy("sack_id").agg(
        (1 / F.count("*")).alias("sack_share")
    )
    return lookup(
        line_counts.drop(ROW_COUNT_COLUMN), sack_shares, "sack_id", hot_in=line_counts
    )


def compute_lifetime_manifest_shares(
    shipments: DataFrame, sack_lines: DataFrame, period: Period
) -> DataFrame:
    """Compute each manifest's per-line share over its full history, and its portion in `period`."""
    in_period = period.holds("sent_ts", include_end=True)
    all_lines = F.sum("lines")
    period_lines = coalesce_zero(F.sum(F.when(in_period, F.col("lines"))))
    line_counts = sack_lines.withColumn(ROW_COUNT_COLUMN, F.lit(1))
    return (
        _with_line_count(shipments.where(all_not_null("manifest_id")), line_counts)
        .groupBy("manifest_id")
        .agg(
            all_lines.alias("all_lines"),
            (1 / all_lines).alias("manifest_share"),
            period_lines.alias("period_lines"),
            (period_lines / all_lines).alias("period_portion"),
        )
    )
