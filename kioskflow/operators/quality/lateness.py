"""Metrics for late-arriving ledger bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import QUANTITY_TYPE, all_not_null, coalesce_zero
from kioskflow.operators.retail.deliveries import filter_confirmed

DAYS_PER_WEEK = 7


def compute_booking_delays(ledger: DataFrame) -> DataFrame:
    """Count bookings per region and whole weeks of delay after supply, with their cumulative share.

    Bookings entered before their supply date count as week 0. The window functions run on the
    aggregated data, so each window partition has only one row per week.
    """
    delay_days = F.greatest(
        F.date_diff(truncate_to_day("booked_ts"), truncate_to_day("supply_ts")),
        F.lit(0),
    )
    weekly_totals = (
        filter_confirmed(ledger)
        .where(all_not_null("region_id", "supply_ts", "booked_ts"))
        .groupBy("region_id", F.floor(delay_days / DAYS_PER_WEEK).alias("weeks_late"))
        .agg(
            F.count("*").alias("bookings"),
            coalesce_zero(-F.sum("sold_signed")).cast(QUANTITY_TYPE).alias("sold"),
        )
    )
    region_window = Window.partitionBy("region_id")
    booking_count = F.sum("bookings")
    cumulative_share = booking_count.over(
        region_window.orderBy("weeks_late")
    ) / booking_count.over(region_window)
    return weekly_totals.withColumn("share_entered", cumulative_share)
