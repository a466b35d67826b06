"""ABC classification of outlets by cumulative share of regional revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.ordering import with_running_totals
from kioskflow.operators.retail.deliveries import filter_confirmed
from kioskflow.periods import Period
from kioskflow.sources.workspace import tabulate

MONEY_TYPE = "decimal(28,2)"


def classify_outlets_by_revenue(
    ledger: DataFrame, period: Period, a_pct: int, b_pct: int
) -> DataFrame:
    """Classify outlets with positive revenue in `period`, ranked by descending revenue per region.

    An outlet is in class A if those ranked above it make up less than `a_pct` percent of the
    region's revenue, in B if less than `b_pct`, and otherwise in C. The lowest id breaks ties.
    Revenue is summed as exact decimals, so the classes do not depend on summation order.
    """
    booking_revenue = (
        -F.col("sold_signed") * F.col("retail_price").cast("decimal(18,2)")
    ).cast(MONEY_TYPE)
    outlets = tabulate(
        period.select(filter_confirmed(ledger), "supply_ts")
        .where(all_not_null("region_id", "outlet_id"))
        .groupBy("region_id", "outlet_id")
        .agg(F.sum(booking_revenue).cast(MONEY_TYPE).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    region_totals = outlets.groupBy("region_id").agg(F.sum("revenue").alias("total"))
    sort_keys = ["region_id", F.desc("revenue"), "outlet_id"]
    ranked = with_running_totals(
        outlets, sort_keys, F.col("revenue"), {"so_far": ["region_id"]}
    )

    preceding_sum = F.col("so_far") - F.col("revenue")
    total = F.col("total")
    revenue_class = F.when(100 * preceding_sum < a_pct * total, "A").when(
        100 * preceding_sum < b_pct * total, "B"
    )
    return lookup(ranked, region_totals, "region_id").select(
        *outlets.columns,
        (F.col("so_far").cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        revenue_class.otherwise("C").alias("revenue_class"),
    )
