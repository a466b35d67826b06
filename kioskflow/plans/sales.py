"""Sales analysis jobs over the full retail ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kioskflow.operators.retail import sell_through
from kioskflow.operators.retail.deliveries import get_complete_deliveries
from kioskflow.operators.retail.delivery_table import open_delivery_table, merge_ledger
from kioskflow.operators.retail.missed_issues import find_missed_issues
from kioskflow.operators.retail.outlet_classes import classify_outlets_by_revenue
from kioskflow.operators.retail.profitability import compute_title_profits
from kioskflow.periods import Period
from kioskflow.plans.defaults import BOOKING_CUTOFFS, PERIOD, RUN_DATE
from kioskflow.plans.inputs import open_tables
from kioskflow.rules import ForecastRules
from kioskflow.sources.workspace import new_scratch_path


def _load_retail_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).retail_ledger


def monthly_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each title's sell-through and sell-outs per region and month.

    One row per region, title and month of supply, over the full ledger.
    """
    return sell_through.compute_monthly_totals(
        get_complete_deliveries(_load_retail_ledger(spark, data_dir))
    )


def sellout_streaks(
    spark: SparkSession, data_dir: str, *, min_length: int = 3
) -> DataFrame:
    """Find outlets that repeatedly sell out of a title, a sign of under-ordering.

    One row per streak of at least `min_length` consecutive sold-out deliveries.
    """
    return sell_through.find_sellout_streaks(
        _load_retail_ledger(spark, data_dir), min_length
    )


def sell_through_quantiles(
    spark: SparkSession, data_dir: str, *, target: float = ForecastRules.sell_through
) -> DataFrame:
    """Summarise each title's distribution of sell-through per delivery relative to the target.

    One row per title. Counts are exact; quantiles have a rank error of at most 0.1%.
    """
    return sell_through.summarise_sell_through_distribution(
        get_complete_deliveries(_load_retail_ledger(spark, data_dir)), target
    )


def approx_family_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct outlet count for each title, per month and over the full ledger.

    One row per title and month, plus a total per title with a null month. The error is about 1%.
    """
    return sell_through.estimate_outlet_reach(_load_retail_ledger(spark, data_dir))


def outlet_revenue_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    a_pct: int = 80,
    b_pct: int = 95,
) -> DataFrame:
    """Assign ABC revenue classes to each region's outlets to prioritise order reviews.

    One row per region and outlet with revenue in the period.
    """
    return classify_outlets_by_revenue(
        _load_retail_ledger(spark, data_dir), period, a_pct, b_pct
    )


def title_profitability(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare each title's retail profit, net of purchases and returns, with its warehouse hours.

    One row per title that was supplied to outlets or dispatched for retail in the period.
    """
    return compute_title_profits(open_tables(spark, data_dir), period, run_date)


def missed_outlet_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues not delivered to an outlet that carries the title, which lower its next order.

    One row per region, outlet, title and main issue missed between two delivered issues.
    """
    tables = open_tables(spark, data_dir)
    return find_missed_issues(
        get_complete_deliveries(tables.retail_ledger), tables.issues
    )


def late_bookings_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = BOOKING_CUTOFFS,
    closed_only: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Incrementally update the delivery table so late-arriving bookings revise earlier sell-outs.

    One row per delivery. The ledger is merged in batches ending at the `cutoffs`, plus a final
    batch of all later bookings unless `closed_only` is set. A rerun on the same store reprocesses
    from the first batch whose bounds or bookings changed, so it always matches a full rebuild.
    """
    table = open_delivery_table(spark, store or new_scratch_path(spark, "deliveries"))
    merge_ledger(
        table, _load_retail_ledger(spark, data_dir), cutoffs, closed_only=closed_only
    )
    return table.read()
