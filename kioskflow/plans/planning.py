"""Order planning and forecast evaluation jobs."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from kioskflow.operators.retail import diagnostics, evaluation, order_book, purchasing
from kioskflow.operators.retail.deliveries import get_complete_deliveries
from kioskflow.operators.retail.forecast import Forecast
from kioskflow.operators.retail.releases import ReleaseStore
from kioskflow.operators.retail.replay import replay_orders
from kioskflow.periods import add_months, history_window
from kioskflow.plans.defaults import (
    FIRST_RUN_DATE,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
    BACKTEST_RUN_DATE,
)
from kioskflow.plans.inputs import open_tables
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import new_scratch_path

TRAILING_YEAR_RUN_DATES = tuple(
    add_months(RUN_DATE, -months_ago, day_of_month=RUN_DATE.day)
    for months_ago in range(12)
)


def _orders(tables: Tables, run_date: date) -> DataFrame:
    return Forecast(tables, history_window(run_date)).listed_orders()


def family_purchase_totals(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate outlet orders into regional and national purchase totals per title.

    One row per title and region, plus a national total per title with a null region.
    """
    return purchasing.compute_purchase_totals(
        _orders(open_tables(spark, data_dir), run_date)
    )


def order_packing_plan(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the picks, weight and packaging for each outlet's orders.

    One row per region and outlet with orders, summed over all planned issues.
    """
    tables = open_tables(spark, data_dir)
    return purchasing.build_packing_plan(_orders(tables, run_date), tables.issues)


def short_supply_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    coverage: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Allocate whole copies proportionally when print runs cover only part of the orders.

    One row per order. For each title, `allocated` sums exactly to `family_supply`.
    """
    orders_df = _orders(open_tables(spark, data_dir), run_date)
    return purchasing.allocate_short_supply(orders_df, coverage)


def order_book_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = (PREVIOUS_RUN_DATE, RUN_DATE),
    store: str | None = None,
) -> DataFrame:
    """Merge forecast runs into the standing order table, skipping runs already merged.

    One row per order ever placed, marked as opened, changed, kept or closed by the latest run.
    """
    tables = open_tables(spark, data_dir)
    order_table = order_book.open_order_book_table(
        spark, store or new_scratch_path(spark, "order-book")
    )
    for run_date in sorted(run_dates):
        order_book.merge_forecast_run(order_table, tables, run_date)
    return order_table.read()


def released_order_compliance(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = TRAILING_YEAR_RUN_DATES[:6],
    store: str | None = None,
) -> DataFrame:
    """Store forecasts as dated releases and compare each delivery with the release then in effect.

    One row per stored release, region and title with deliveries. Releases for `run_dates` are
    rebuilt from the bookings entered before each date; other stored releases are unchanged.
    """
    tables = open_tables(spark, data_dir)
    release_store = ReleaseStore(spark, store or new_scratch_path(spark, "releases"))
    if run_dates:
        release_store.release(tables, run_dates)
    return release_store.compliance(get_complete_deliveries(tables.retail_ledger))


def forecast_shift_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    shifts: Sequence[int] = (0, 1, 2, 3, 4, 5),
) -> DataFrame:
    """Measure how much each order varies when the history window is shifted back.

    One row per region, outlet and title present in at least one run.
    """
    return evaluation.measure_order_stability(
        open_tables(spark, data_dir), run_date, shifts
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    tested_run_date: date = BACKTEST_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare an earlier run's orders with the demand in the history window of `run_date`.

    One row per region and zone, with the surplus and shortage in copies per issue.
    """
    tables = open_tables(spark, data_dir)
    return evaluation.run_backtest(
        tables, history_window(tested_run_date), history_window(run_date)
    )


def forecast_feedback_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date = FIRST_RUN_DATE,
    runs: int = 9,
) -> DataFrame:
    """Simulate months of forecast-driven supply to find feedback loops that cause undersupply.

    One row per run, region and title. Each run uses sales capped by the orders of earlier runs.
    """
    return replay_orders(open_tables(spark, data_dir), first_run, runs)


def forecast_constant_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tested_run_date: date = BACKTEST_RUN_DATE,
    run_date: date = RUN_DATE,
    uplift_pcts: Sequence[int] = (100, 120, 140),
    sell_through_pcts: Sequence[int] = (60, 70, 80),
) -> DataFrame:
    """Backtest a grid of uplifts and sell-through targets to compare surplus and shortage.

    One row per parameter combination, aggregated over all regions.
    """
    return evaluation.backtest_parameter_grid(
        open_tables(spark, data_dir),
        history_window(tested_run_date),
        history_window(run_date),
        uplift_pcts,
        sell_through_pcts,
    )


def forecast_window_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = TRAILING_YEAR_RUN_DATES,
    shifts: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Identify runs for which the legacy year rule selects the wrong history window.

    One row per region, run date and shift, with booking counts under the current and legacy rules.
    """
    ledger_df = open_tables(spark, data_dir).retail_ledger
    return evaluation.audit_history_windows(ledger_df, run_dates, shifts)


def forecast_demand_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down all demand in the history window by forecast coverage and exclusion reason.

    One row per region and `fate`: locked or unknown outlet, unknown or unplanned title, or
    included in the forecast.
    """
    tables = open_tables(spark, data_dir)
    return diagnostics.compute_demand_coverage(tables, history_window(run_date))


def locked_outlet_effect(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how much cold-start orders would grow if regional rates excluded locked outlets.

    One row per region and title that was supplied to a locked outlet.
    """
    tables = open_tables(spark, data_dir)
    return diagnostics.measure_locked_outlet_impact(tables, history_window(run_date))


def price_overstatement(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each title's all-time maximum price, used for scoring, with the average price paid.

    One row per region and title with sales in the history window.
    """
    ledger_df = open_tables(spark, data_dir).retail_ledger
    return diagnostics.compute_price_gaps(ledger_df, history_window(run_date))
