"""Forecast stability and accuracy metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import forecast_cycle_start
from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.hot_keys import repartition_bounded
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    PAIR_KEYS,
    get_window_deliveries,
    with_demand,
)
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.forecast import Forecast, with_orders
from kioskflow.periods import HISTORY_MONTHS, Period, history_window, shifted_windows
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables


def measure_order_stability(
    tables: Tables,
    run_date: date,
    shifts: Sequence[int],
    rules: ForecastRules = ForecastRules(),
) -> DataFrame:
    """Compute the range of each pair's order quantity across shifted history windows in one pass.

    Each window produces a full grid of orders, so the aggregation's partition count is based on
    the number of order rows.
    """
    windows = shifted_windows(run_date, shifts)
    orders = repartition_bounded(
        Forecast(tables, windows, rules).listed_orders(), PAIR_KEYS, windows.keys
    )
    return orders.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("runs"),
        F.count_if("cold_start").alias("cold_start_runs"),
        F.min("order_qty").alias("min_order"),
        F.max("order_qty").alias("max_order"),
        F.avg("order_qty").alias("mean_order"),
        F.max(F.when(F.col("shift") == 0, F.col("order_qty"))).alias("current_order"),
    )


def _get_evaluation_pairs(forecast: Forecast, actual_demand: Demand) -> DataFrame:
    """Return the forecast's listed pairs that have an actual rate (`later_rate`), without building the grid."""
    demand = forecast.demand
    actual_rates = (
        actual_demand.history()
        .where(all_not_null("outlet_rate"))
        .select(*PAIR_KEYS, F.col("outlet_rate").alias("later_rate"))
    )
    outlets = forecast.listed_outlets().select(*demand.outlet_keys)
    pairs = lookup(actual_rates, outlets, ["region_id", "outlet_id"], "inner")
    return forecast.rated(
        lookup(pairs, forecast.listed_titles(), demand.title_keys, "semi")
    )


def _errors(orders: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    forecast_error = F.col("order_qty") - F.col("later_rate")
    return (
        orders.where(all_not_null("order_qty"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("pairs"),
            F.sum("order_qty").alias("ordered"),
            F.sum("later_rate").alias("realised"),
            F.sum(F.greatest(forecast_error, F.lit(0.0))).alias("surplus"),
            F.sum(F.greatest(-forecast_error, F.lit(0.0))).alias("shortage"),
            F.avg(F.abs(forecast_error)).alias("mean_abs_error"),
        )
    )


def run_backtest(
    tables: Tables,
    window: Period,
    holdout_period: Period,
    rules: ForecastRules = ForecastRules(),
) -> DataFrame:
    """Compare orders forecast from `window` with actual demand in `holdout_period`, per region and zone."""
    pairs = _get_evaluation_pairs(
        Forecast(tables, window, rules), Demand.of(tables, holdout_period, rules)
    )
    return _errors(with_orders(pairs, rules), ["region_id", "zone"])


def _explode_distinct_values(values: Sequence[int]) -> Column:
    return F.explode(F.lit(sorted(set(values))))


def backtest_parameter_grid(
    tables: Tables,
    window: Period,
    holdout_period: Period,
    uplift_pcts: Sequence[int],
    sell_through_pcts: Sequence[int],
    rules: ForecastRules = ForecastRules(),
) -> DataFrame:
    """Backtest every combination of uplift and sell-through in one pass.

    Holdout demand always uses the uplift in `rules`, so all combinations are scored against the
    same actuals.
    """
    deliveries = get_window_deliveries(tables.retail_ledger, window)
    deliveries = with_demand(
        deliveries.withColumn("uplift_pct", _explode_distinct_values(uplift_pcts)),
        (F.col("uplift_pct") / 100).cast("decimal(5,2)"),
    )
    demand = Demand(deliveries, tables.outlets, runs=["uplift_pct"])
    forecast = Forecast(tables, window, rules, demand=demand)
    pairs = _get_evaluation_pairs(forecast, Demand.of(tables, holdout_period, rules))
    orders = with_orders(
        pairs.withColumn(
            "sell_through_pct", _explode_distinct_values(sell_through_pcts)
        ),
        rules,
        sell_through=F.col("sell_through_pct") / 100,
    )
    return _errors(orders, ["uplift_pct", "sell_through_pct"]).drop("realised")


def audit_history_windows(
    ledger: DataFrame, run_dates: Sequence[date], shifts: Sequence[int]
) -> DataFrame:
    """Count the bookings per region that each run would select with and without the legacy year rule.

    Windows consist of whole cycles, so bookings are pre-aggregated by cycle before exploding by run.
    """

    def build_run_struct(run_date: date, shift: int) -> Column:
        window = history_window(run_date, shift)
        legacy_window = history_window(run_date, shift, legacy_year=True)
        return F.struct(
            F.lit(run_date).alias("run_date"),
            F.lit(shift).alias("shift"),
            F.lit(window.begin.date()).alias("window_start"),
            F.lit(legacy_window.begin.date()).alias("legacy_start"),
        )

    def count_window_bookings(start_col: str) -> Column:
        cycle = F.col("cycle")
        is_in_window = (cycle >= F.col(start_col)) & (
            cycle < F.add_months(start_col, HISTORY_MONTHS)
        )
        return coalesce_zero(F.sum(F.when(is_in_window, F.col("count"))))

    runs = F.array(
        *(
            build_run_struct(run_date, shift)
            for run_date in run_dates
            for shift in shifts
        )
    )
    confirmed_cycle = F.when(F.col("ready") == 1, forecast_cycle_start("supply_ts"))
    return (
        ledger.where(all_not_null("region_id"))
        .groupBy("region_id", confirmed_cycle.alias("cycle"))
        .count()
        .select("*", F.inline(F.array_distinct(runs)))
        .groupBy("region_id", "run_date", "shift", "window_start", "legacy_start")
        .agg(
            count_window_bookings("window_start").alias("window_rows"),
            count_window_bookings("legacy_start").alias("legacy_rows"),
        )
    )
