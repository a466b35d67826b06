"""Replay history as if outlets had been supplied according to the forecast's own orders.

The forecast learns from sales, which are capped by supply, so a low order also lowers the next
one. A backtest on the actual ledger cannot show this feedback loop. Each run depends on earlier
runs only through the months in its window, so every month is written once and read by few runs.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_month
from kioskflow.functions.numbers import QUANTITY_TYPE, all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    DELIVERY_KEYS,
    PAIR_KEYS,
    get_complete_deliveries,
    with_demand,
)
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.forecast import Forecast
from kioskflow.operators.retail.titles import get_highest_prices
from kioskflow.periods import Period, add_months, history_window
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import ScratchScope, tabulate


def replay_orders(
    tables: Tables, first_run: date, runs: int, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Simulate monthly runs from `first_run` and return supply totals by run, region and title.

    A run applies to the deliveries in the month that follows it, if it has an order for them and
    their demand is known. Demand is rounded to whole copies, and unmet demand counts as `lost`.
    A delivery of zero copies counts as `unsupplied` and is excluded from later runs' history.
    """
    if runs < 1:
        raise ValueError("A replay needs at least one run")
    run_dates = [
        add_months(first_run, offset, day_of_month=first_run.day)
        for offset in range(runs)
    ]
    replay_period = Period.of_months(first_run, runs)
    history_start = history_window(first_run).begin
    with ScratchScope() as replay_scope:
        ledger = Period(history_start, replay_period.end).select(
            tables.retail_ledger, "supply_ts"
        )
        deliveries = get_complete_deliveries(ledger, rules).withColumn(
            "supply_month", truncate_to_month("supply_ts")
        )
        actuals = tabulate(deliveries.sortWithinPartitions("supply_month"))
        warmup_period = Period(history_start, replay_period.begin)
        deliveries_by_period = {
            warmup_period: warmup_period.select(actuals, "supply_ts").withColumn(
                "run_date", F.lit(None)
            )
        }
        for run_date in run_dates:
            month = Period.of_months(run_date)
            with ScratchScope() as run_scope:
                forecast = _build_forecast(
                    tables, deliveries_by_period, history_window(run_date), rules
                )
                simulated = _simulate_deliveries(
                    month.select(actuals, "supply_ts"), forecast, run_date
                )
                deliveries_by_period[month] = run_scope.keep(tabulate(simulated))
        _, *simulated_months = deliveries_by_period.values()
        return replay_scope.keep(
            tabulate(_totals(reduce(DataFrame.union, simulated_months)))
        )


def _build_forecast(
    tables: Tables,
    deliveries_by_period: dict[Period, DataFrame],
    window: Period,
    rules: ForecastRules,
) -> Forecast:
    is_booked = F.isnull("run_date") | (F.col("received") > 0)
    overlapping_dfs = (
        deliveries.where(is_booked).select(*DELIVERY_KEYS, "received", "sold")
        for period, deliveries in deliveries_by_period.items()
        if period.begin < window.end and window.begin < period.end
    )
    history = window.select(reduce(DataFrame.union, overlapping_dfs), "supply_ts")
    demand = Demand(with_demand(history, rules.sellout_uplift), tables.outlets)
    # Prices affect scores but not order quantities, so an empty price table is enough.
    empty_prices = get_highest_prices(tables.retail_ledger.limit(0))
    return Forecast(tables, window, rules, demand=demand, prices=empty_prices)


def _simulate_deliveries(
    deliveries: DataFrame, forecast: Forecast, run_date: date
) -> DataFrame:
    """Apply the forecast's orders to the deliveries, setting `run_date` on the simulated rows."""
    pairs = deliveries.select(PAIR_KEYS).distinct()
    grid_pairs = lookup(
        pairs, forecast.demand.open_outlets(), forecast.demand.outlet_keys, "semi"
    )
    orders = forecast.orders(grid_pairs).select(*PAIR_KEYS, "order_qty")
    is_simulated = all_not_null("order_qty", "demand")
    demand_qty = F.greatest(F.round("demand"), F.lit(0))
    supply_qty = F.greatest("order_qty", F.lit(0))
    simulated_columns = {
        "received": supply_qty,
        "sold": F.least(demand_qty, supply_qty),
    }
    return lookup(deliveries, orders, PAIR_KEYS).select(
        *DELIVERY_KEYS,
        F.when(is_simulated, run_date).alias("run_date"),
        demand_qty.alias("wanted"),
        *(
            F.when(is_simulated, value)
            .otherwise(F.col(name))
            .cast(QUANTITY_TYPE)
            .alias(name)
            for name, value in simulated_columns.items()
        ),
    )


def _totals(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where(all_not_null("run_date"))
        .groupBy("run_date", "region_id", "family_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("received") == 0).alias("unsupplied"),
            F.sum("received").cast("long").alias("received"),
            F.sum("sold").cast("long").alias("sold"),
            F.sum(F.col("wanted") - F.col("sold")).cast("long").alias("lost"),
        )
    )
