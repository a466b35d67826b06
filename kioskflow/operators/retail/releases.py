"""Dated forecast releases, and supply compliance with the release in effect."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.dates import timestamp_ntz_lit
from kioskflow.functions.numbers import QUANTITY_TYPE, all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    PAIR_KEYS,
    filter_confirmed,
    repartition_by_pair,
    aggregate_bookings_without_repartition,
    with_demand,
)
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.forecast import RANKED_SCHEMA, Forecast
from kioskflow.periods import PeriodSeries, history_window
from kioskflow.rules import ForecastRules
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables


class ReleaseStore:
    """Forecast releases partitioned by run date. Only the `store` path is needed to find them."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self._table = StoredTable(
            spark, store, f"run_date date, {RANKED_SCHEMA}", "run_date"
        )

    def run_dates(self) -> list[date]:
        """Return the run dates in ascending order, including those of empty releases."""
        return sorted(map(date.fromisoformat, self._table.partitions()))

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the release for `run_date`, defaulting to the latest at the time of the call."""
        if run_date is not None and run_date not in self.run_dates():
            raise LookupError(f"Nothing was released on {run_date}")
        return self._table.read(
            self.run_dates()[-1:] if run_date is None else [run_date]
        )

    def release(
        self,
        tables: Tables,
        run_dates: Sequence[date],
        rules: ForecastRules = ForecastRules(),
    ) -> None:
        """Run a point-in-time forecast for each date and overwrite only those releases.

        Each forecast uses only what was booked before its date. All dates share one pass over the
        inputs and are committed atomically.
        """
        windows = PeriodSeries(
            "run_date", {run_date: history_window(run_date) for run_date in run_dates}
        )
        ledger = tables.retail_ledger.where(all_not_null("region_id"))
        # Repartition before replicating bookings per run, so that each is shuffled only once.
        bookings = repartition_by_pair(
            windows.span.select(filter_confirmed(ledger), "supply_ts")
        )
        run_bookings = windows.select(bookings, "supply_ts").where(
            _is_booked_before(F.col("run_date"))
        )
        deliveries = with_demand(
            aggregate_bookings_without_repartition(run_bookings, runs=windows.keys),
            rules.sellout_uplift,
        )
        demand = Demand(deliveries, tables.outlets, windows.keys)
        prices = _get_prices_by_run(ledger, list(windows.periods))
        forecast = Forecast(tables, windows, rules, demand=demand, prices=prices)
        self._table.replace(forecast.ranked(), partitions=run_dates)

    def compliance(self, deliveries: DataFrame) -> DataFrame:
        """Compare supplied with ordered quantities per release, region and title.

        A supply is the total an outlet received of one issue while one release was in effect.
        """
        supply_ts = F.col("supply_ts")
        candidate_dates = (
            F.when(supply_ts >= timestamp_ntz_lit(run_date), run_date)
            for run_date in reversed(self.run_dates())
        )
        supplies = (
            deliveries.withColumn(
                "run_date", F.coalesce(*candidate_dates, F.lit(None).cast("date"))
            )
            .where(all_not_null("run_date") & (F.col("received") > 0))
            .groupBy("run_date", *PAIR_KEYS, "item_id")
            .agg(F.sum("received").alias("received"))
        )
        received = F.col("received")
        order_qty = F.col("order_qty")
        orders = (
            self._table.read()
            .where(order_qty > 0)
            .select("run_date", *PAIR_KEYS, order_qty)
        )
        return (
            lookup(supplies, orders, ["run_date", *PAIR_KEYS])
            .groupBy("run_date", "region_id", "family_id")
            .agg(
                F.count_if(order_qty.isNull()).alias("unordered"),
                F.count_if(received < order_qty).alias("below_order"),
                F.count_if(received == order_qty).alias("at_order"),
                F.count_if(received > order_qty).alias("above_order"),
                F.coalesce(F.sum(order_qty), F.lit(0)).alias("ordered"),
                F.sum(received).cast(QUANTITY_TYPE).alias("received"),
            )
        )


def _is_booked_before(run_date: Column) -> Column:
    return F.col("booked_ts").isNull() | (
        F.col("booked_ts") < run_date.cast("timestamp_ntz")
    )


def _get_prices_by_run(ledger: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    def price_as_of(run_date: Column) -> Column:
        price = F.max(F.when(_is_booked_before(run_date), F.col("retail_price")))
        return F.struct(run_date.alias("run_date"), price.alias("price"))

    prices = F.array(*(price_as_of(F.lit(run_date)) for run_date in run_dates)).alias(
        "prices"
    )
    title_prices = ledger.groupBy("region_id", "family_id").agg(prices)
    return title_prices.select("region_id", "family_id", F.inline("prices"))
