"""A published forecast that retains only the latest run, plus an SCD Type 2 order history.

A run has a row for every outlet and title, and most orders are unchanged from month to month, so
the history stores one row per validity interval. It is partitioned by the run that closed each
interval, so a run rewrites only the intervals that are still open.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.operators.retail.forecast import Forecast
from kioskflow.operators.retail.titles import get_highest_prices
from kioskflow.periods import history_window
from kioskflow.rules import ForecastRules
from kioskflow.sources import catalog
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import ScratchScope, freeing_shuffles, tabulate

STILL_OPEN = 0


class RetainedForecast:
    """The forecast published as `name` under `folder`, along with its order history table."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self._spark = spark
        self._name = name
        self._folder = folder
        self._history_path = f"{folder}/{name}_history"

    def publish(
        self, tables: Tables, run_date: date, rules: ForecastRules = ForecastRules()
    ) -> None:
        """Run and publish the forecast, unless this run or a later one is already published.

        The previous run is deleted once the new one is readable and both are in the history. A
        publish that was interrupted at any point is completed or cleaned up by the next call.
        """
        latest_date = self._settle()
        if latest_date is None or latest_date < run_date:
            with ScratchScope(), freeing_shuffles(self._spark):
                ranked = Forecast(tables, history_window(run_date), rules).ranked()
                catalog.publish(
                    ranked, self._name, self._folder, batch=run_date.toordinal()
                )
            self._settle()

    def publish_each(
        self,
        tables: Tables,
        run_dates: Iterable[date],
        rules: ForecastRules = ForecastRules(),
    ) -> None:
        """Publish the runs in date order. Prices are the same for all, so compute them once."""
        latest_date = self._settle()
        pending = sorted(
            run_date
            for run_date in run_dates
            if latest_date is None or latest_date < run_date
        )
        with ScratchScope():
            if len(pending) > 1 and tables.prices is None:
                tables = tables.replacing(
                    prices=tabulate(get_highest_prices(tables.retail_ledger))
                )
            for run_date in pending:
                self.publish(tables, run_date, rules)

    def history(self) -> DataFrame:
        """Return each order with its `valid_from` (inclusive) and `valid_to` (exclusive) dates."""
        intervals = StoredTable.open(self._spark, self._history_path).read()
        return intervals.select(*PAIR_KEYS, "valid_from", "valid_to", "order_qty")

    def orders_on(self, as_of: date) -> DataFrame:
        """Return the orders in effect on the given date."""
        is_active = (F.col("valid_from") <= as_of) & F.coalesce(
            F.col("valid_to") > as_of, F.lit(True)
        )
        return self.history().where(is_active).select(*PAIR_KEYS, "order_qty")

    def _settle(self) -> date | None:
        """Merge the published run into the history and delete superseded data.

        Return the published run's date, or None if nothing has been published.
        """
        try:
            published = catalog.open_published_table(
                self._spark, self._name, self._folder
            )
        except FileNotFoundError:
            return None
        snapshot = published.read()
        batch_id = published.last_batch()
        if batch_id is None:
            raise ValueError(
                f"{self._name} was published without a run date; choose another name"
            )
        schema = f"""{snapshot.select(*PAIR_KEYS, "order_qty").schema.toDDL()},
            valid_from date, valid_to date, ended_by int"""
        history = StoredTable(
            self._spark, self._history_path, schema, partition_by="ended_by"
        )
        intervals = _update_validity_intervals(
            history.read([STILL_OPEN]), snapshot, date.fromordinal(batch_id)
        )
        with freeing_shuffles(self._spark):
            history.replace(intervals, [STILL_OPEN, batch_id], batch_id)
        history.free_replaced()
        catalog.free_replaced(self._spark, self._name, self._folder)
        return date.fromordinal(batch_id)


def _update_validity_intervals(
    open_intervals: DataFrame, snapshot: DataFrame, run_date: date
) -> DataFrame:
    """Close the intervals that differ from `snapshot`, and open ones for new or changed orders."""
    old_qty = F.col("order_qty")
    new_qty = F.col("new_qty")
    orders = snapshot.where(old_qty != 0).select(*PAIR_KEYS, old_qty.alias("new_qty"))
    valid_from = (
        F.when(old_qty == new_qty, F.col("valid_from"))
        .otherwise(run_date)
        .alias("valid_from")
    )
    closed_row = F.struct(old_qty, "valid_from", F.lit(run_date).alias("valid_to"))
    current_row = F.struct(
        new_qty.alias("order_qty"), valid_from, F.lit(None).alias("valid_to")
    )
    return (
        open_intervals.join(orders, PAIR_KEYS, "full")
        .select(
            *PAIR_KEYS,
            F.inline(
                F.array(F.when(~old_qty.eqNullSafe(new_qty), closed_row), current_row)
            ),
        )
        .where(old_qty.isNotNull())
        .withColumn(
            "ended_by",
            F.nvl2("valid_to", F.lit(run_date.toordinal()), F.lit(STILL_OPEN)),
        )
    )
