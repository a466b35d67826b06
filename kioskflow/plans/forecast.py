"""Jobs for the retail forecast and each of its stages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail import order_book
from kioskflow.operators.retail.deliveries import (
    PAIR_KEYS,
    get_window_deliveries,
    with_demand,
)
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.forecast import (
    Forecast,
    find_busiest_region,
    limit_to_outlet_capacity,
)
from kioskflow.operators.retail.retention import RetainedForecast
from kioskflow.operators.retail.titles import get_highest_prices, planned_issues
from kioskflow.periods import history_window
from kioskflow.plans.defaults import PREVIOUS_RUN_DATE, RECENT_RUN_DATES, RUN_DATE
from kioskflow.plans.inputs import open_tables
from kioskflow.sources.catalog import publish
from kioskflow.sources.workspace import ScratchScope, new_scratch_path


def _build_demand(
    spark: SparkSession, data_dir: str, run_date: date, shift: int
) -> Demand:
    return Demand.of(open_tables(spark, data_dir), history_window(run_date, shift))


def _build_forecast(
    spark: SparkSession, data_dir: str, run_date: date, shift: int
) -> Forecast:
    return Forecast(open_tables(spark, data_dir), history_window(run_date, shift))


def _publish_forecast(forecast: Forecast, table: str, store: str | None) -> DataFrame:
    with ScratchScope():
        return publish(forecast.ranked(), table, store)


def retail_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    shift: int = 0,
    region_id: int | None = None,
    legacy_year: bool = False,
    table: str = "retail_forecast",
    store: str | None = None,
) -> DataFrame:
    """Publish each outlet's recommended order quantity per issue, with its titles ranked.

    One row per region, open outlet and title, limited to outlets and titles in the dimension
    tables. The run covers one region or all regions, and overwrites `table`. `shift` moves the
    history window back by whole months; see `history_window` for `legacy_year`.
    """
    window = history_window(run_date, shift, legacy_year=legacy_year)
    forecast = Forecast(open_tables(spark, data_dir), window, region_id=region_id)
    return _publish_forecast(forecast, table, store)


def retail_forecast_one_region(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    shift: int = 1,
    region_id: int | None = None,
    table: str = "regional_forecast",
    store: str | None = None,
) -> DataFrame:
    """Publish a planner's forecast for one region, by default the one with the most bookings.

    One row per open outlet and title in the dimension tables. The output matches that region's
    rows in a national run.
    """
    tables = open_tables(spark, data_dir)
    if region_id is None:
        region_id = find_busiest_region(tables.retail_ledger)
    forecast = Forecast(tables, history_window(run_date, shift), region_id=region_id)
    return _publish_forecast(forecast, table, store)


def forecast_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = (PREVIOUS_RUN_DATE, RUN_DATE),
    table: str = "current_forecast",
    store: str | None = None,
) -> DataFrame:
    """Publish successive runs to the same table and return its final contents.

    Each run fully overwrites the previous one, so only the last run's rows remain.
    """
    tables = open_tables(spark, data_dir)
    for run_date in run_dates:
        _publish_forecast(Forecast(tables, history_window(run_date)), table, store)
    return spark.table(table)


def forecast_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = RECENT_RUN_DATES,
    table: str = "retained_forecast",
    store: str | None = None,
) -> DataFrame:
    """Publish successive runs, clean up superseded ones, and keep an SCD Type 2 order history.

    One row per region, outlet, title and range of consecutive runs with the same nonzero order.
    `valid_to` is the date of the run that closed the row, or null if the row is current. Runs that
    are already stored are skipped.
    """
    tables = open_tables(spark, data_dir)
    retained_forecast = RetainedForecast(
        spark, table, store or new_scratch_path(spark, "retained-forecast")
    )
    retained_forecast.publish_each(tables, run_dates)
    return retained_forecast.history()


def forecast_region_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    shift: int = 1,
    region_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Recompute one region of the stored national forecast and overwrite only its partition.

    Returns the full stored forecast, with the `shift` of the run that wrote each row. An empty
    store is first initialised with the unshifted national run. The region defaults to the one with
    the most bookings.
    """
    tables = open_tables(spark, data_dir)
    forecast_table = order_book.open_forecast_table(
        spark, store or new_scratch_path(spark, "national-forecast")
    )
    if not forecast_table.partitions():
        order_book.store_forecast(forecast_table, tables, run_date)
    if region_id is None:
        region_id = find_busiest_region(tables.retail_ledger)
    if region_id is not None:
        order_book.store_forecast(forecast_table, tables, run_date, shift, region_id)
    return forecast_table.read()


def delivery_demand(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Aggregate the window's bookings into net deliveries and apply the sell-out demand uplift.

    One row per region, outlet, title, issue and supply timestamp.
    """
    ledger = open_tables(spark, data_dir).retail_ledger
    return with_demand(get_window_deliveries(ledger, history_window(run_date, shift)))


def assortment_grid(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Build the numbered grid of all combinations of open outlet and title within each region.

    One row per region, outlet and title, whether or not the outlet ever stocked the title.
    """
    return _build_demand(spark, data_dir, run_date, shift).numbered_grid()


def family_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price ever booked for each title in each region.

    One row per region and title. Includes unconfirmed bookings and applies no date filter.
    """
    return get_highest_prices(open_tables(spark, data_dir).retail_ledger)


def planned_issue_counts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Count each title's planned supplies under retail contracts within the history window.

    One row per title with at least one supply. Supplies with the same timestamp count once.
    """
    tables = open_tables(spark, data_dir)
    return planned_issues(
        tables.planned_supplies, tables.issues, history_window(run_date, shift)
    )


def outlet_family_demand(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Compute each outlet's demand and rate for every title in its region, flagging cold starts.

    One row per region, open outlet and title.
    """
    return _build_demand(spark, data_dir, run_date, shift).filled_grid()


def region_family_demand(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Compute each title's regional totals, outlet counts and rate, the fallback for cold starts.

    One row per region and title. Locked outlets contribute to the totals but have no rate.
    """
    demand = _build_demand(spark, data_dir, run_date, shift)
    titles = demand.titles().where(all_not_null("family_id"))
    return lookup(titles, demand.regions(), demand.region_keys).select(
        *demand.title_keys,
        "region_received",
        "region_sold",
        "family_outlets",
        "region_outlets",
        "avg_issues",
        "region_rate",
    )


def assortment_scores(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Score each title at each outlet by its share of potential units and revenue.

    One row per region, open outlet and title. Cold starts fall back to the regional score.
    """
    scores = _build_forecast(spark, data_dir, run_date, shift).scores()
    return scores.select(
        *PAIR_KEYS,
        "cold_start",
        "outlet_units",
        "outlet_revenue",
        "region_units",
        "region_revenue",
        "outlet_score",
        "region_score",
        "score",
    )


def order_sizes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Compute each outlet's order per issue for the target sell-through, rounded to whole copies.

    One row per region, open outlet and title. `order_qty` is null if no issue is planned.
    """
    orders = _build_forecast(spark, data_dir, run_date, shift).orders()
    return orders.select(*PAIR_KEYS, "cold_start", "rate", "raw_order", "order_qty")


def nonzero_orders(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Return the nonzero orders, including negative ones, with their grid row numbers.

    One row per region, outlet and title whose `order_qty` is neither 0 nor null.
    """
    forecast = _build_forecast(spark, data_dir, run_date, shift)
    orders = forecast.orders(forecast.demand.numbered_grid()).where(
        F.col("order_qty") != 0
    )
    return orders.select(*PAIR_KEYS, "grid_no", "cold_start", "raw_order", "order_qty")


def capped_assortment(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, shift: int = 0
) -> DataFrame:
    """Keep each outlet's top-ranked titles, up to its `max_families` limit.

    One row per outlet and retained title. A title counts towards the limit even with no order.
    """
    detail_columns = ["max_families", "zone", "score", "order_qty"]
    ranked_forecast = _build_forecast(spark, data_dir, run_date, shift).ranked(
        numbered=False
    )
    return limit_to_outlet_capacity(ranked_forecast).select(
        *PAIR_KEYS, "outlet_rank", *detail_columns
    )
