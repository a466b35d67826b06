"""Retail forecast: order quantities and title rankings for each outlet."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, round_float_noise, coalesce_zero
from kioskflow.functions.orders import blended_score, raw_order, round_order_quantity
from kioskflow.functions.text import normalise_name
from kioskflow.operators.hot_keys import SALT_COLUMN
from kioskflow.operators.joins import lookup
from kioskflow.operators.ordering import with_row_numbers, with_running_totals
from kioskflow.operators.retail.deliveries import get_window_deliveries, with_demand
from kioskflow.operators.retail.demand import Demand
from kioskflow.operators.retail.titles import get_highest_prices, planned_issues
from kioskflow.periods import Periods
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import tabulate

OWN_HISTORY_ZONE = 1
COLD_START_ZONE = 2

# Per-task limits: same-name outlets to rank, and distinct names in a running total.
# Above these limits the work is split across tasks, with the same result.
NAMESAKES_PER_TASK = 1000
NAMES_PER_TASK = 1_000_000

REPORT_COLUMNS = (
    "zone",
    "outlet_name",
    "family_name",
    "price",
    "received",
    "sold",
    "issues_at_outlet",
    "planned_issues",
    "score",
    "raw_order",
    "order_qty",
    "outlet_id",
    "family_id",
    "max_families",
)

RANKED_SCHEMA = """
    region_id bigint, row_no bigint, outlet_rank bigint, zone int, outlet_name string,
    family_name string, price double, received double, sold double, issues_at_outlet double,
    planned_issues bigint, score double, raw_order double, order_qty bigint, outlet_id bigint,
    family_id bigint, max_families int
"""


def _select_by_zone(outlet_value: Column, region_value: Column) -> Column:
    """Return the region value on a cold start, otherwise the outlet value, even if it is null."""
    return F.when(F.col("cold_start"), region_value).otherwise(outlet_value)


def _sales_potential_columns(level: str) -> dict[str, Column]:
    """Return projected units and revenue over all planned issues at the outlet or region rate."""
    units = F.col(f"{level}_rate") * F.col("planned_issues")
    return {f"{level}_units": units, f"{level}_revenue": units * F.col("price")}


def _score_for_level(level: str, rules: ForecastRules) -> Column:
    metrics = ("units", "revenue", "total_units", "total_revenue")
    return blended_score(*(F.col(f"{level}_{metric}") for metric in metrics), rules)


def _with_rate(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "zone": _select_by_zone(F.lit(OWN_HISTORY_ZONE), F.lit(COLD_START_ZONE)),
            "rate": _select_by_zone(F.col("outlet_rate"), F.col("region_rate")),
            "issues_at_outlet": _select_by_zone(
                F.col("issue_count"), F.col("avg_issues")
            ),
        }
    )


def with_orders(
    pairs: DataFrame, rules: ForecastRules, sell_through: Column | None = None
) -> DataFrame:
    """Add `raw_order` and `order_qty` to rated pairs; `sell_through` overrides that of `rules`."""
    target = F.lit(rules.sell_through) if sell_through is None else sell_through
    raw_qty = raw_order(
        F.col("rate"), F.col("issues_at_outlet"), F.col("planned_issues"), target
    )
    return pairs.withColumn("raw_order", raw_qty).withColumn(
        "order_qty",
        round_order_quantity(F.col("raw_order"), F.col("cold_start"), rules),
    )


class Forecast:
    """A forecast based on the sales in `window`, for one region or for each region independently.

    `demand` overrides the demand derived from the ledger, to evaluate alternative corrections. If
    `prices` is given, directly or in `tables`, the ledger scan is limited to the window. Prices
    can vary by run if they include the window's key column.
    """

    def __init__(
        self,
        tables: Tables,
        window: Periods,
        rules: ForecastRules = ForecastRules(),
        region_id: int | None = None,
        *,
        demand: Demand | None = None,
        prices: DataFrame | None = None,
    ) -> None:
        self._tables = tables
        self._window = window
        ledger = tables.retail_ledger
        if region_id is not None:
            ledger = ledger.where(F.col("region_id") == region_id)
        prices = tables.prices if prices is None else prices
        self._prices = get_highest_prices(ledger) if prices is None else prices
        if demand is None:
            deliveries = with_demand(
                get_window_deliveries(ledger, window), rules.sellout_uplift
            )
            demand = Demand(deliveries, tables.outlets, window.keys)
        self.rules = rules
        self.demand = demand

    @cached_property
    def _titles(self) -> DataFrame:
        """Regional metrics per title, materialised so that prices need one full ledger scan."""
        planned = planned_issues(
            self._tables.planned_supplies, self._tables.issues, self._window
        )
        price_keys = [
            key for key in self.demand.title_keys if key in self._prices.columns
        ]
        return tabulate(
            self.demand.titles()
            .join(self._prices.select(*price_keys, "price"), price_keys, "left")
            .join(planned, [*self._window.keys, "family_id"], "left")
            .withColumn("planned_issues", coalesce_zero("planned_issues"))
            .withColumns(_sales_potential_columns("region"))
        )

    def rated(self, pairs: DataFrame) -> DataFrame:
        """Enrich outlet-title pairs with sales history, title metrics, `zone` and `rate`."""
        enriched = self.demand.with_history(pairs)
        return _with_rate(
            lookup(enriched, self._titles, self.demand.title_keys, match_nulls=True)
        )

    def orders(self, pairs: DataFrame | None = None) -> DataFrame:
        """Return order quantities for the given outlet-title pairs, or for the whole grid."""
        if pairs is None:
            return self._orders(self.demand.open_outlets(), self._titles)
        return with_orders(self.rated(pairs), self.rules)

    def scores(self) -> DataFrame:
        """Return the grid with each title's `score`: its share of the outlet's sales potential."""
        return self._scored(self.demand.open_outlets(), self._titles)

    def listed_outlets(self) -> DataFrame:
        """Return the open outlets that exist in the outlets table and so can take orders."""
        return lookup(
            self.demand.open_outlets(), self._tables.outlets, "outlet_id", "inner"
        )

    def listed_titles(self) -> DataFrame:
        """Return the active titles that exist in the families table and so can be ordered."""
        return lookup(self._titles, self._tables.families, "family_id", "inner")

    def listed_orders(self) -> DataFrame:
        """Return the same orders as `report`, for jobs that need neither scores nor names."""
        return self._orders(self.listed_outlets(), self.listed_titles())

    def report(self) -> DataFrame:
        """Return orders and scores with names and the underlying sales history.

        Unlisted outlets and titles are filtered out only here, so they still count towards the
        totals. Cold-start rows show the region's average history per outlet.
        """
        return self._report(self.listed_outlets()).select(
            *self.demand.region_keys, *REPORT_COLUMNS
        )

    def ranked(self, *, numbered: bool = True) -> DataFrame:
        """Return the report with per-outlet `outlet_rank` and, if `numbered`, per-region `row_no`.

        Rows are numbered by outlet name, then by descending score. Outlets with the same name are
        ranked together. All outlets in a region have the same titles, so `row_no` is the rank plus
        an offset for the outlets with earlier names, and only the names need a region-wide sort.
        """
        region_keys = self.demand.region_keys
        name_keys = [*region_keys, "outlet_key"]
        outlets = self.listed_outlets().withColumn(
            "outlet_key", normalise_name("outlet_name")
        )
        name_counts = outlets.groupBy(*name_keys).agg(F.count("*").alias("namesakes"))
        num_names, max_duplicates = name_counts.agg(
            F.count("*"), coalesce_zero(F.max("namesakes"))
        ).first()
        rank_columns = [F.col("outlet_rank")]
        if numbered:
            split = num_names > NAMES_PER_TASK
            name_counts = with_running_totals(
                name_counts,
                name_keys,
                F.col("namesakes"),
                {"so_far": region_keys},
                split=split,
            )
            row_offset = (F.col("so_far") - F.col("namesakes")) * F.col("region_titles")
            rank_columns.insert(0, (row_offset + F.col("outlet_rank")).alias("row_no"))

        outlets = lookup(outlets, name_counts, name_keys, match_nulls=True)
        is_hot_key = F.col("namesakes") > NAMESAKES_PER_TASK
        sort_keys = [
            round_float_noise("score").desc_nulls_last(),
            "family_key",
            "family_id",
            "outlet_id",
        ]
        rank = (
            F.row_number()
            .over(Window.partitionBy(SALT_COLUMN, *name_keys).orderBy(*sort_keys))
            .cast("long")
        )
        ranked = self._report(outlets.where(~is_hot_key), "outlet_key").withColumn(
            "outlet_rank", rank
        )
        if max_duplicates > NAMESAKES_PER_TASK:
            hot_report = self._report(outlets.where(is_hot_key))
            hot_ranked = with_row_numbers(
                hot_report, [*name_keys, *sort_keys], {"outlet_rank": name_keys}
            )
            ranked = ranked.drop(SALT_COLUMN).unionByName(hot_ranked)
        return ranked.select(*region_keys, *rank_columns, *REPORT_COLUMNS)

    def _orders(self, outlets: DataFrame, titles: DataFrame) -> DataFrame:
        return with_orders(
            _with_rate(self.demand.filled_grid(outlets, titles)), self.rules
        )

    def _report(self, outlets: DataFrame, colocate_by: str | None = None) -> DataFrame:
        def select_history(outlet_column: str, region_column: str) -> Column:
            average = F.try_divide(
                F.col(region_column).cast("double"), F.col("family_outlets")
            )
            return _select_by_zone(
                F.col(outlet_column).cast("double"), coalesce_zero(average)
            )

        title_columns = {
            "family_key": normalise_name("family_name"),
            "region_titles": F.count("*").over(
                Window.partitionBy(*self.demand.region_keys)
            ),
        }
        scored = self._scored(
            outlets, self.listed_titles().withColumns(title_columns), colocate_by
        )
        history = {
            name: select_history(name, f"region_{name}")
            for name in ("received", "sold")
        }
        report = with_orders(scored, self.rules).withColumns(history)
        output_columns = {
            *outlets.columns,
            *title_columns,
            *REPORT_COLUMNS,
            SALT_COLUMN,
        }
        return report.select(
            *(name for name in report.columns if name in output_columns)
        )

    def _scored(
        self, outlets: DataFrame, titles: DataFrame, colocate_by: str | None = None
    ) -> DataFrame:
        demand = self.demand
        outlets = outlets.join(self._outlet_totals(), demand.outlet_keys, "left")
        titles = lookup(titles, self._region_totals(), demand.region_keys)
        titles = titles.withColumn(
            "region_score", _score_for_level("region", self.rules)
        )
        return (
            _with_rate(demand.filled_grid(outlets, titles, colocate_by))
            .withColumns(_sales_potential_columns("outlet"))
            .withColumn("outlet_score", _score_for_level("outlet", self.rules))
            .withColumn(
                "score", _select_by_zone(F.col("outlet_score"), F.col("region_score"))
            )
        )

    def _outlet_totals(self) -> DataFrame:
        demand = self.demand
        return (
            lookup(demand.history(), self._titles, demand.title_keys)
            .withColumns(_sales_potential_columns("outlet"))
            .groupBy(*demand.outlet_keys)
            .agg(
                F.sum("outlet_units").alias("outlet_total_units"),
                F.sum("outlet_revenue").alias("outlet_total_revenue"),
            )
        )

    def _region_totals(self) -> DataFrame:
        """Return the grid's regional sales potential per supplied outlet.

        Every outlet in the grid has the same regional metrics, so multiplying by the outlet count
        gives their sum without building the grid.
        """
        keys = self.demand.region_keys
        per_outlet_totals = self._titles.groupBy(*keys).agg(
            F.sum("region_units").alias("units"),
            F.sum("region_revenue").alias("revenue"),
        )

        def per_supplied_outlet(metric: str) -> Column:
            total = F.col(metric) * F.col("grid_outlets")
            return F.try_divide(total, F.col("region_outlets")).alias(
                f"region_total_{metric}"
            )

        return per_outlet_totals.join(self.demand.regions(), keys).select(
            *keys, per_supplied_outlet("units"), per_supplied_outlet("revenue")
        )


def find_busiest_region(ledger: DataFrame) -> int | None:
    """Return the region with the most bookings (lowest id on a tie), or None if there is none."""
    counts = ledger.where(all_not_null("region_id")).groupBy("region_id").count()
    top_row = counts.orderBy(F.desc("count"), "region_id").first()
    return None if top_row is None else top_row["region_id"]


def limit_to_outlet_capacity(ranked: DataFrame) -> DataFrame:
    """Keep each outlet's top `max_families` titles, or all of them if the limit is null."""
    limit = F.col("max_families")
    return ranked.where(limit.isNull() | (F.col("outlet_rank") <= limit))
