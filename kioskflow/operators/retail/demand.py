"""Demand per outlet and title, with regional fallback metrics for pairs without history.

An outlet may order any title that is active in its region, so the forecast covers the per-region
cross join of outlets and titles: the *grid*. Most pairs have no history, so all aggregates are
computed over the pairs that do, and the full grid is only built and populated as the last step.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import (
    DEMAND_TYPE,
    all_not_null,
    coalesce_zero,
    round_for_report,
)
from kioskflow.operators.joins import fan_out_join, lookup
from kioskflow.operators.ordering import with_row_numbers
from kioskflow.operators.retail.deliveries import get_window_deliveries, with_demand
from kioskflow.periods import Periods
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import tabulate

# Approximate maximum number of titles per hash bucket ("shelf") of an outlet's history map.
TITLES_PER_SHELF = 1024


def _counts_toward_pair_history() -> Column:
    """Exclude locked outlets and null ids from pair history. They still count toward regional totals."""
    return ~F.col("locked") & all_not_null("outlet_id", "family_id")


def _rate_per_issue() -> Column:
    return F.try_divide(coalesce_zero("demand").cast("double"), F.col("issue_count"))


class Demand:
    """Demand metrics for each region's outlets and titles, from deliveries with a `demand` column.

    `runs` lists the columns that identify independent runs; they are part of every result's key.
    """

    def __init__(
        self, deliveries: DataFrame, outlets: DataFrame, runs: Sequence[str] = ()
    ) -> None:
        self._deliveries = deliveries
        self._outlets = outlets
        self.region_keys = [*runs, "region_id"]
        self.outlet_keys = [*self.region_keys, "outlet_id"]
        self.title_keys = [*self.region_keys, "family_id"]
        self.pair_keys = [*self.outlet_keys, "family_id"]

    @classmethod
    def of(
        cls, tables: Tables, window: Periods, rules: ForecastRules = ForecastRules()
    ) -> "Demand":
        """Build a `Demand` from the ledger's deliveries within `window`."""
        deliveries = get_window_deliveries(tables.retail_ledger, window)
        return cls(
            with_demand(deliveries, rules.sellout_uplift), tables.outlets, window.keys
        )

    @cached_property
    def supplied(self) -> DataFrame:
        """Totals per supplied pair. All other results derive from these instead of rescanning the ledger."""
        totals = self._deliveries.groupBy(*self.pair_keys).agg(
            F.sum("received").alias("received"),
            F.sum("demand").alias("demand"),
            F.count_distinct("item_id").alias("issue_count"),
        )
        locked_outlets = self._outlets.where(F.col("is_locked") == 1).select(
            "outlet_id", "is_locked"
        )
        flagged = lookup(totals, locked_outlets, "outlet_id").withColumn(
            "locked", all_not_null("is_locked")
        )
        return tabulate(flagged.drop("is_locked"))

    def history(self) -> DataFrame:
        """Return each unlocked outlet's metrics for the titles that it was supplied with."""
        return self.supplied.where(_counts_toward_pair_history()).select(
            *self.pair_keys,
            round_for_report("received").alias("received"),
            round_for_report("demand").alias("sold"),
            F.col("demand").cast(DEMAND_TYPE).alias("sold_total"),
            "issue_count",
            _rate_per_issue().alias("outlet_rate"),
        )

    def active_outlets(self) -> DataFrame:
        """Return the outlets supplied in each region, with their `locked` flag."""
        return self.supplied.select(*self.outlet_keys, "locked").distinct()

    def open_outlets(self) -> DataFrame:
        return self.active_outlets().where(~F.col("locked")).drop("locked")

    def active_titles(self) -> DataFrame:
        return self.supplied.select(*self.title_keys).distinct()

    def regions(self) -> DataFrame:
        """Count, per region, the supplied outlets with a non-null id and the outlets in the grid."""
        return (
            self.active_outlets()
            .groupBy(*self.region_keys)
            .agg(
                F.count("outlet_id").alias("region_outlets"),
                F.count_if(~F.col("locked")).alias("grid_outlets"),
            )
        )

    def titles(self) -> DataFrame:
        """Return each active title's totals, outlet count and average rate per region.

        Locked outlets add to the totals and outlet count but have no rate, so they lower the average.
        """
        has_rate = _counts_toward_pair_history() & (F.col("issue_count") > 0)
        outlet_count = F.count("outlet_id")
        return self.supplied.groupBy(*self.title_keys).agg(
            round_for_report(coalesce_zero(F.sum("received"))).alias("region_received"),
            round_for_report(coalesce_zero(F.sum("demand"))).alias("region_sold"),
            outlet_count.alias("family_outlets"),
            F.avg(F.when(has_rate, F.col("issue_count"))).alias("avg_issues"),
            F.try_divide(
                F.sum(F.when(has_rate, _rate_per_issue())), outlet_count
            ).alias("region_rate"),
        )

    def pair_up(self, outlets: DataFrame, titles: DataFrame) -> DataFrame:
        """Cross join `outlets` and `titles` within each region, salting to handle large regions."""
        return fan_out_join(outlets, titles, self.region_keys, salt_by="outlet_id")

    def grid(self) -> DataFrame:
        """Return one row per unlocked outlet and title that it could order."""
        return self.pair_up(self.open_outlets(), self.active_titles())

    def numbered_grid(self) -> DataFrame:
        """Return the grid with `grid_no`, a pair's position in its region ordered by outlet, then title.

        Only outlets and titles are sorted; a pair's position is computed from their row numbers.
        Locked outlets are filtered out after numbering, which leaves gaps in the sequence.
        """
        outlets = self.active_outlets().withColumn("side", F.lit("outlet"))
        titles = self.active_titles().withColumn("side", F.lit("title"))
        partition_keys = [*self.region_keys, "side"]
        numbered = with_row_numbers(
            outlets.unionByName(titles, allowMissingColumns=True),
            [*partition_keys, "outlet_id", "family_id"],
            {"place": partition_keys},
        )
        title_counts = titles.groupBy(*self.region_keys).agg(
            F.count("*").alias("width")
        )
        outlet_offsets = numbered.where(
            (F.col("side") == "outlet") & ~F.col("locked")
        ).select(*self.outlet_keys, (F.col("place") - 1).alias("rows_before"))
        title_positions = numbered.where(F.col("side") == "title").select(
            *self.title_keys, "place"
        )
        grid = self.pair_up(
            outlet_offsets, lookup(title_positions, title_counts, self.region_keys)
        )
        grid_no = F.col("rows_before") * F.col("width") + F.col("place")
        return grid.select(*self.pair_keys, grid_no.alias("grid_no"))

    def with_history(self, pairs: DataFrame) -> DataFrame:
        """Left join history onto grid pairs, flagging `cold_start` where both quantities are null."""
        return _with_cold_start_flag(pairs.join(self.history(), self.pair_keys, "left"))

    def filled_grid(
        self,
        outlets: DataFrame | None = None,
        titles: DataFrame | None = None,
        colocate_by: str | None = None,
    ) -> DataFrame:
        """Return the grid with the columns of `with_history`, optionally for given `outlets` and `titles`.

        Each outlet's history is attached as a map column before the fan-out join, so the grid itself
        is never shuffled. A very large history is split into hash buckets, each matched with its own
        subset of titles. Outlets with the same value in the `colocate_by` column land in the same
        partition, and the result then includes the `SALT_COLUMN` that a window function needs to
        reuse that partitioning.
        """
        history, join_keys, is_in_bucket = self.history(), self.outlet_keys, F.lit(True)
        outlets = self.open_outlets() if outlets is None else outlets
        metrics = F.struct(
            *(name for name in history.columns if name not in self.pair_keys)
        )
        if self._wide_outlets is not None:
            num_buckets = F.coalesce("shelves", F.lit(1))
            title_bucket = F.pmod(F.xxhash64("family_id"), num_buckets)
            exploded_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
            history = lookup(history, self._wide_outlets, join_keys).withColumn(
                "shelf", title_bucket
            )
            outlets = lookup(outlets, self._wide_outlets, join_keys).withColumn(
                "shelf", exploded_buckets
            )
            join_keys = [*join_keys, "shelf"]
            is_in_bucket = F.col("shelf") == title_bucket
        metrics_by_title = F.map_from_entries(
            F.collect_list(F.struct("family_id", metrics))
        )
        pairs = fan_out_join(
            outlets.join(
                history.groupBy(*join_keys).agg(metrics_by_title.alias("history")),
                join_keys,
                "left",
            ),
            self.active_titles() if titles is None else titles,
            self.region_keys,
            salt_by=colocate_by or "outlet_id",
            keep_salt=colocate_by is not None,
        )
        enriched_pairs = pairs.where(is_in_bucket).withColumn(
            "history", F.col("history")[F.col("family_id")]
        )
        return _with_cold_start_flag(
            enriched_pairs.select("*", "history.*").drop("history", "shelf", "shelves")
        )

    @cached_property
    def _wide_outlets(self) -> DataFrame | None:
        """Outlets whose history needs multiple buckets, with the count in `shelves`, or None if none do."""
        num_buckets = F.ceil(F.count("*") / TITLES_PER_SHELF).alias("shelves")
        multi_bucket_outlets = (
            self.history()
            .groupBy(*self.outlet_keys)
            .agg(num_buckets)
            .where("shelves > 1")
        )
        return (
            None if multi_bucket_outlets.isEmpty() else tabulate(multi_bucket_outlets)
        )


def _with_cold_start_flag(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "sold_total": coalesce_zero("sold_total"),
            "issue_count": coalesce_zero("issue_count"),
            "cold_start": F.col("received").isNull() & F.col("sold").isNull(),
        }
    )
