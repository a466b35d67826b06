"""Build a period's dispatched lines, enriched with the measures that workload reports aggregate.

A line is counted once per combination of matching issue class and weight check row for its sack and
issue. `Dispatch.line_facts` returns one row per combination. Reports use `Dispatch.reported_lines`,
which stores the number of combinations as a weight instead. The sums are the same, and no join can
fan out the rows of a hot sack or issue.

Sack lines are by far the largest input, so they are shuffled as little as possible. Lines from
other periods are filtered out at the scan. The rest are shuffled only while the rows are narrow:
once to join the checks, and once to join all sack, shipment and manifest facts.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions import segments
from kioskflow.functions.picks import canonical_item, pick_columns
from kioskflow.functions.waybills import is_reportable
from kioskflow.operators.dispatch import classes, paperwork, shares, shipments
from kioskflow.operators.dispatch.checks import SACK_ITEM_KEYS, sum_checked_quantities
from kioskflow.operators.hot_keys import get_salt_count
from kioskflow.operators.joins import join_many_to_many, lookup, broadcast_lookup
from kioskflow.operators.key_filters import KeyFilter
from kioskflow.periods import Periods
from kioskflow.rules import DispatchRules
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import tabulate


def _with_picks(lines: DataFrame, rules: DispatchRules) -> DataFrame:
    picks = pick_columns(F.col("qty"), F.col("pack_size"), F.col("weight_g"), rules)
    return lines.withColumns(picks)


def build_picked_lines(
    sack_lines: DataFrame,
    sent_shipments: DataFrame,
    issues: DataFrame,
    rules: DispatchRules,
) -> DataFrame:
    """Return the lines of known issues in `sent_shipments`, with pick, weight and wrapping film measures."""
    lines = shipments.join_shipment_lines(sent_shipments, sack_lines)
    return _with_picks(
        lookup(lines, issues, "item_id", "inner", hot_in=sack_lines), rules
    )


class Dispatch:
    """Builds the dispatch DataFrames for a single period or for each period in a series."""

    def __init__(
        self, tables: Tables, period: Periods, rules: DispatchRules = DispatchRules()
    ) -> None:
        self.tables = tables
        self.period = period
        self.rules = rules

    @cached_property
    def sent(self) -> DataFrame:
        """The shipments sent in the period."""
        return shipments.filter_shipments_by_period(self.tables.shipments, self.period)

    @cached_property
    def sack_lines(self) -> DataFrame:
        """The sack lines of `sent`, prefiltered without a shuffle. May include a few false positives."""
        return self._sent_ids.apply(self.tables.sack_lines)

    def routing(self) -> DataFrame:
        return shipments.route_shipments(self.sent, self.tables, self.rules)

    def paperwork(self) -> DataFrame:
        """Return the page counts required for each manifest's routed shipments."""
        period_keys = self.period.keys
        stops = paperwork.count_shipments_per_stop(self.routing(), period_keys)
        pages = paperwork.compute_page_counts(
            stops, self.tables.manifests, self.rules.forms, period_keys
        )
        return pages.drop("shipments")

    def classes(self) -> DataFrame:
        """Return the qualifying classes of the received issues."""
        totals = classes.aggregate_receipts(
            self.tables.receipt_lines, self.period, self.rules
        )
        totals = classes.with_class_keys(totals, self.tables, self.rules)
        issue_classes = classes.classify_receipts(totals, self.rules, self.period.keys)
        return issue_classes.where("qualifies").drop("qualifies")

    def products(self, product: Column | None = None) -> DataFrame:
        """Return one row per issue, retail flag and `product`, with the number of matching `classes`.

        The join key is `canonical_item_id` alone, so an issue can match classes of several titles.
        """
        product = segments.product_segment(self.rules) if product is None else product
        class_counts = (
            self.classes()
            .groupBy(
                *self.period.keys,
                "retail",
                "canonical_item_id",
                product.alias("product")
            )
            .agg(F.count("*").alias("classes"))
        )
        issues = self.tables.issues.withColumn("canonical_item_id", canonical_item())
        return lookup(issues, class_counts, "canonical_item_id", "inner")

    def checks(self) -> DataFrame:
        """Return the weight check rows recorded in the period."""
        checks = self.period.select(self.tables.weight_checks, "checked_ts")
        return checks.select(
            *self.period.keys, *SACK_ITEM_KEYS, F.col("qty").alias("checked_qty")
        )

    def check_counts(self) -> DataFrame:
        """Return the number of `check_rows` and the total checked quantity per sack and issue."""
        return (
            self.checks()
            .groupBy(*self.period.keys, *SACK_ITEM_KEYS)
            .agg(
                F.count("*").alias("check_rows"),
                F.sum("checked_qty").alias("checked_qty"),
            )
        )

    def line_shares(self) -> DataFrame:
        """Return each line with its share of its manifest, shipment and sack."""
        manifests = shares.compute_manifest_shares(
            self.sent, self._line_counts, self.period.keys
        )
        return self._with_facts(
            self.sack_lines, self._with_shares(self.sent, manifests)
        )

    def line_picks(self) -> DataFrame:
        """Return each line of a known issue with its picking and wrapping measures."""
        return build_picked_lines(
            self.sack_lines, self.sent, self.tables.issues, self.rules
        )

    def line_facts(self, run_date: date) -> DataFrame:
        """Return one row per line, matching class and matching check row."""
        facts = self._shipment_facts(run_date)
        join_keys = [*self.period.keys, *SACK_ITEM_KEYS]

        def with_checks(lines: DataFrame) -> DataFrame:
            return join_many_to_many(
                lines, self.checks(), join_keys, "left", self._lines_if_a_sack_is_hot()
            )

        # In a series, a line gets its period key from its shipment, so that join must precede the checks.
        if self.period.keys:
            lines = with_checks(self._with_facts(self.sack_lines, facts))
        else:
            lines = self._with_facts(with_checks(self.sack_lines), facts)
        class_no = F.explode(F.sequence(F.lit(1), "classes"))
        return self._with_products(
            lines, self.products().withColumn("class_no", class_no)
        )

    def reported_lines(
        self,
        run_date: date,
        *,
        summed_checks: bool = False,
        product: Column | None = None
    ) -> DataFrame:
        """Return the lines with a reportable waybill suffix, one row per line and `product`.

        Each row represents `repeats` rows of `line_facts`, and `checked_qty` is their total.

        Args:
            run_date: End date assumed for open-ended sorting rules.
            summed_checks: Use all-time check totals instead of counting a line once per check row.
            product: Expression that overrides the rule-based product segment of an issue class.
        """
        if summed_checks:
            totals = sum_checked_quantities(
                self._of_sent_sacks(self.tables.weight_checks)
            )
            checks, check_stats = _prepare_check_counts(
                totals.withColumn("check_rows", F.lit(1)), runs=[]
            )
        else:
            checks, check_stats = _prepare_check_counts(
                self.check_counts(), self.period.keys
            )
        lines = lookup(
            self.sack_lines,
            checks,
            SACK_ITEM_KEYS,
            hot_in=self._lines_if_a_sack_is_hot(),
        )
        reportable_shipments = self._shipment_facts(run_date).where(
            is_reportable(F.col("suffix"))
        )
        lines = self._with_products(
            self._with_facts(lines, reportable_shipments), self.products(product)
        )
        weighted_columns = {
            "repeats": F.col("classes")
            * F.coalesce(check_stats["check_rows"], F.lit(1)),
            "checked_qty": F.col("classes") * check_stats["checked_qty"],
        }
        return lines.withColumns(weighted_columns).drop("found")

    @cached_property
    def _sent_ids(self) -> KeyFilter:
        return KeyFilter.of(self.sent, "shipment_id", among=self.tables.shipments)

    @cached_property
    def _sack_ids(self) -> KeyFilter:
        return KeyFilter.of(self._line_counts, "sack_id")

    def _of_sent_sacks(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to the period's sacks, unless the period covers nearly all shipments."""
        return self._sack_ids.apply(df) if self._sent_ids.is_selective else df

    @cached_property
    def _line_counts(self) -> DataFrame:
        return tabulate(shares.count_sack_lines(self.sack_lines))

    def _lines_if_a_sack_is_hot(self) -> DataFrame | None:
        """Return the lines to scan for hot keys, or None if the line counts show no hot sack."""
        return (
            None
            if get_salt_count(self._line_counts, ["sack_id"]) is None
            else self.sack_lines
        )

    def _shipment_facts(self, run_date: date) -> DataFrame:
        """Combine all shipment and manifest attributes so that lines need only one join to get them."""
        period_keys = self.period.keys
        manifests = shares.compute_manifest_shares(
            self.sent, self._line_counts, period_keys
        ).join(self.paperwork(), [*period_keys, "manifest_id"], "left")
        return (
            shipments.with_sort_type(self.sent, self.tables.destinations, run_date)
            .transform(shipments.with_tags, self.rules)
            .transform(self._with_shares, manifests)
            .fillna(0, [*paperwork.PAGE_COLUMNS, "total_pages"])
        )

    def _with_shares(
        self, sent_shipments: DataFrame, manifests: DataFrame
    ) -> DataFrame:
        sent_shipments = shares.with_shipment_share(sent_shipments, self._line_counts)
        return lookup(
            sent_shipments,
            manifests,
            [*self.period.keys, "manifest_id"],
            hot_in=self.sent,
        )

    def _with_facts(self, lines: DataFrame, sent_shipments: DataFrame) -> DataFrame:
        """Inner join `lines` to `sent_shipments`, adding the shipment columns and `sack_share`."""
        line_counts = self._line_counts
        # A sack's size includes all of its lines, even those of shipments outside the period.
        sack_shares = shares.compute_sack_shares(
            line_counts, self._of_sent_sacks(self.tables.sack_lines)
        )
        sack_facts = lookup(
            sack_shares, sent_shipments, "shipment_id", "inner", hot_in=line_counts
        )
        return lookup(
            lines, sack_facts, ["shipment_id", "sack_id"], "inner", hot_in=line_counts
        )

    def _with_products(self, lines: DataFrame, products: DataFrame) -> DataFrame:
        join_keys = [*self.period.keys, *classes.RECEIVED_ISSUE_KEYS]
        classified = broadcast_lookup(
            lines, products, join_keys, "inner", hot_in=self.sack_lines
        )
        return _with_picks(classified, self.rules)


def _prepare_check_counts(
    counts: DataFrame, runs: list[str]
) -> tuple[DataFrame, Column]:
    """Return check counts as one row per sack and issue, plus an expression selecting a line's period."""
    checks = counts.withColumn("found", F.struct("check_rows", "checked_qty"))
    check_stats = F.col("found")
    for period_key in runs:
        by_period = F.map_from_entries(F.collect_list(F.struct(period_key, "found")))
        checks = checks.groupBy(*SACK_ITEM_KEYS).agg(by_period.alias("found"))
        check_stats = check_stats[F.col(period_key)]
    return checks.select(*SACK_ITEM_KEYS, "found"), check_stats
