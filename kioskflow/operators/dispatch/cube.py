"""Precomputed dispatch workload, queryable with any class thresholds without reading source tables.

Thresholds only determine which product an issue class is reported under. The workload is therefore
stored per reported line and class, along with the quantity and weight used to classify it.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions import segments
from kioskflow.functions.text import normalise_name
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.paperwork import PAGE_COLUMNS
from kioskflow.operators.dispatch.workload import (
    SEGMENT_KEYS,
    final_measures,
    line_measures,
    line_page_measures,
)
from kioskflow.operators.hot_keys import repartition_bounded
from kioskflow.periods import Period
from kioskflow.rules import DispatchRules
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables

# Grouping columns that each level of detail adds to the segment keys.
LEVELS = {
    "summary": [],
    "suffix_pickup": ["suffix_key", "pickup"],
    "branch": ["org_id"],
    "shipment": ["shipment_id"],
}
DETAIL_COLUMNS = [column for columns in LEVELS.values() for column in columns]


class WorkloadCube:
    """The persisted workload for one period. Any number of periods can share a `store` directory."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        period: Period,
        rules: DispatchRules = DispatchRules(),
    ) -> None:
        self._spark = spark
        self._period = period
        self._rules = rules
        self._path = (
            f"{store}/{period.begin:%Y%m%dT%H%M%S%f}-{period.end:%Y%m%dT%H%M%S%f}"
        )

    def store(self, tables: Tables, run_date: date) -> None:
        """Compute the period's reported lines and overwrite any data already stored for it."""
        dispatch = Dispatch(tables, self._period, self._rules)
        lines = dispatch.reported_lines(
            run_date, product=F.struct("qty", "min_weight_g")
        )
        class_columns = "retail", "item_id", "product.qty", "product.min_weight_g"
        measures = (
            value.alias(name)
            for name, value in (line_measures() | line_page_measures()).items()
        )
        workload = lines.withColumn("suffix_key", normalise_name("suffix")).select(
            "sort_type", "sort_mode", *DETAIL_COLUMNS, *class_columns, *measures
        )
        StoredTable(
            self._spark, self._path, workload.schema.toNullable().toDDL()
        ).replace(workload)

    def answer(
        self,
        thresholds: Sequence[tuple[float, float]],
        levels: Sequence[str] = tuple(LEVELS),
    ) -> DataFrame:
        """Return measures and page counts at `levels` for each (leaflet, large-run) threshold pair."""
        if unknown_levels := set(levels) - set(LEVELS):
            raise ValueError(
                f"The levels are {list(LEVELS)}, not {sorted(unknown_levels)}"
            )

        def build_request(leaflet_max_g: float, large_run_min: float) -> Column:
            overrides = {"leaflet_max_g": leaflet_max_g, "large_run_min": large_run_min}
            product = segments.product_segment(replace(self._rules, **overrides)).alias(
                "product"
            )
            return F.struct(
                *(F.lit(value).alias(name) for name, value in overrides.items()),
                product,
            )

        requests = F.array(*(build_request(*pair) for pair in sorted(set(thresholds))))
        workload = StoredTable.open(self._spark, self._path).read()
        coarse_levels = sorted(set(levels) - {"shipment"})
        level_dfs = []
        if "shipment" in levels:
            level_dfs.append(_build_shipment_level(workload, requests))
        if coarse_levels or not level_dfs:
            level_dfs.append(
                _aggregate_coarse_levels(workload, requests, coarse_levels)
            )
        return reduce(DataFrame.union, map(self._totals, level_dfs))

    def _totals(self, workload: DataFrame) -> DataFrame:
        return (
            workload.select("*", F.inline("requests"))
            .groupBy(
                "leaflet_max_g",
                "large_run_min",
                "level",
                *SEGMENT_KEYS,
                *DETAIL_COLUMNS,
            )
            .agg(
                *final_measures(self._rules),
                *(F.sum(name).alias(name) for name in PAGE_COLUMNS),
            )
        )


def _build_shipment_level(workload: DataFrame, requests: Column) -> DataFrame:
    """Build the `shipment` level rows. Lines are shuffled once, regardless of the number of requests."""
    null_columns = {
        c: F.lit(None).cast(workload.schema[c].dataType)
        for c in DETAIL_COLUMNS
        if c != "shipment_id"
    }
    lines = repartition_bounded(workload, ["shipment_id"], ["item_id"])
    return lines.withColumns(
        {"requests": requests, "level": F.lit("shipment"), **null_columns}
    )


def _aggregate_coarse_levels(
    workload: DataFrame, requests: Column, levels: list[str]
) -> DataFrame:
    """Pre-aggregate the levels above `shipment` into separate rows for measure sums and for issue IDs.

    Summing per issue would barely reduce the row count. Separating the two keeps the sum rows few
    and the issue rows narrow, and shrinks both before they are exploded by level and request.
    """
    group_keys = [
        "sort_type",
        "sort_mode",
        *(column for level in levels for column in LEVELS[level]),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in [*line_measures(), *PAGE_COLUMNS])
    sums = workload.groupBy(*group_keys, requests.alias("requests")).agg(*sum_exprs)
    classes = workload.select(
        *group_keys, "item_id", "retail", "qty", "min_weight_g"
    ).distinct()
    issues = classes.select(*group_keys, "item_id", requests.alias("requests"))

    def mask_by_level(level: str, column: str) -> Column:
        value = (
            F.col(column)
            if level in levels
            else F.lit(None).cast(workload.schema[column].dataType)
        )
        return F.when(F.col("level") == level, value)

    return (
        sums.unionByName(issues, allowMissingColumns=True)
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumns(
            {
                c: mask_by_level(level, c)
                for level, columns in LEVELS.items()
                for c in columns
            }
        )
    )
