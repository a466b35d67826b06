"""Factor model of demand as outlet size times title strength, fitted exactly within each region.

Given the strengths, an outlet's size follows from its own total, so only the strengths are solved
for. In each pass, Spark allocates every outlet's total to its titles in proportion to their
strengths and aggregates over groups of outlets with the same best-selling title. The result is a
sparse group-by-title matrix whose size is independent of the number of outlets. One task per region
balances this matrix exactly, which can only improve the outlet-level fit.

Grouping preserves the paths that connect titles, so the number of passes does not grow with path
length, as it would if outlets and titles were rescaled alternately. Every grouping converges to the
same fit, so a region whose matrix would be too large for one task uses coarser groups, at the cost
of more passes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.models.networks import find_connected_components
from kioskflow.models.solvers import (
    compute_balancing_step,
    label_connected_components,
    anderson_extrapolate,
)
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.operators.retail.demand import Demand
from kioskflow.sources.workspace import discard, tabulate

OUTLET_KEYS = ["region_id", "outlet_id"]
TITLE_KEYS = ["region_id", "family_id"]

# Number of hash buckets for outlets with the same best seller. More buckets need fewer passes.
LOTS = 256

# Maximum number of cells in a region's matrix, unless the region has more titles than this.
MAX_CELLS = 2**21


def fit_factor_rates(
    demand: Demand, *, tolerance: float = 1e-10, max_passes: int = 1000
) -> DataFrame:
    """Return the grid with fitted rates that match each outlet's and title's `observed` total.

    A pair is observed if its rate is positive. `fitted_rate` is null where no path of observed
    pairs connects the outlet to the title, because their relative scale is then not identifiable.
    """
    is_observed = F.col("outlet_rate") > 0
    observed = demand.history().where(is_observed).select(*PAIR_KEYS, "outlet_rate")
    titles = tabulate(_initialize_strengths(observed))
    best_seller_pairs = tabulate(_with_best_sellers(observed, titles))
    links = tabulate(
        best_seller_pairs.groupBy(*TITLE_KEYS, "best_seller").agg(
            F.count("*").alias("pairs")
        )
    )
    pairs = tabulate(_grouped(best_seller_pairs, links))
    discard(best_seller_pairs)
    for _ in range(max_passes):
        pending = titles.where(F.col("error") > tolerance)
        if pending.isEmpty():
            break
        converged = titles.where(F.col("error") <= tolerance)
        updated = tabulate(
            _update_strengths(pending, pairs).unionByName(converged).hint("rebalance")
        )
        discard(titles)
        titles = updated
    else:
        raise RuntimeError(f"The factors did not converge in {max_passes} passes")

    components = find_connected_components(
        links, "region_id", "family_id", "best_seller", MAX_CELLS
    )
    sizes = (
        lookup(_with_outlet_sizes(pairs, titles), components, TITLE_KEYS)
        .groupBy(*OUTLET_KEYS)
        .agg(
            F.max("log_size").alias("log_size"),
            F.max("component").alias("outlet_component"),
        )
    )
    strengths = titles.select(*TITLE_KEYS, "log_strength").join(components, TITLE_KEYS)
    grid = demand.filled_grid(
        demand.open_outlets().join(sizes, OUTLET_KEYS, "left"),
        demand.active_titles().join(strengths, TITLE_KEYS, "left"),
    )
    is_connected = F.col("outlet_component") == F.col("component")
    return grid.where(all_not_null(*PAIR_KEYS)).select(
        *PAIR_KEYS,
        F.coalesce(is_observed, F.lit(False)).alias("observed"),
        F.when(is_connected, F.exp(F.col("log_size") + F.col("log_strength"))).alias(
            "fitted_rate"
        ),
    )


def _initialize_strengths(observed: DataFrame) -> DataFrame:
    """Build the initial state per title, with empty histories of iterates (`tried`) and `steps`."""
    empty_array = F.array().cast("array<double>")
    return observed.groupBy(*TITLE_KEYS).agg(
        F.sum("outlet_rate").alias("total"),
        F.log(F.avg("outlet_rate")).alias("log_strength"),
        F.lit(float("inf")).alias("error"),
        empty_array.alias("tried"),
        empty_array.alias("steps"),
    )


def _with_best_sellers(observed: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the pairs with their outlet's total and best seller.

    Window partitions stay small because an outlet has at most one pair per title.
    """
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    return lookup(observed, titles.select(*TITLE_KEYS, "total"), TITLE_KEYS).select(
        *PAIR_KEYS,
        F.sum("outlet_rate").over(outlet_window).alias("outlet_total"),
        F.max(F.struct("total", "family_id"))
        .over(outlet_window)["family_id"]
        .alias("best_seller"),
    )


def _grouped(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each pair the finest `group` that keeps its region's matrix within `MAX_CELLS`.

    A link between a title and a best seller takes one cell per bucket. If even a single bucket
    exceeds the limit, several best sellers share a group, which takes one cell per title.
    """
    num_buckets = F.least(F.floor(MAX_CELLS / F.count("*")), F.lit(LOTS))
    within_limit = F.sum(F.least("pairs", F.lit(LOTS))) <= MAX_CELLS
    region_limits = links.groupBy("region_id").agg(
        F.when(within_limit, LOTS).otherwise(num_buckets).alias("lots"),
        F.greatest(F.floor(MAX_CELLS / F.count_distinct("family_id")), F.lit(1)).alias(
            "groups"
        ),
    )
    salted_key = F.xxhash64("best_seller", F.pmod(F.xxhash64("outlet_id"), "lots"))
    group = F.when(F.col("lots") > 0, salted_key).otherwise(
        F.pmod(F.xxhash64("best_seller"), "groups")
    )
    with_limits = lookup(pairs, tabulate(region_limits), "region_id")
    return with_limits.select(*PAIR_KEYS, "outlet_total", group.alias("group"))


def _with_outlet_sizes(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add the `log_size` that makes each outlet's fitted rates sum to its total."""
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    log_strength = F.col("log_strength")
    relative_total = F.sum(F.exp(log_strength - F.col("top"))).over(outlet_window)
    return (
        lookup(pairs, titles.select(*TITLE_KEYS, log_strength), TITLE_KEYS, "inner")
        .withColumn("top", F.max(log_strength).over(outlet_window))
        .withColumn(
            "log_size", F.log(F.col("outlet_total") / relative_total) - F.col("top")
        )
    )


def _update_strengths(titles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Update `titles` with one pass over their outlets and estimate the remaining `error`."""

    def update_region(
        region_pdf: pd.DataFrame, cells_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        title_idx = pd.Index(region_pdf["family_id"]).get_indexer(
            cells_pdf["family_id"]
        )
        _, first_cell, group_idx, _ = np.unique_all(cells_pdf["group"].to_numpy())
        component = label_connected_components(
            len(region_pdf), title_idx, title_idx[first_cell][group_idx]
        )
        totals = region_pdf["total"].to_numpy()
        current = region_pdf["log_strength"].to_numpy()
        step = compute_balancing_step(
            group_idx, title_idx, cells_pdf["fitted"].to_numpy(), totals, component
        )

        iterates = np.column_stack([np.stack(region_pdf["tried"]), current])
        steps = np.column_stack([np.stack(region_pdf["steps"]), step])
        extrapolated, history_size = anderson_extrapolate(iterates.T, steps.T)
        recent = slice(iterates.shape[1] - history_size, None)
        return region_pdf.assign(
            log_strength=extrapolated,
            error=max(np.ptp(step), np.ptp(extrapolated - current)),
            tried=iterates[:, recent].tolist(),
            steps=steps[:, recent].tolist(),
        )

    cells = (
        _with_outlet_sizes(pairs, titles)
        .groupBy(*TITLE_KEYS, "group")
        .agg(F.sum(F.exp(F.col("log_size") + F.col("log_strength"))).alias("fitted"))
    )
    by_region = titles.groupBy("region_id").cogroup(cells.groupBy("region_id"))
    return by_region.applyInPandas(update_region, titles.schema.toNullable())
