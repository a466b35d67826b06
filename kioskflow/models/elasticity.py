"""Price elasticity of demand per title, controlling for outlet and issue fixed effects.

Log price and demand are each regressed on outlet and issue effects, then the demand residuals are
regressed on the price residuals. Given the issue effects, an outlet effect is just a mean, so only
the issue effects are solved for. The solver runs conjugate gradient over the title's *cells*: its
sums per outlet and issue. A small title is solved within a single task. For a large one, which may
hold a third of all deliveries, each iteration is a distributed Spark pass over its cells.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.models import solvers
from kioskflow.operators.hot_keys import repartition_bounded
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import (
    filter_complete_bookings,
    aggregate_bookings,
    with_demand,
)
from kioskflow.rules import ForecastRules
from kioskflow.sources.workspace import ScratchScope, discard, tabulate

OUTLET = ["family_id", "outlet_id"]
ISSUE = ["family_id", "item_id"]
REGRESSION_COLUMNS = ("log_price", "demand")

# The slope is null if the residual sum of squares of log price is below this threshold.
MIN_VARIATION = 1e-4

# Titles with more cells use the distributed solver, which gives the same results.
CELLS_PER_TASK = 500_000

# Convergence threshold for the squared residual norm, relative to the values' sum of squares.
TOLERANCE = 1e-20
MAX_ITERATIONS = 10_000


def estimate_price_elasticities(
    ledger: DataFrame, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Estimate each title's `slope` of demand on log price, robust standard error and `elasticity`.

    Only deliveries with a positive quantity, a positive price and non-negative demand are used.
    """
    netted = aggregate_bookings(
        filter_complete_bookings(ledger), F.max("retail_price").alias("price")
    )
    valid_deliveries = with_demand(netted, rules.sellout_uplift).where(
        (F.col("received") > 0) & (F.col("demand") >= 0) & (F.col("price") > 0)
    )
    value_cols = F.log("price").alias("log_price"), F.col("demand").cast("double")
    with ScratchScope() as scratch:
        deliveries = tabulate(valid_deliveries.select(*OUTLET, "item_id", *value_cols))
        return scratch.keep(tabulate(_slopes(tabulate(_with_residuals(deliveries)))))


def _with_residuals(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's title, `demand` and residuals (`*_left`) of `REGRESSION_COLUMNS`."""
    with_effects = lookup(
        deliveries, tabulate(_fit_issue_effects(deliveries)), ISSUE, hot_in=deliveries
    )
    adjusted = with_effects.withColumns(
        {f"{v}_net": F.col(v) - F.col(f"{v}_effect") for v in REGRESSION_COLUMNS}
    )
    means = adjusted.groupBy(OUTLET).agg(
        *(F.avg(f"{v}_net").alias(f"{v}_mean") for v in REGRESSION_COLUMNS)
    )
    residuals = (
        (F.col(f"{v}_net") - F.col(f"{v}_mean")).alias(f"{v}_left")
        for v in REGRESSION_COLUMNS
    )
    return lookup(adjusted, means, OUTLET, hot_in=deliveries).select(
        "family_id", "demand", *residuals
    )


def _fit_issue_effects(deliveries: DataFrame) -> DataFrame:
    """Fit the fixed effects that explain each issue's `load`: its total after outlet demeaning."""
    sums = (F.sum(v).alias(v) for v in REGRESSION_COLUMNS)
    repartitioned = repartition_bounded(deliveries, OUTLET, ["item_id"])
    cells = repartitioned.groupBy(*OUTLET, "item_id").agg(
        F.count("*").alias("n"), *sums
    )
    cells = tabulate(
        cells.withColumns(
            {f"{v}_load": _demean_by_outlet(F.col(v)) for v in REGRESSION_COLUMNS}
        )
    )
    large_titles = tabulate(
        cells.groupBy("family_id").count().where(F.col("count") > CELLS_PER_TASK)
    )
    effects = _solved_in_tasks(lookup(cells, large_titles, "family_id", "anti"))
    if large_titles.isEmpty():
        return effects
    return effects.union(
        _solve_conjugate_gradient(
            tabulate(lookup(cells, large_titles, "family_id", "semi"))
        )
    )


def _demean_by_outlet(total: Column) -> Column:
    """Subtract a cell's count-weighted share of the outlet total from its `total`.

    Window partitions stay small because an outlet has at most one cell per issue.
    """
    outlet_window = Window.partitionBy(OUTLET)
    return total - F.col("n") * F.sum(total).over(outlet_window) / F.sum("n").over(
        outlet_window
    )


def _solved_in_tasks(cells: DataFrame) -> DataFrame:
    def solve_title(pdf: pd.DataFrame) -> pd.DataFrame:
        issue_idx, outlet_idx = (
            pd.factorize(pdf[key])[0] for key in ("item_id", "outlet_id")
        )
        effects = pdf.drop_duplicates("item_id")[ISSUE].copy()
        outlet_idx = outlet_idx + len(effects)
        weights = pdf["n"].to_numpy(float)
        for name in REGRESSION_COLUMNS:
            loads = np.bincount(issue_idx, pdf[f"{name}_load"], outlet_idx.max() + 1)
            solution = solvers.potentials(issue_idx, outlet_idx, weights, loads)
            effects[f"{name}_effect"] = solution[: len(effects)]
        return effects

    schema = cells.select(
        *ISSUE, *(F.col(v).alias(f"{v}_effect") for v in REGRESSION_COLUMNS)
    ).schema
    return (
        cells.drop(*REGRESSION_COLUMNS)
        .groupBy("family_id")
        .applyInPandas(solve_title, schema)
    )


def _solve_conjugate_gradient(cells: DataFrame) -> DataFrame:
    """Solve for the issue effects with distributed conjugate gradient.

    Each issue's state holds the estimate (`effect`), residual (`load`) and search direction (`way`).
    """
    n = F.sum("n")

    def init_state(name: str) -> Column:
        residual = F.sum(f"{name}_load")
        scale = F.sum(F.col(name) ** 2 / F.col("n"))
        return _fields(
            effect=F.lit(0.0), load=residual, way=residual / n, scale=scale
        ).alias(name)

    issues = tabulate(
        cells.groupBy(ISSUE).agg(
            n.alias("weight"), *map(init_state, REGRESSION_COLUMNS)
        )
    )
    for _ in range(MAX_ITERATIONS):
        flagged = issues.withColumn(
            "is_open",
            F.greatest(*(_is_unconverged(F.col(v)) for v in REGRESSION_COLUMNS)),
        )
        directions = flagged.where("is_open").select(
            *ISSUE, *(F.col(v).way.alias(v) for v in REGRESSION_COLUMNS)
        )
        directions = tabulate(directions)
        if directions.isEmpty():
            return issues.select(
                *ISSUE,
                *(F.col(v).effect.alias(f"{v}_effect") for v in REGRESSION_COLUMNS),
            )
        matvecs = (
            lookup(
                cells.select(*OUTLET, "item_id", "n"),
                directions,
                ISSUE,
                "inner",
                hot_in=cells,
            )
            .withColumns(
                {
                    v: _demean_by_outlet(F.col("n") * F.col(v))
                    for v in REGRESSION_COLUMNS
                }
            )
            .groupBy(ISSUE)
            .agg(*(F.sum(v).alias(f"{v}_flow") for v in REGRESSION_COLUMNS))
        )
        updated = tabulate(
            reduce(
                _apply_cg_step, REGRESSION_COLUMNS, issues.join(matvecs, ISSUE, "left")
            )
        )
        discard(issues, directions)
        issues = updated
    raise RuntimeError(
        f"The issues' effects did not converge in {MAX_ITERATIONS} passes"
    )


def _apply_cg_step(issues: DataFrame, name: str) -> DataFrame:
    """Apply one conjugate gradient step, given the matrix-vector product in `{name}_flow`."""
    state, matvec = F.col(name), F.col(f"{name}_flow")
    alpha = F.try_divide(
        _squared_residual_norm(state), _sum_over_title(state.way * matvec)
    )
    alpha = F.coalesce(F.when(_is_unconverged(state), alpha), F.lit(0.0))
    effect = state.effect + alpha * state.way
    residual = state.load - alpha * coalesce_zero(matvec)
    beta = coalesce_zero(F.try_divide(_squared_residual_norm(state), F.col("before")))
    return (
        issues.withColumn("before", _squared_residual_norm(state))
        .withColumn(name, state.withField("effect", effect).withField("load", residual))
        .withColumn(
            name,
            state.withField("way", state.load / F.col("weight") + beta * state.way),
        )
        .drop("before", f"{name}_flow")
    )


def _is_unconverged(state: Column) -> Column:
    return _squared_residual_norm(state) > TOLERANCE * _sum_over_title(state.scale)


def _squared_residual_norm(state: Column) -> Column:
    return _sum_over_title(state.load**2 / F.col("weight"))


def _sum_over_title(issue_value: Column) -> Column:
    return F.sum(issue_value).over(Window.partitionBy("family_id"))


def _fields(**values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))


def _slopes(residuals: DataFrame) -> DataFrame:
    price, demand = (F.col(f"{v}_left") for v in REGRESSION_COLUMNS)
    variation = F.sum(price * price)
    slope = F.col("slope")
    error = demand - slope * price

    def divide_by_variation(total: Column) -> Column:
        return F.when(variation >= MIN_VARIATION, total / variation)

    slopes = residuals.groupBy("family_id").agg(
        divide_by_variation(F.sum(price * demand)).alias("slope")
    )
    return (
        lookup(residuals, tabulate(slopes), "family_id", hot_in=residuals)
        .groupBy("family_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.avg("demand").alias("mean_demand"),
            F.max(slope).alias("slope"),
            divide_by_variation(F.sqrt(F.sum((price * error) ** 2))).alias(
                "slope_error"
            ),
        )
        .withColumn("elasticity", F.try_divide(slope, F.col("mean_demand")))
    )
