"""Cold-start demand estimates for titles that an outlet does not carry yet.

The demand rate is modelled as title strength times outlet size. Both effects are estimated from
observed outlet-title pairs: an outlet is compared with others that carry the same titles, and a
title with others sold in the same outlets. The model is fitted in log space, so it targets the
typical outcome and is robust to a single very large booking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import timestamp_ntz_lit
from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import PAIR_KEYS, get_complete_deliveries
from kioskflow.operators.retail.demand import Demand
from kioskflow.periods import Period
from kioskflow.rules import ForecastRules
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import discard, tabulate

# Each effect's grouping key and its shrinkage towards zero, as an equivalent number of pairs.
EFFECTS = {"strength": ("family_id", 0.3), "size": ("outlet_id", 1.0)}

# Rare titles are mostly carried by large outlets, so strength is refitted once sizes are known.
FITTING_ORDER = ["strength", "size", "strength"]

# A rate based on this many issues gets half the weight of one with a long history.
HALF_WEIGHT_ISSUES = 2

# Added to rates before the log transform to avoid log(0).
RATE_OFFSET = 0.5


class RateModel:
    """Model of demand per issue for any outlet and title, fitted on `deliveries`."""

    def __init__(self, deliveries: DataFrame) -> None:
        issue_count = F.count_distinct("item_id")
        rate = F.greatest(F.sum("demand").cast("double") / issue_count, F.lit(0.0))
        pairs = tabulate(
            deliveries.where(all_not_null("demand"))
            .groupBy(*PAIR_KEYS)
            .agg(
                F.log1p(rate / RATE_OFFSET).alias("level"),
                (issue_count / (issue_count + HALF_WEIGHT_ISSUES)).alias("weight"),
            )
        )
        log_rate, weight = F.col("level"), F.col("weight")
        self._usual_level = (
            pairs.agg(F.sum(weight * log_rate) / F.sum(weight)).first()[0] or 0.0
        )
        self._effects: dict[str, DataFrame] = {}
        for name in FITTING_ORDER:
            key, shrinkage = EFFECTS[name]
            if name in self._effects:
                discard(self._effects.pop(name))
            effect = F.sum(weight * (log_rate - F.col("fitted"))) / (
                F.sum(weight) + shrinkage
            )
            self._effects[name] = tabulate(
                self._fitted(pairs).groupBy(key).agg(effect.alias(name))
            )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rate` to `pairs`. Unseen outlets and titles are treated as average."""
        rate = F.greatest(RATE_OFFSET * F.expm1("fitted"), F.lit(0.0))
        return self._fitted(pairs).select(*pairs.columns, rate.alias("predicted_rate"))

    def _fitted(self, pairs: DataFrame) -> DataFrame:
        fitted = F.lit(self._usual_level)
        for name, effects in self._effects.items():
            key, _ = EFFECTS[name]
            pairs = lookup(pairs, effects, key)
            fitted += coalesce_zero(name)
        return pairs.withColumn("fitted", fitted)


def predict_cold_start_rates(
    tables: Tables,
    window: Period,
    outcome_period: Period,
    rules: ForecastRules = ForecastRules(),
) -> DataFrame:
    """Predict rates for the cold-start pairs in `window`, training on all deliveries up to its end.

    For comparison, each row includes the forecast's `fallback_rate` and the `later_rate` observed
    in `outcome_period`.
    """
    training_ledger = tables.retail_ledger.where(
        F.col("supply_ts") < timestamp_ntz_lit(window.end)
    )
    model = RateModel(get_complete_deliveries(training_ledger, rules))

    demand = Demand.of(tables, window, rules)
    fallback_rates = demand.titles().select(*demand.title_keys, "region_rate")
    grid = demand.pair_up(demand.open_outlets(), fallback_rates).where(
        all_not_null(*PAIR_KEYS)
    )
    cold_starts = (
        demand.with_history(grid).where("cold_start").select(*PAIR_KEYS, "region_rate")
    )
    actuals = (
        Demand.of(tables, outcome_period, rules)
        .history()
        .select(*PAIR_KEYS, "outlet_rate")
    )
    renames = {"region_rate": "fallback_rate", "outlet_rate": "later_rate"}
    return model.predict(
        cold_starts.join(actuals, PAIR_KEYS, "left").withColumnsRenamed(renames)
    )
