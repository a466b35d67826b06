"""Models that predict a delivery's sales and sell-out risk from earlier deliveries.

The features are historical aggregates for the delivery's title, outlet and outlet-title pair, plus
its size relative to that pair's typical delivery. Linear models on these few features scale to any
number of outlets and titles, and fall back on the broader aggregates for unseen ones.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import DELIVERY_KEYS
from kioskflow.periods import Period
from kioskflow.rules import ForecastRules
from kioskflow.sources.workspace import materialize, tabulate

HISTORY_KEYS = {
    "title": ["family_id"],
    "outlet": ["outlet_id"],
    "pair": ["outlet_id", "family_id"],
}

# Each mean is smoothed towards the next broader level, whose prior counts as this many deliveries.
BROAD_PRIOR_WEIGHT = 20
PAIR_PRIOR_WEIGHT = 5

# Cauchy loss is minimised by iteratively reweighted least squares (IRLS). It flattens for errors
# beyond about `ERROR_SCALE` copies plus `SHARE_NOISE` of the delivery, so outliers have little effect.
ERROR_SCALE = 3.0
SHARE_NOISE = 0.05
IRLS_ITERATIONS = 3

# Regularise on the original feature scale. An aggregate shared by all deliveries varies only by its
# leave-one-out term, and standardising would amplify that into a copy of the label (target leakage).
REGULARIZATION_PARAMS = {"regParam": 1e-4, "standardization": False}

DEFAULT_SELLOUT_RISK = 0.5


def _clamp_share(share: Column) -> Column:
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def _received_copies() -> Column:
    return F.col("received").cast("double")


def _history_contributions() -> dict[str, Column]:
    """Return a single delivery's contribution to each historical aggregate."""
    sell_through = _clamp_share(F.col("sold").cast("double") / _received_copies())
    return {
        "deliveries": F.lit(1.0),
        "sell_through": sell_through,
        "sellout": F.col("sold_out").cast("double"),
        "copies_sold": sell_through * _received_copies(),
        "log_copies": F.log(_received_copies()),
    }


def _fit_robust_regression(
    examples: DataFrame, initial_share: float
) -> LinearRegressionModel:
    """Fit sell-through by IRLS from `initial_share`, minimising Cauchy loss on errors in copies."""
    estimator = LinearRegression(
        solver="normal", weightCol="weight", **REGULARIZATION_PARAMS
    )
    predicted_share = F.lit(initial_share)
    for _ in range(IRLS_ITERATIONS):
        squared_scale = (ERROR_SCALE / F.col("copies")) ** 2 + SHARE_NOISE**2
        weight = 1 / (squared_scale + (F.col("label") - predicted_share) ** 2)
        model = estimator.fit(examples.withColumn("weight", weight))
        terms = (
            float(coef) * F.col("values")[i]
            for i, coef in enumerate(model.coefficients)
        )
        predicted_share = model.intercept + sum(terms)
    return model


class DeliveryOutcomeModels:
    """Models that train on the deliveries before `period` and predict those within it."""

    def __init__(self, deliveries: DataFrame, period: Period) -> None:
        valid_deliveries = deliveries.where(
            (F.col("received") > 0) & all_not_null("sold")
        )
        self._upcoming = period.select(valid_deliveries, "supply_ts")
        history = valid_deliveries.where(F.col("supply_ts") < period.start())
        self._past = tabulate(
            history.select(*HISTORY_KEYS["pair"], "received", "sold", "sold_out")
        )
        metrics = {
            **_history_contributions(),
            "received": F.col("received"),
            "sold": F.col("sold"),
        }
        sums = [F.sum(name).alias(name) for name in metrics]
        pair_totals = tabulate(
            self._past.withColumns(metrics).groupBy(*HISTORY_KEYS["pair"]).agg(*sums)
        )
        self._records = {
            "pair": pair_totals,
            "outlet": pair_totals.groupBy(*HISTORY_KEYS["outlet"]).agg(*sums),
            "title": pair_totals.groupBy(*HISTORY_KEYS["title"]).agg(*sums),
        }
        self._overall = pair_totals.agg(
            *(
                (F.sum(name) / F.sum("deliveries")).alias(name)
                for name in _history_contributions()
            ),
            (F.sum("sold").cast("double") / F.sum("received").cast("double")).alias(
                "sold_share"
            ),
        ).first()

    def sales(self) -> DataFrame:
        """Return each delivery's `predicted_sold` and a `baseline_sold` at the overall past rate."""
        share = F.lit(ForecastRules.sell_through)
        if self._has_past():
            model = _fit_robust_regression(
                self._examples("sell_through"), self._overall["sell_through"]
            )
            share = _clamp_share(self._linear(model.coefficients, model.intercept))
        return self._with_records(self._upcoming).select(
            *DELIVERY_KEYS,
            "received",
            "sold",
            (_received_copies() * F.lit(self._overall["sold_share"])).alias(
                "baseline_sold"
            ),
            (_received_copies() * share).alias("predicted_sold"),
        )

    def sellout_risk(self) -> DataFrame:
        """Return each delivery's predicted probability of selling out as `risk`."""
        risk = F.lit(
            self._overall["sellout"] if self._has_past() else DEFAULT_SELLOUT_RISK
        )
        if self._has_past() and 0 < self._overall["sellout"] < 1:
            estimator = LogisticRegression(tol=1e-5, **REGULARIZATION_PARAMS)
            model = estimator.fit(self._examples("sellout"))
            risk = 1 / (1 + F.exp(-self._linear(model.coefficients, model.intercept)))
        return self._with_records(self._upcoming).select(
            *DELIVERY_KEYS, "sold_out", risk.alias("risk")
        )

    def _has_past(self) -> bool:
        return self._overall["deliveries"] is not None

    def _with_records(self, deliveries: DataFrame) -> DataFrame:
        for level, aggregates in self._records.items():
            keys = HISTORY_KEYS[level]
            totals = (
                F.col(name).alias(f"{level}_{name}")
                for name in _history_contributions()
            )
            deliveries = lookup(
                deliveries, aggregates.select(*keys, *totals), keys, hot_in=self._past
            )
        return deliveries

    def _features(self, *, in_records: bool) -> list[Column]:
        """Build the feature columns.

        Set `in_records` for deliveries that are included in the aggregates. Their own contribution
        is then subtracted (leave-one-out) to prevent target leakage.
        """
        contributions = _history_contributions()

        def history_total(level: str, name: str) -> Column:
            return coalesce_zero(f"{level}_{name}") - (
                contributions[name] if in_records else 0
            )

        def smoothed_mean(
            level: str, name: str, prior: Column | float, weight: int
        ) -> Column:
            return (history_total(level, name) + weight * prior) / (
                history_total(level, "deliveries") + weight
            )

        def encode_target(target: str) -> list[Column]:
            title = smoothed_mean(
                "title", target, self._overall[target], BROAD_PRIOR_WEIGHT
            )
            outlet = smoothed_mean(
                "outlet", target, self._overall[target], BROAD_PRIOR_WEIGHT
            )
            return [
                title,
                outlet,
                smoothed_mean("pair", target, (title + outlet) / 2, PAIR_PRIOR_WEIGHT),
            ]

        log_size = contributions["log_copies"]
        log_size_ratio = log_size - smoothed_mean("pair", "log_copies", log_size, 1)
        mean_sales = smoothed_mean(
            "pair", "copies_sold", self._overall["sell_through"] * _received_copies(), 1
        )
        return [
            *encode_target("sell_through"),
            *encode_target("sellout"),
            log_size,
            1 / F.sqrt(1 + _received_copies()),
            log_size_ratio,
            F.tanh(2 * log_size_ratio),
            _clamp_share(mean_sales / _received_copies()),
        ]

    def _examples(self, target: str) -> DataFrame:
        examples = self._with_records(self._past).select(
            F.array(*self._features(in_records=True)).alias("values"),
            _history_contributions()[target].alias("label"),
            _received_copies().alias("copies"),
        )
        return materialize(examples).withColumn("features", array_to_vector("values"))

    def _linear(self, weights: Sequence[float], intercept: float) -> Column:
        features = self._features(in_records=False)
        return intercept + sum(
            float(weight) * feature for weight, feature in zip(weights, features)
        )
