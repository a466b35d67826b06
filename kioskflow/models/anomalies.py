"""Detect bookings with an anomalous quantity or price.

A single mistyped quantity inflates an outlet's order, and a single mistyped price can permanently
become the title's price, since the forecast uses the maximum. Values are compared on a log scale,
where a misplaced digit has the same effect for small and large outlets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.estimates import approx_quantiles
from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import DELIVERY_KEYS
from kioskflow.sources.workspace import tabulate

BOOKING_KEYS = [*DELIVERY_KEYS, "booked_ts"]
REGION_TITLE_KEYS = ["region_id", "family_id"]
OUTLET_MEASURE_KEYS = ["outlet_id", "measure"]
PAIR_MEASURE_KEYS = ["outlet_id", "family_id", "measure"]

# Spreads are standard deviations on the log scale. The prior has the weight of a few of an outlet's
# own bookings. The minimums stop a zero-variance history from making every small change an anomaly.
PRIOR_QUANTITY_SPREAD = 0.4
PRIOR_SPREAD_WEIGHT = 10
MIN_QUANTITY_SPREAD = 0.25
MIN_PRICE_SPREAD = 0.1

# Typical deviation of a title's log quantity at an outlet from that outlet's overall level.
CROSS_TITLE_SPREAD = 0.8

# Log quantities are binned at this width. Values more than `GROSS_OUTLIER_BINS` above their
# outlet-title median (about 8x) are excluded from all baselines, as they would otherwise inflate
# the spread and mask themselves.
LOG_BIN_WIDTH = 0.1
GROSS_OUTLIER_BINS = 21

# Minimum number of prices a title needs in a region to use a regional baseline.
MIN_REGIONAL_PRICES = 20

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def detect_booking_anomalies(ledger: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Return one row per booking and `measure` over `threshold` standard deviations from its baseline.

    The measure is `received`, `sold_signed` or `retail_price`. `expected` is the baseline magnitude
    for the `observed` value, and `score` is the signed z-score on the log scale.
    """
    columns = [*BOOKING_KEYS, "measure", "observed", "expected", "score"]
    quantity_outliers = _detect_quantity_outliers(ledger, threshold).select(*columns)
    return quantity_outliers.unionByName(
        _detect_price_outliers(ledger, threshold).select(*columns)
    )


def _log_magnitude() -> Column:
    return F.log1p(F.abs("observed"))


def _anomaly_score_columns(norm: Column, spread: Column) -> dict[str, Column]:
    return {"expected": F.expm1(norm), "score": (_log_magnitude() - norm) / spread}


def _detect_price_outliers(ledger: DataFrame, threshold: float) -> DataFrame:
    """Return prices far from the title's regional median, falling back to its national median."""
    prices = ledger.where(all_not_null("family_id", "retail_price")).select(
        *BOOKING_KEYS,
        F.lit("retail_price").alias("measure"),
        F.col("retail_price").alias("observed"),
    )
    quartiles = F.struct(
        *approx_quantiles(_log_magnitude(), low=0.25, norm=0.5, high=0.75)
    ).alias("quartiles")
    price_stats = tabulate(
        prices.groupingSets([REGION_TITLE_KEYS, ["family_id"]], *REGION_TITLE_KEYS).agg(
            quartiles, F.count("*").alias("prices"), F.grouping_id().alias("wide")
        )
    )
    national_stats = price_stats.where("wide > 0").select(
        "family_id", F.col("quartiles").alias("national")
    )
    baseline_quartiles = F.coalesce(
        F.when(F.col("prices") >= MIN_REGIONAL_PRICES, F.col("quartiles")), "national"
    )
    spread = F.greatest(
        (baseline_quartiles["high"] - baseline_quartiles["low"]) / IQR_PER_STDDEV,
        F.lit(MIN_PRICE_SPREAD),
    )
    baselines = lookup(
        price_stats.where("wide = 0"), national_stats, "family_id"
    ).select(
        *REGION_TITLE_KEYS,
        baseline_quartiles["norm"].alias("norm"),
        spread.alias("spread"),
    )
    return (
        lookup(
            prices,
            tabulate(baselines),
            REGION_TITLE_KEYS,
            match_nulls=True,
            hot_in=ledger,
        )
        .withColumns(_anomaly_score_columns(F.col("norm"), F.col("spread")))
        .where(F.abs("score") > threshold)
    )


def _log_bin() -> Column:
    return F.floor(_log_magnitude() / LOG_BIN_WIDTH)


def _detect_quantity_outliers(ledger: DataFrame, threshold: float) -> DataFrame:
    """Return quantities far above the outlet-title baseline, which shrinks towards the outlet's level.

    Small corrections and weak sales are common, so low values are not flagged. A null outlet or
    title is treated as a group of its own.
    """
    measures = [
        F.col(name).cast("double").alias(name) for name in ("received", "sold_signed")
    ]
    quantities = ledger.unpivot(BOOKING_KEYS, measures, "measure", "observed").where(
        "observed <> 0"
    )
    # Leave-one-out: exclude each booking from its own baseline. A small sample widens the spread.
    in_baseline = (_log_bin() <= F.col("ceiling")).cast("int")
    prior_weight = F.col("noise") / CROSS_TITLE_SPREAD**2
    effective_count = F.col("bookings") - in_baseline + prior_weight
    score_columns = _anomaly_score_columns(
        norm=(
            F.col("total")
            - in_baseline * _log_magnitude()
            + prior_weight * F.col("outlet_level")
        )
        / effective_count,
        spread=F.sqrt(F.col("noise") * (1 + 1 / effective_count)),
    )
    is_outlier = score_columns["score"] > threshold

    # Score individual bookings only for outlet-title pairs whose largest values are outliers.
    pair_maxima = _compute_quantity_baselines(quantities).withColumn(
        "observed", F.explode("largest")
    )
    candidate_pairs = tabulate(
        pair_maxima.where(is_outlier).drop("observed", "largest").distinct()
    )
    candidate_bookings = lookup(
        quantities,
        candidate_pairs,
        PAIR_MEASURE_KEYS,
        "inner",
        match_nulls=True,
        hot_in=ledger,
    )
    return candidate_bookings.where(is_outlier).withColumns(score_columns)


def _compute_quantity_baselines(quantities: DataFrame) -> DataFrame:
    """Return the booking count and sum of log quantities up to each outlet-title pair's `ceiling`.

    Each row also has the outlet's median level and pooled variance. `largest` holds the pair's
    maximum up to the ceiling and its overall maximum.
    """
    histogram = quantities.groupBy(*PAIR_MEASURE_KEYS, _log_bin().alias("step")).agg(
        F.count("*").alias("bookings"),
        F.sum(_log_magnitude()).alias("total"),
        F.sum(_log_magnitude() ** 2).alias("squares"),
        F.max(F.abs("observed")).alias("observed"),
    )
    pair_window = Window.partitionBy(*PAIR_MEASURE_KEYS)
    bookings = F.col("bookings")
    bin_index = F.col("step")
    in_upper_half = 2 * F.sum(bookings).over(pair_window.orderBy(bin_index)) >= F.sum(
        bookings
    ).over(pair_window)

    def mask_outliers(name: str) -> Column:
        return F.when(bin_index <= F.col("ceiling"), F.col(name))

    pair_stats = tabulate(
        histogram.withColumn("upper_step", F.when(in_upper_half, bin_index))
        .withColumn(
            "ceiling", F.min("upper_step").over(pair_window) + GROSS_OUTLIER_BINS
        )
        .groupBy(*PAIR_MEASURE_KEYS, "ceiling")
        .agg(
            *(
                F.sum(mask_outliers(name)).alias(name)
                for name in ("bookings", "total", "squares")
            ),
            F.array(F.max(mask_outliers("observed")), F.max("observed")).alias(
                "largest"
            ),
        )
    )
    sum_squared_deviations = F.sum(F.col("squares") - F.col("total") ** 2 / bookings)
    smoothed_sum_squares = (
        sum_squared_deviations + PRIOR_SPREAD_WEIGHT * PRIOR_QUANTITY_SPREAD**2
    )
    pooled_variance = smoothed_sum_squares / (F.sum(bookings - 1) + PRIOR_SPREAD_WEIGHT)
    outlet_stats = pair_stats.groupBy(*OUTLET_MEASURE_KEYS).agg(
        *approx_quantiles(F.col("total") / bookings, outlet_level=0.5),
        F.greatest(pooled_variance, F.lit(MIN_QUANTITY_SPREAD**2)).alias("noise"),
    )
    return lookup(pair_stats, outlet_stats, OUTLET_MEASURE_KEYS, match_nulls=True)
