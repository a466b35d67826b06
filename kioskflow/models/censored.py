"""Estimate demand from sales that are right-censored by sell-outs."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.models.solvers import fit_censored_poisson_rates
from kioskflow.operators.retail.deliveries import PAIR_KEYS


def _estimate_mle_rate(*columns: Column) -> Column:
    @F.pandas_udf("double")
    def fit_rates(
        uncensored_sales: pd.Series,
        uncensored_counts: pd.Series,
        stock_levels: pd.Series,
        sellout_counts: pd.Series,
    ) -> pd.Series:
        rates = pd.Series(np.nan, index=uncensored_sales.index)
        has_uncensored = uncensored_counts > 0
        if has_uncensored.any():
            rates[has_uncensored] = fit_censored_poisson_rates(
                uncensored_sales[has_uncensored].to_numpy(float),
                uncensored_counts[has_uncensored].to_numpy(float),
                group=np.repeat(
                    np.arange(has_uncensored.sum()),
                    stock_levels[has_uncensored].map(len),
                ),
                stock=np.concatenate(stock_levels[has_uncensored].to_list()),
                times=np.concatenate(sellout_counts[has_uncensored].to_list()),
            )
        return rates

    return fit_rates(*columns)


def estimate_demand_rates(deliveries: DataFrame) -> DataFrame:
    """Return the maximum-likelihood Poisson demand rate for each outlet and title.

    A sell-out gives only a lower bound on demand, so the rate is null if every delivery sold out.
    Spark first aggregates each history, however long, to its sufficient statistics: two sums, plus
    one count per stock level that sold out. Only these are passed to the solver.
    """
    received = F.col("received").cast("long")
    sold = F.col("sold").cast("long")
    is_integral = (F.col("received") == received) & (F.col("sold") == sold)
    stock_level_stats = (
        deliveries.where(is_integral & (received >= 1) & (sold >= 0))
        .groupBy(
            *PAIR_KEYS, F.when(received <= sold, received.cast("double")).alias("stock")
        )
        .agg(
            F.count("*").alias("times"), F.sum(F.least(sold, received)).alias("copies")
        )
    )
    is_sellout = F.col("stock").isNotNull()
    delivery_count = F.col("times")
    copies_sold = F.col("copies")
    pair_stats = stock_level_stats.groupBy(*PAIR_KEYS).agg(
        F.sum(delivery_count).alias("deliveries"),
        F.sum(F.when(is_sellout, delivery_count).otherwise(0)).alias("sellouts"),
        (F.sum(copies_sold) / F.sum(delivery_count)).alias("mean_sold"),
        F.sum(F.when(is_sellout, 0).otherwise(copies_sold)).alias("visible_copies"),
        F.collect_list(F.when(is_sellout, F.struct("stock", "times"))).alias("levels"),
    )
    mle_rate = _estimate_mle_rate(
        F.col("visible_copies"),
        F.col("deliveries") - F.col("sellouts"),
        F.col("levels.stock"),
        F.col("levels.times"),
    )
    rate = F.when(F.col("sellouts") == 0, F.col("mean_sold")).otherwise(mle_rate)
    return pair_stats.select(
        *PAIR_KEYS, "deliveries", "sellouts", "mean_sold", rate.alias("demand_rate")
    )
