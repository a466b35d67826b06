"""Approximate aggregates that trade a little accuracy for bounded memory per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.functions.numbers import as_long

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def hll_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null ids."""
    return F.hll_sketch_agg(as_long(F.col(column)), HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count of the union of a group's sketches.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the result depend only on the values, regardless of partitioning.
    """
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_quantiles(value: Column | str, **quantiles: float) -> list[Column]:
    """Return named approximate quantiles. They share one summary, so they are monotonic."""
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
