"""Numeric types and null handling shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantities stay exact decimals until division. Demand has an extra decimal place for the uplift.
QUANTITY_TYPE = "decimal(28,6)"
DEMAND_TYPE = "decimal(30,7)"
REPORTED_QUANTITY_TYPE = "decimal(20,2)"


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_for_report(quantity: Column | str) -> Column:
    """Round a quantity half away from zero to two decimal places, for planners' reports."""
    return F.round(quantity, 2).cast(REPORTED_QUANTITY_TYPE)


def round_float_noise(value: Column | str) -> Column:
    """Round away the floating-point error in a double, which depends on summation order.

    Apply this before threshold comparisons or ranking, so that partitioning can't change a result.
    """
    return F.round(value, 9)


def as_long(key: Column) -> Column:
    """Cast an id to long for partitioning or sketching. Out-of-range values wrap around."""
    return F.coalesce(key.try_cast("long"), (key % 2**62).cast("long"))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
