"""Forecast rules for the score and order quantity of each outlet and title."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.functions.numbers import round_float_noise
from kioskflow.rules import ForecastRules


def blended_score(
    units: Column,
    revenue: Column,
    total_units: Column,
    total_revenue: Column,
    rules: ForecastRules,
) -> Column:
    """Return the weighted mean of a title's unit and revenue shares, or 0 if either total is 0."""
    unit_score = rules.unit_weight * F.try_divide(units, total_units)
    revenue_score = rules.revenue_weight * F.try_divide(revenue, total_revenue)
    return F.when(
        (total_units != 0) & (total_revenue != 0), unit_score + revenue_score
    ).otherwise(0.0)


def raw_order(
    rate: Column, issues_carried: Column, planned_issues: Column, sell_through: Column
) -> Column:
    """Return the unrounded copies to order per issue, or null if the title has no planned issues.

    The rate is grossed up for expected unsold copies, then scaled by the fraction of planned
    issues that the outlet carried.
    """
    return F.try_divide(rate / sell_through, planned_issues) * issues_carried


def round_order_quantity(
    raw_quantity: Column, is_cold_start: Column, rules: ForecastRules
) -> Column:
    """Round an order half away from zero; small demand above a threshold still gets one copy."""
    copies = round_float_noise(raw_quantity)
    threshold = F.when(is_cold_start, rules.trial_copy_above).otherwise(
        rules.one_copy_above
    )
    return (
        F.when((copies > threshold) & (copies < 1), 1)
        .otherwise(F.round(copies))
        .cast("long")
    )
