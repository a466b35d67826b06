"""Calendar expressions on wall-clock times. None of them depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of the month on which a forecast cycle, and therefore a history window, starts.
CYCLE_START_DAY = 15


def timestamp_ntz_lit(value: date) -> Column:
    """Return a `timestamp_ntz` literal. Plain `F.lit` would apply the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def forecast_cycle_start(column: str) -> Column:
    """Return the first day of the forecast cycle: the latest 15th on or before the date."""
    offset = CYCLE_START_DAY - 1
    return F.date_add(
        F.trunc(F.date_sub(truncate_to_day(column), offset), "month"), offset
    )
