"""Default run dates and reporting periods for the jobs.

No job depends on the system clock, so every run is reproducible.
"""

from datetime import date, datetime

from kioskflow.periods import Period, add_months

RUN_DATE = date(2025, 1, 20)
PREVIOUS_RUN_DATE = date(2024, 12, 20)
RECENT_RUN_DATES = (date(2024, 10, 20), date(2024, 11, 20), PREVIOUS_RUN_DATE, RUN_DATE)

# The earliest run whose history window is covered by the ledger.
FIRST_RUN_DATE = date(2024, 4, 20)

# An earlier run whose orders would have been supplied within the history window of `RUN_DATE`.
BACKTEST_RUN_DATE = date(2024, 9, 10)

PERIOD = Period(begin=datetime(2024, 1, 1), end=datetime(2025, 1, 1))
PERIOD_MONTHS = tuple(add_months(PERIOD.begin, month) for month in range(12))

BOOKING_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1))
