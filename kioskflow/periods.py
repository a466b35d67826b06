"""Time ranges used to filter the input rows of a forecast or a report.

A `Period` filters rows for a single run. A `PeriodSeries` filters them for several runs at once and
labels each row with its run, so the inputs are scanned only once regardless of the number of runs.
Operators accept either and add `period.keys` to their grouping and join keys.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import CYCLE_START_DAY, timestamp_ntz_lit
from kioskflow.sources.schemas import MONTH_PARTITION_COLUMNS

HISTORY_MONTHS = 3
HISTORY_LAG_MONTHS = 4


def add_months(base_date: date, months: int, *, day_of_month: int = 1) -> date:
    """Shift `base_date` by `months` months and set its day to `day_of_month`."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, day_of_month)


@dataclass(frozen=True)
class Period:
    """A time range from `begin` to `end`, in timezone-naive local time."""

    begin: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.begin:
            raise ValueError(
                f"The period ends at {self.end}, before it begins at {self.begin}"
            )

    def __str__(self) -> str:
        return f"{self.begin.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def fromisoformat(cls, interval: str) -> "Period":
        """Parse two slash-separated ISO dates or timestamps, such as `2024-01-01/2024-04-01`."""
        begin, end = interval.split("/")
        return cls(datetime.fromisoformat(begin), datetime.fromisoformat(end))

    @classmethod
    def of_months(cls, start_date: date, months: int = 1) -> "Period":
        """Create a period of `months` months that starts at midnight on `start_date`."""
        end_date = add_months(start_date, months, day_of_month=start_date.day)
        return cls(
            datetime.combine(start_date, time()), datetime.combine(end_date, time())
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a run. Empty, because there is only one run."""
        return []

    @property
    def span(self) -> "Period":
        return self

    def start(self) -> Column:
        """Return the period's start timestamp as a literal column."""
        return timestamp_ntz_lit(self.begin)

    def holds(
        self, column: str, *, include_end: bool = False, lookback_days: int = 0
    ) -> Column:
        """Return a predicate that is true if `column` is within the period or its lookback."""
        timestamp = F.col(column)
        end = timestamp_ntz_lit(self.end)
        lower_bound = timestamp_ntz_lit(self.begin - timedelta(days=lookback_days))
        return (timestamp >= lower_bound) & (
            timestamp <= end if include_end else timestamp < end
        )

    def select(self, rows: DataFrame, column: str, **bounds) -> DataFrame:
        """Filter rows by the `holds` predicate, pruning month partitions outside the range."""
        partition_column = MONTH_PARTITION_COLUMNS.get(column)
        if partition_column in rows.columns:
            lower_bound = self.begin - timedelta(days=bounds.get("lookback_days", 0))
            rows = rows.where(
                F.col(partition_column).between(
                    add_months(lower_bound, 0), self.end.date()
                )
            )
        return rows.where(self.holds(column, **bounds))


@dataclass(frozen=True)
class PeriodSeries:
    """A set of possibly overlapping periods, keyed by their value in the `label` column."""

    label: str
    periods: Mapping[int | date, Period]

    def __post_init__(self) -> None:
        if not self.periods:
            raise ValueError("A series needs at least one period")

    @classmethod
    def of_months(cls, start_dates: Iterable[date]) -> "PeriodSeries":
        return cls("month_start", {day: Period.of_months(day) for day in start_dates})

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a run."""
        return [self.label]

    @property
    def span(self) -> Period:
        """The shortest period that covers the series."""
        periods = self.periods.values()
        return Period(min(p.begin for p in periods), max(p.end for p in periods))

    def start(self) -> Column:
        """Return the start timestamp of each row's period, based on its label."""
        label = F.col(self.label)
        return F.coalesce(
            *(F.when(label == key, p.start()) for key, p in self.periods.items())
        )

    def select(self, rows: DataFrame, column: str, **bounds) -> DataFrame:
        """Explode each row into one row per matching period, with that period's label."""
        labels = [
            F.when(p.holds(column, **bounds), F.lit(key))
            for key, p in self.periods.items()
        ]
        return (
            self.span.select(rows, column, **bounds)
            .withColumn(self.label, F.explode(F.array(*labels)))
            .where(F.col(self.label).isNotNull())
        )


Periods = Period | PeriodSeries


def history_window(
    run_date: date, shift: int = 0, *, legacy_year: bool = False
) -> Period:
    """Return the three-month sales history window for a forecast run on `run_date`.

    The window starts on the 15th of the month `4 + shift` months back. With `legacy_year`, its year
    is taken from the date three months back instead. That is one year too late whenever the two
    dates straddle a year boundary, so the option exists only to reproduce legacy forecasts.
    """
    start_date = add_months(
        run_date, -HISTORY_LAG_MONTHS - shift, day_of_month=CYCLE_START_DAY
    )
    if legacy_year:
        start_date = start_date.replace(year=add_months(run_date, -HISTORY_MONTHS).year)
    return Period.of_months(start_date, HISTORY_MONTHS)


def shifted_windows(run_date: date, shifts: Iterable[int]) -> PeriodSeries:
    """Return one history window per shift for `run_date`, labelled by the `shift` column."""
    return PeriodSeries(
        "shift", {shift: history_window(run_date, shift) for shift in shifts}
    )
