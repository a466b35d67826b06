from datetime import date, datetime

import pytest

from kioskflow.functions.dates import forecast_cycle_start
from kioskflow.periods import Period, PeriodSeries, history_window
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.mark.parametrize(
    ("run_date", "shift", "window"),
    [
        (date(2019, 7, 20), 0, "2019-03-15/2019-06-15"),
        (date(2019, 4, 15), 0, "2018-12-15/2019-03-15"),
        (date(2025, 1, 31), 1, "2024-08-15/2024-11-15"),
        (date(2024, 6, 30), 14, "2022-12-15/2023-03-15"),
    ],
)
def test_history_window(run_date, shift, window):
    assert history_window(run_date, shift) == Period.fromisoformat(window)


@pytest.mark.parametrize("shift", range(12))
def test_legacy_year_is_off_by_one_in_one_more_month_per_shift(shift):
    run_dates = [date(2019, month, 20) for month in range(1, 13)]
    year_offsets = [
        history_window(run_date, shift, legacy_year=True).begin.year
        - history_window(run_date, shift).begin.year
        for run_date in run_dates
    ]
    assert sorted(year_offsets) == [0] * (11 - shift) + [1] * (shift + 1)


def test_period_rejects_end_before_begin():
    with pytest.raises(ValueError, match="before it begins"):
        Period.fromisoformat("2024-02-01/2024-01-01")


def test_period_bounds(spark):
    timestamps = [
        "2019-03-14 23:59:59.997",
        "2019-03-15",
        "2019-06-14 23:59:59.997",
        "2019-06-15",
        None,
    ]
    df = create_df(spark, "n int, at timestamp_ntz", enumerate(timestamps))
    window = history_window(date(2019, 7, 20))

    def select_ids(**bounds):
        return sorted(
            n for (n,) in collect_tuples(window.select(df, "at", **bounds), "n")
        )

    assert select_ids() == [1, 2]
    assert select_ids(include_end=True) == [1, 2, 3]
    assert select_ids(lookback_days=1) == [0, 1, 2]


def test_series_emits_one_row_per_matching_period(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    df = create_df(
        spark, "n int, at timestamp_ntz", enumerate(["2024-02-01", "2024-03-02", None])
    )
    series = PeriodSeries.of_months([january, february])

    result = series.select(df, "at", include_end=True).select(
        "n", "month_start", series.start()
    )

    assert_same_rows(
        result,
        [(0, january, datetime(2024, 1, 1)), (0, february, datetime(2024, 2, 1))],
    )


def test_forecast_cycle_starts_on_most_recent_fifteenth(spark):
    timestamps = [("2024-01-14 23:59:59.997",), ("2024-01-15",), ("2024-03-01",)]
    result = create_df(spark, "at timestamp_ntz", timestamps).select(
        forecast_cycle_start("at")
    )
    assert_same_rows(
        result, [(date(2023, 12, 15),), (date(2024, 1, 15),), (date(2024, 2, 15),)]
    )
