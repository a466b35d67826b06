"""Test outlets whose titles do not fit in one column value and are split into buckets (shelves)."""

import pytest

from kioskflow.operators.retail import demand
from kioskflow.operators.retail.forecast import Forecast
from kioskflow.periods import history_window
from kioskflow.plans import forecast, forecast_sql
from kioskflow.plans.defaults import RUN_DATE
from kioskflow.sources.tables import Tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_query_plan,
    run_sql,
    settings,
)


@pytest.fixture(autouse=True)
def small_shelves(monkeypatch):
    monkeypatch.setattr(demand, "TITLES_PER_SHELF", 2)


def test_title_bucketing_does_not_change_forecast(spark, data_dir):
    actual_df = forecast.retail_forecast(spark, data_dir)
    assert_same_rows(actual_df, run_sql(data_dir, forecast_sql.RETAIL_FORECAST))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_grid_is_ranked_without_shuffle_after_title_bucket_join(
    spark, monkeypatch, messy_dir, broadcast_bytes
):
    monkeypatch.setattr("kioskflow.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = Forecast(
            Tables.from_parquet(spark, messy_dir), history_window(RUN_DATE)
        ).ranked()
        plan_lines = get_query_plan(ranked_df).splitlines()
        assert_same_rows(ranked_df, run_sql(messy_dir, forecast_sql.RETAIL_FORECAST))
    join_index = next(
        i for i, line in enumerate(plan_lines) if "Join" in line and "shelf" in line
    )
    assert not any("Exchange" in line for line in plan_lines[:join_index])
