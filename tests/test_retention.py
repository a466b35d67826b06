"""Test that superseded forecast runs are deleted and their orders kept, even if a publish is interrupted."""

import shutil
from datetime import date
from unittest.mock import patch

import pytest

from kioskflow.operators.retail.forecast import Forecast
from kioskflow.operators.retail.retention import RetainedForecast
from kioskflow.plans.forecast import forecast_retention
from kioskflow.sources import catalog
from kioskflow.sources.workspace import tabulate
from tests.support import (
    assert_same_rows,
    create_df,
    plans_run,
    list_scratch_tables,
    stop_at_commit,
    create_tables,
)

MAY, JUNE, JULY, AUGUST = (date(2024, month, 20) for month in range(5, 9))

# Order quantity by family_id for each run date.
RUNS = {
    MAY: {1: 5, 2: 3, 3: 0, 4: -1},
    JUNE: {1: 5, 2: 4, 3: None},
    JULY: {},
    AUGUST: {1: 5},
}
EXPECTED_HISTORY = [
    (1, MAY, JULY, 5),
    (1, AUGUST, None, 5),
    (2, MAY, JUNE, 3),
    (2, JUNE, JULY, 4),
    (4, MAY, JUNE, -1),
]


@pytest.fixture
def retained(spark, tmp_path) -> RetainedForecast:
    return RetainedForecast(spark, "kept_orders", str(tmp_path))


@pytest.fixture
def publish(spark, retained):
    def publish_run(run_date: date) -> None:
        schema = "region_id long, outlet_id long, family_id long, order_qty long"
        orders_df = create_df(
            spark, schema, [(1, 1, *order) for order in RUNS[run_date].items()]
        )
        with patch.object(Forecast, "ranked", lambda _: tabulate(orders_df)):
            retained.publish(create_tables(spark), run_date)

    return publish_run


def list_stored_runs(store_dir) -> list:
    return list(store_dir.glob("kept_orders/data/*"))


def test_retains_only_latest_run_and_history(spark, tmp_path, retained, publish):
    scratch_before = list_scratch_tables(spark)
    for run_date in [*RUNS, AUGUST, JUNE]:
        publish(run_date)
        assert (
            len(list_stored_runs(tmp_path)) == 1
            and not list_scratch_tables(spark) - scratch_before
        )

    assert_same_rows(spark.table("kept_orders"), [(1, 1, 1, 5)])
    assert_same_rows(
        retained.history().drop("region_id", "outlet_id"), EXPECTED_HISTORY
    )
    assert len(list(tmp_path.glob("kept_orders_history/data/*/ended_by=*"))) == 3
    for run_date, orders in RUNS.items():
        expected = [(1, 1, family, qty) for family, qty in orders.items() if qty]
        assert_same_rows(retained.orders_on(run_date), expected)


@pytest.mark.parametrize(("commit", "goes_on_with"), [(1, JUNE), (2, JUNE), (2, JULY)])
def test_next_publish_recovers_from_interrupted_publish(
    tmp_path, retained, publish, commit, goes_on_with
):
    publish(MAY)
    with stop_at_commit(commit), pytest.raises(InterruptedError):
        publish(JUNE)
    assert len(list_stored_runs(tmp_path)) == 2

    for run_date in (run_date for run_date in RUNS if run_date >= goes_on_with):
        publish(run_date)

    assert len(list_stored_runs(tmp_path)) == 1
    assert_same_rows(
        retained.history().drop("region_id", "outlet_id"), EXPECTED_HISTORY
    )


def test_stale_view_is_repointed_before_its_run_is_deleted(spark, tmp_path):
    catalog.publish(spark.range(1), "left_behind", str(tmp_path))
    with patch.object(catalog, "_show_as"):
        catalog.publish(spark.range(2), "left_behind", str(tmp_path))
    catalog.free_replaced(spark, "left_behind", str(tmp_path))
    assert spark.table("left_behind").count() == 2


def test_cleanup_preserves_data_from_other_applications(tmp_path, publish):
    publish(MAY)
    (run_dir,) = list_stored_runs(tmp_path)
    other_app_dir = shutil.copytree(
        run_dir, run_dir.with_name("write=of-another-application")
    )
    publish(JUNE)
    assert other_app_dir.exists() and not run_dir.exists()


def test_multiple_runs_scan_ledger_for_prices_once(spark, messy_dir, tmp_path):
    scratch_before = list_scratch_tables(spark)
    with plans_run(spark) as executed_plans:
        forecast_retention(spark, messy_dir, run_dates=[MAY, JUNE], store=str(tmp_path))
    assert sum("max(retail_price" in plan for plan in executed_plans) == 1
    assert not list_scratch_tables(spark) - scratch_before
