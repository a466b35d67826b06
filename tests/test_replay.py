from datetime import date

from kioskflow.operators.retail.replay import replay_orders
from kioskflow.periods import add_months
from tests.support import collect_tuples, list_scratch_tables, create_tables


def test_low_orders_censor_demand_observed_by_later_runs(spark):
    """Replay one outlet with a monthly issue whose demand jumps from 7 to 100 as the replay starts."""
    months = [
        (n, str(add_months(date(2023, 12, 1), n, day_of_month=25))) for n in range(10)
    ]
    tables = create_tables(
        spark,
        issues=[(month, None, 1) for month, _ in months],
        planned_supplies=[
            (1, 1, 1, 1, month, supply_date) for month, supply_date in months
        ],
        retail_ledger=[
            (1, 1, 1, n, supply_date, 500, -7 if n < 4 else -100, 9, 1)
            for n, supply_date in months
        ],
    )
    scratch_before = list_scratch_tables(spark)

    result = replay_orders(tables, date(2024, 4, 20), runs=6).orderBy("run_date")

    # The first order is 7 / 0.7 = 10 copies, which sell out, so demand is estimated at 12. Later
    # windows contain (7, 7, 12), (7, 12, 12), (12, 12, 14.4) and (12, 14.4, 18).
    expected_orders = [10, 10, 12, 15, 18, 21]
    assert collect_tuples(result, "received", "sold", "lost") == [
        (n, n, 100 - n) for n in expected_orders
    ]
    assert len(list_scratch_tables(spark) - scratch_before) == 1
