"""The forecast on three outlets and two titles, with results worked out by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kioskflow.functions.orders import round_order_quantity
from kioskflow.operators.retail.deliveries import get_complete_deliveries
from kioskflow.operators.retail.forecast import (
    Forecast,
    find_busiest_region,
    limit_to_outlet_capacity,
)
from kioskflow.operators.retail.purchasing import allocate_short_supply
from kioskflow.periods import history_window
from kioskflow.rules import ForecastRules
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    collect_tuples,
    settings,
    create_tables,
)

WINDOW = history_window(date(2019, 7, 20))

SOLD_OUT_BOOKING = (1, 1, 10, 101, "2019-04-01", 10, -10, 50, 1)
LOCKED_OUTLET_BOOKING = (1, 3, 20, 201, "2019-04-01", 5, -3, 200, 1)
OLD_UNCONFIRMED_BOOKING = (1, 1, 10, 101, "2018-01-01", 1, -1, 100, 0)
AFTER_WINDOW_BOOKING = (1, 2, 20, 201, "2019-06-15", 9, -9, 200, 1)
LEDGER = [
    SOLD_OUT_BOOKING,
    (1, 1, 10, 102, "2019-05-01", 10, -2, 50, 1),
    (1, 2, 10, 101, "2019-04-01", 10, -7, 50, 1),
    (1, 1, 20, 201, "2019-04-01", 5, -1, 200, 1),
    LOCKED_OUTLET_BOOKING,
    OLD_UNCONFIRMED_BOOKING,
    AFTER_WINDOW_BOOKING,
]
DAILY_PLAN = [
    (1, 1, 1, 1, 101, "2019-04-01"),
    (1, 1, 1, 1, 102, "2019-05-01"),
    (2, 2, 2, 0, 102, "2019-06-01"),
]
MONTHLY_PLAN = [
    (1, 1, 1, 1, 201, f"2019-{day}") for day in ("03-20", "04-01", "05-01", "06-01")
]
INPUTS = {
    "families": [(10, "Daily"), (20, "Monthly")],
    "issues": [(101, None, 10), (102, None, 10), (201, None, 20)],
    "outlets": [(1, "A", 0, 1), (2, "B", 0, 2), (3, "C", 1, 2)],
    "planned_supplies": DAILY_PLAN + MONTHLY_PLAN,
    "retail_ledger": LEDGER,
}


def build_forecast(spark, rules=ForecastRules(), region_id=None, **changed):
    return Forecast(create_tables(spark, **INPUTS | changed), WINDOW, rules, region_id)


def test_whole_forecast(spark):
    ranked = build_forecast(spark).ranked()

    assert_same_rows(
        ranked.drop("region_id", "outlet_id", "family_id", "max_families"),
        [
            (1, 1, 1, "A", "Daily", 100.0, 20.0, 14.0, 2.0, 2, 0.678788, 10.0, 10),
            (2, 2, 1, "A", "Monthly", 200.0, 5.0, 1.0, 1.0, 4, 0.321212, 0.357143, 0),
            (3, 1, 1, "B", "Daily", 100.0, 10.0, 7.0, 1.0, 2, 1.0, 5.0, 5),
            (4, 2, 2, "B", "Monthly", 200.0, 5.0, 2.0, 1.0, 4, 0.289583, 0.178571, 1),
        ],
        tolerance=1e-6,
    )
    assert_same_rows(
        limit_to_outlet_capacity(ranked).select("row_no"), [(1,), (3,), (4,)]
    )


def test_cold_start_is_higher_without_the_locked_outlet(spark):
    ledger = [booking for booking in LEDGER if booking != LOCKED_OUTLET_BOOKING]
    cold = build_forecast(spark, retail_ledger=ledger).report().where("zone = 2")
    assert_same_rows(
        cold.select("raw_order", "score"), [(0.357143, 0.321212)], tolerance=1e-6
    )


def test_title_without_a_plan_gets_no_order_and_fails_nothing(spark):
    orders = build_forecast(spark, planned_supplies=DAILY_PLAN).orders()
    assert_same_rows(
        orders.select("outlet_id", "family_id", "order_qty"),
        [(1, 10, 10), (2, 10, 5), (1, 20, None), (2, 20, None)],
    )


def test_namesakes_share_a_ranking_in_which_null_scores_come_last(spark):
    unpriced = [(*row[:7], None if row[2] == 10 else row[7], row[8]) for row in LEDGER]
    namesakes = [(1, "a "), (2, "A"), (3, "C", 1)]

    ranked = build_forecast(spark, retail_ledger=unpriced, outlets=namesakes).ranked()

    assert_same_rows(
        ranked.select("outlet_rank", "outlet_id", "family_id", F.col("score").isNull()),
        [(1, 2, 20, False), (2, 1, 20, False), (3, 2, 10, False), (4, 1, 10, True)],
    )


def test_regions_do_not_affect_each_other(spark):
    elsewhere = [
        (2, 1, 10, 101, "2019-04-01", 90, -80, 999, 1),
        (2, 2, 20, *SOLD_OUT_BOOKING[3:]),
    ]
    ledger = LEDGER + elsewhere
    alone = collect_tuples(build_forecast(spark).report())

    national = build_forecast(spark, retail_ledger=ledger).report()

    assert_same_rows(national.where("region_id = 1"), alone)
    assert_same_rows(
        build_forecast(spark, region_id=1, retail_ledger=ledger).report(), alone
    )


def test_rules_can_be_changed(spark):
    rules = ForecastRules(sellout_uplift=Decimal("1.25"), sell_through=0.5)
    orders = (
        build_forecast(spark, rules).orders().where("outlet_id = 1 AND family_id = 10")
    )
    assert_same_rows(orders.select("raw_order", "order_qty"), [(14.5, 15)])


def test_uplift_is_judged_on_the_netted_delivery(spark):
    bookings = [
        (1, 10, -10),
        (2, 10, -9),
        (3, 0, 0),
        (4, None, -5),
        (5, 10, None),
        (5, None, -10),
    ]
    bookings += [(6, 10, -10), (6, 0, 1)]
    ledger = [
        (1, 1, 1, item, "2019-04-01", *copies, 1, 1) for item, *copies in bookings
    ]

    deliveries = get_complete_deliveries(create_df(spark, "retail_ledger", ledger))

    assert dict(collect_tuples(deliveries, "item_id", "demand")) == {
        1: 12,
        2: 9,
        3: 0,
        4: 5,
        5: 12,
        6: 9,
    }


@pytest.mark.parametrize(
    ("cold_start", "expected"),
    [(False, [0, 0, 0, 0, 1, 1, 3, -1, None]), (True, [0, 1, 1, 1, 1, 1, 3, -1, None])],
)
def test_rounding_of_orders(spark, cold_start, expected):
    raw = [0.15, 0.16, 0.4, 8.4 / 0.7 / 30, 0.41, 1.49, 2.5, -0.5, None]
    order = round_order_quantity(F.col("raw"), F.lit(cold_start), ForecastRules())
    rounded = create_df(spark, "n int, raw double", enumerate(raw)).select("n", order)
    assert_same_rows(rounded, list(enumerate(expected)))


def test_busiest_region_ignores_nulls_and_takes_the_lowest_on_a_tie(spark):
    regions = [(None,), (None,), (None,), (7,), (7,), (5,), (5,), (1,)]
    assert find_busiest_region(create_df(spark, "retail_ledger", regions)) == 5
    assert find_busiest_region(create_df(spark, "retail_ledger", [(None,)])) is None


ORDERS_SCHEMA = "region_id bigint, outlet_id bigint, family_id bigint, order_qty bigint"


def test_left_over_copies_go_to_the_largest_remainders_then_the_lowest_outlet(spark):
    huge = 10**15
    orders = [
        (2, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 3, 1, 1),
        (1, 4, 1, 0),
        (1, 1, 2, huge),
        (1, 2, 2, 3),
    ]

    allocated = allocate_short_supply(
        create_df(spark, ORDERS_SCHEMA, orders), Fraction(4, 5)
    )

    assert_same_rows(
        allocated.select("family_id", "outlet_id", "allocated"),
        [(1, 1, 1), (1, 2, 1), (1, 3, 0), (2, 1, huge * 4 // 5), (2, 2, 2)],
    )


def test_coverage_is_a_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        allocate_short_supply(create_df(spark, ORDERS_SCHEMA, []), Fraction(6, 5))


def test_a_third_of_the_outlets_under_one_name_stay_spread_and_rank_alike(
    spark, monkeypatch
):
    outlets = [(n, None if n % 3 == 0 else f"{n // 2:03}", 0, 1) for n in range(300)]
    ledger = [
        (1, n, 10 + n % 2 * 10, 101, "2019-04-01", 99, -(n % 7), 50, 1)
        for n in range(300)
    ]
    forecast = build_forecast(spark, outlets=outlets, retail_ledger=ledger)
    in_one_task = collect_tuples(forecast.ranked())
    for limit in ("NAMESAKES_PER_TASK", "NAMES_PER_TASK"):
        monkeypatch.setattr(f"kioskflow.operators.retail.forecast.{limit}", 10)

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}):
        spread = collect_tuples(
            forecast.ranked().withColumn("task", F.spark_partition_id())
        )

    assert_same_rows([row[:-1] for row in spread], in_one_task)
    assert sorted(row[1] for row in spread) == list(range(1, 601))
    assert max(Counter(row[-1] for row in spread if row[4] is None).values()) < 200 / 3
