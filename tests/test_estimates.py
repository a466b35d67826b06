"""Validate approximate distinct counts and quantiles against exact counts and sorted values."""

from bisect import bisect_left, bisect_right

import pytest

from kioskflow.functions.estimates import hll_sketch, estimate_distinct_count
from kioskflow.plans import sales, warehouse
from kioskflow.plans.sales_sql import COMPLETE_DELIVERIES
from tests.support import collect_tuples, run_sql


def index_by_key(result, num_key_cols):
    rows = collect_tuples(result)
    values_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(values_by_key) == len(rows) > 0
    return values_by_key


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(1, 0.03 * exact)


def assert_quantiles(estimates, probabilities, sorted_values):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        epsilon = 1e-9 * max(1, abs(estimate))
        left = bisect_left(sorted_values, estimate - epsilon)
        right = bisect_right(sorted_values, estimate + epsilon)
        rank_tolerance = 0.005 * len(sorted_values) + 1
        assert left < right
        assert (
            left + 1 - rank_tolerance
            <= probability * len(sorted_values)
            <= right + rank_tolerance
        )


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate_count(num_rows, partitions):
        values_df = spark.range(0, num_rows, numPartitions=partitions).selectExpr(
            "id % 50000 AS id"
        )
        sketch_df = values_df.agg(hll_sketch("id").alias("sketch"))
        return sketch_df.agg(estimate_distinct_count("sketch")).first()[0]

    assert estimate_count(50_000, partitions=1) == estimate_count(170_000, partitions=9)
    assert_close_count(estimate_count(50_000, partitions=1), 50_000)


def test_approx_family_reach_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT family_id, date_trunc('month', supply_ts)::DATE AS month_start, count(*),
            count(DISTINCT outlet_id)
        FROM retail_ledger
        WHERE ready = 1 AND family_id IS NOT NULL AND outlet_id IS NOT NULL
            AND supply_ts IS NOT NULL
        GROUP BY family_id, ROLLUP (month_start)
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 2)
    actual = index_by_key(sales.approx_family_reach(spark, data_dir), 2)

    assert actual.keys() == expected.keys()
    for key, (booking_count, outlet_count) in expected.items():
        assert actual[key][0] == booking_count
        assert_close_count(actual[key][1], outlet_count)


def test_rolling_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH lines AS (
            SELECT *, sent_ts::DATE AS day FROM sack_lines JOIN shipments USING (shipment_id)
        )
        SELECT d.retail, d.day, count(*), count(DISTINCT item_id), count(DISTINCT manifest_id)
        FROM (SELECT DISTINCT retail, day FROM lines) d
        JOIN lines l ON l.retail IS NOT DISTINCT FROM d.retail AND d.day - l.day BETWEEN 0 AND 27
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 2)
    actual = index_by_key(warehouse.approx_dispatch_distincts(spark, data_dir), 2)

    assert actual.keys() == expected.keys()
    for key, (line_count, item_count, manifest_count) in expected.items():
        assert actual[key][0] == line_count
        assert_close_count(actual[key][1], item_count)
        assert_close_count(actual[key][2], manifest_count)


def test_sack_weight_quantiles_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT channel_type, list(weight ORDER BY weight)
        FROM (
            SELECT channel_type, shipment_id, sack_id, sum(qty * weight_g / 1000) AS weight
            FROM sack_lines JOIN shipments USING (shipment_id) JOIN issues USING (item_id)
            WHERE qty IS NOT NULL AND weight_g IS NOT NULL
            GROUP BY ALL
        )
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 1)
    actual = index_by_key(warehouse.sack_weight_quantiles(spark, data_dir), 1)

    assert actual.keys() == expected.keys()
    for key, (weights,) in expected.items():
        sack_count, max_weight, *estimates = actual[key]
        assert (sack_count, max_weight) == (len(weights), pytest.approx(weights[-1]))
        assert_quantiles(estimates, [0.5, 0.9, 0.99], weights)


def test_sell_through_quantiles_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT family_id, count(*) FILTER (10 * sold < 7 * received),
            list_sort(list(sold / received))
        FROM ({COMPLETE_DELIVERIES})
        WHERE received > 0 AND sold IS NOT NULL
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), 1)
    actual = index_by_key(sales.sell_through_quantiles(spark, data_dir), 1)

    assert actual.keys() == expected.keys()
    for key, (below_target_count, rates) in expected.items():
        assert actual[key][:2] == (len(rates), below_target_count)
        assert_quantiles(actual[key][2:], [0.1, 0.5, 0.9], rates)
