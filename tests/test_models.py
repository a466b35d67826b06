"""Test models against brute-force reference implementations or by their accuracy on held-out data."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kioskflow.functions.dates import timestamp_ntz_lit
from kioskflow.models import factors
from kioskflow.models.anomalies import detect_booking_anomalies
from kioskflow.models.censored import estimate_demand_rates
from kioskflow.models.cold_start import predict_cold_start_rates
from kioskflow.models.factors import fit_factor_rates
from kioskflow.models.margins import compute_optimal_orders
from kioskflow.models.networks import find_connected_components
from kioskflow.models.outcomes import DeliveryOutcomeModels
from kioskflow.models.segments import segment_outlets
from kioskflow.operators.retail.deliveries import (
    DELIVERY_KEYS,
    PAIR_KEYS,
    get_complete_deliveries,
)
from kioskflow.operators.retail.demand import Demand
from kioskflow.periods import history_window
from kioskflow.plans import modelling
from kioskflow.plans.defaults import RUN_DATE, BACKTEST_RUN_DATE
from kioskflow.plans.forecast_sql import OUTLET_FAMILY_DEMAND, build_forecast_query
from kioskflow.plans.sales_sql import COMPLETE_DELIVERIES
from kioskflow.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    run_sql,
    create_tables,
)

WINDOW = history_window(RUN_DATE)
BACKTEST_WINDOW = history_window(BACKTEST_RUN_DATE)


def make_bookings(outlet, family, quantities, first_day=WINDOW.begin, price=50):
    """Build one ledger row per (received, sold) pair, on consecutive days."""
    return [
        (
            1,
            outlet,
            family,
            day,
            first_day + timedelta(days=day),
            received,
            -sold,
            price,
            1,
        )
        for day, (received, sold) in enumerate(quantities)
    ]


def perturb_sales_from(ledger, cutoff):
    on_or_after_cutoff = F.col("supply_ts") >= timestamp_ntz_lit(cutoff)
    sales = F.when(on_or_after_cutoff, F.col("sold_signed") * 0).otherwise(
        F.col("sold_signed")
    )
    return ledger.withColumn("sold_signed", sales.cast("decimal(18,6)"))


def reference_mle_rate(quantities):
    """Compute the censored Poisson MLE by bisection on the log-likelihood gradient."""

    def log_pmf(count, rate):
        return count * math.log(rate) - rate - math.lgamma(count + 1)

    def gradient(rate, received, sold):
        if sold < received:
            return sold / rate - 1
        counts = np.arange(
            received, max(received, int(rate)) + 40 + 10 * int(rate**0.5)
        )
        log_probs = np.array([log_pmf(count, rate) for count in counts])
        return (
            np.average(counts, weights=np.exp(log_probs - log_probs.max())) / rate - 1
        )

    if all(sold >= received for received, sold in quantities):
        return None
    low = 0.0
    high = float(sum(received for received, _ in quantities))
    for _ in range(45):
        mid = (low + high) / 2
        is_increasing = sum(gradient(mid, *delivery) for delivery in quantities) > 0
        low, high = (mid, high) if is_increasing else (low, mid)
    return low


def test_censored_rates_match_reference_mle(spark):
    rng = random.Random(3)
    histories = [
        [(5, 5), (3, 4)],
        [(5, 0), (5, 0)],
        [(9, 2), (9, 5)],
        [(1, 0)] + [(1, 1)] * 60,
        [(4, 0), (3000, 3000)],
        [(2000, 1990), (2000, 2000), (1, 1)],
        *(
            [(rng.randint(1, 9), rng.randint(0, 9)) for _ in range(8)]
            for _ in range(15)
        ),
    ]
    ledger = [
        row
        for outlet, quantities in enumerate(histories)
        for row in make_bookings(outlet, 1, quantities)
    ]
    ledger += make_bookings(
        0, 1, [(2.5, 1), (4, 0.5), (0, 0), (3, -1)], datetime(2020, 1, 1)
    )

    result = estimate_demand_rates(
        get_complete_deliveries(create_df(spark, "retail_ledger", ledger))
    )

    expected = [
        (
            outlet,
            len(quantities),
            sum(sold >= received for received, sold in quantities),
            sum(map(min, quantities)) / len(quantities),
            reference_mle_rate(quantities),
        )
        for outlet, quantities in enumerate(histories)
    ]
    assert_same_rows(result.drop("region_id", "family_id"), expected, tolerance=1e-8)


def brute_force_optimal_order(rate, margin, return_loss):
    """Return the optimal order quantity with its expected sales and profit, by exhaustive search."""
    demands = np.arange(int(rate + 20 * rate**0.5) + 50)
    probs = np.exp([n * math.log(rate) - rate - math.lgamma(n + 1) for n in demands])
    sales = np.array([probs @ np.minimum(demands, order_qty) for order_qty in demands])
    profits = margin * sales - return_loss * (demands - sales)
    return int(profits.argmax()), float(sales[profits.argmax()]), float(profits.max())


def test_optimal_orders_maximise_expected_profit(spark):
    rates = {1: 1, 2: 7, 3: 60, 4: 3000}
    ledger = [
        row
        for outlet, rate in rates.items()
        for row in make_bookings(outlet, 1, [(10**4, rate)])
    ]
    ledger += (
        make_bookings(5, 1, [(9, 0)])
        + make_bookings(6, 1, [(9, 9)])
        + make_bookings(7, 1, [(9, 3)])
    )
    ledger += [
        row for family in (2, 3, 4) for row in make_bookings(1, family, [(9, 3)])
    ]
    tables = create_tables(
        spark,
        retail_ledger=ledger,
        outlets=[(7, "locked", 1)],
        issues=[(1, None, 1), (2, None, 1), (3, None, 1), (4, None, 2), (5, None, 3)],
        issue_costs=[(1, 45, 0), (2, 30, 25), (3, 10, None), (4, 50, 0), (5, 30, 30)],
    )

    result = compute_optimal_orders(tables).drop(
        "region_id", "demand_rate", "margin", "return_loss"
    )

    zero_order = (0, 0.0, 0.0)
    null_order = (None, None, None)
    expected = [
        (outlet, 1, *brute_force_optimal_order(rate, 20, 5))
        for outlet, rate in rates.items()
    ]
    expected += [(5, 1, *zero_order), (6, 1, *null_order)]
    expected += [(1, 2, *zero_order), (1, 3, *null_order), (1, 4, *null_order)]
    assert_same_rows(result, expected)


def reference_fitted_rates(region_pdf):
    """Fit one region's rates by iterative proportional fitting on a dense matrix."""
    rates = region_pdf.pivot(
        index="outlet_id", columns="family_id", values="outlet_rate"
    )
    observed = (rates > 0).to_numpy()
    values, family_factors = np.where(observed, rates, 0), np.ones(observed.shape[1])
    for _ in range(3000):
        outlet_factors = values.sum(axis=1) / np.maximum(
            observed @ family_factors, 1e-300
        )
        family_factors = values.sum(axis=0) / np.maximum(
            outlet_factors @ observed, 1e-300
        )
    connected = observed
    for _ in range(6):
        connected = connected @ connected.T @ connected
    return [
        (
            outlet,
            family,
            observed[i, j],
            float(outlet_factors[i] * family_factors[j]) if connected[i, j] else None,
        )
        for i, outlet in enumerate(rates.index)
        for j, family in enumerate(rates.columns)
    ]


def test_factors_match_iterative_proportional_fitting(spark, data_dir):
    demand_query = (
        f"FROM ({OUTLET_FAMILY_DEMAND}) WHERE outlet_id + family_id IS NOT NULL"
    )
    regions = run_sql(data_dir, demand_query).to_pandas().groupby("region_id")
    expected = [
        (region, *row)
        for region, region_pdf in regions
        for row in reference_fitted_rates(region_pdf)
    ]
    assert_same_rows(
        modelling.outlet_family_factors(spark, data_dir), expected, tolerance=1e-8
    )


def build_demand_with_rates(spark, rates):
    ledger = [
        row
        for pair, rate in rates.items()
        for row in make_bookings(*pair, [(10**6, rate)])
    ]
    return Demand.of(create_tables(spark, retail_ledger=ledger), WINDOW)


def test_factors_propagate_only_within_connected_components(spark):
    chain = {(n, n): 1 for n in range(12)} | {(n, n + 1): 2 for n in range(12)}

    result = fit_factor_rates(
        build_demand_with_rates(spark, chain | {(50, 50): 7, (60, 0): 0})
    )

    pairs = product([*range(12), 50, 60], [*range(13), 50])
    expected = dict.fromkeys(pairs) | {(50, 50): 7.0}
    expected |= {(n, m): 2.0 ** (m - n) for n in range(12) for m in range(13)}
    assert_same_rows(
        result.select("outlet_id", "family_id", "fitted_rate"),
        [(*pair, rate) for pair, rate in expected.items()],
    )


def test_factors_converge_quickly_on_long_chain(spark):
    rng, length = random.Random(0), 2100
    outlet_factors, family_factors = (
        [rng.randint(1, 9) for _ in range(length + 1)] for _ in range(2)
    )
    chain = {
        (n, m): outlet_factors[n] * family_factors[m]
        for n in range(length)
        for m in (n, n + 1)
    }

    result = fit_factor_rates(build_demand_with_rates(spark, chain), max_passes=30)

    endpoints = (0, length - 1)
    assert_same_rows(
        result.where(F.col("outlet_id").isin(*endpoints)).select(
            "outlet_id", "family_id", "fitted_rate"
        ),
        [
            (n, m, float(outlet_factors[n] * family_factors[m]))
            for n in endpoints
            for m in range(length + 1)
        ],
    )


def test_factors_are_unchanged_with_fewer_outlet_groups(spark, monkeypatch):
    rates = {
        (n, m): 1 + n * m % 5 for n in range(40) for m in range(n // 2, n // 2 + 3)
    }
    demand = build_demand_with_rates(spark, rates | {(99, 99): 3})
    expected = collect_tuples(fit_factor_rates(demand))
    monkeypatch.setattr("kioskflow.models.factors.LOTS", 1)
    assert_same_rows(fit_factor_rates(demand), expected)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_factor_rates(demand, max_passes=1)


@pytest.mark.parametrize("max_cells", [30, 120])
def test_oversized_region_respects_max_cells_without_changing_factors(
    spark, monkeypatch, max_cells
):
    rng = random.Random(0)
    cell_counts = []
    original_grouped = factors._grouped
    rates = {
        (n, m): rng.randint(1, 9) for n in range(99) for m in rng.sample(range(12), 7)
    }
    demand = build_demand_with_rates(spark, rates | {(99, 98): 3, (99, 99): 1})

    def grouped_spy(*args):
        pairs = original_grouped(*args)
        cell_counts.append(pairs.select("family_id", "group").distinct().count())
        return pairs

    monkeypatch.setattr(factors, "_grouped", grouped_spy)
    expected = collect_tuples(fit_factor_rates(demand))
    monkeypatch.setattr(factors, "MAX_CELLS", max_cells)
    assert_same_rows(fit_factor_rates(demand), expected)
    assert cell_counts[1] <= max_cells < cell_counts[0]


@pytest.mark.parametrize(
    ("kind", "base"), [("bigint", 2**62), ("decimal(19,0)", 10**19 - 99)]
)
def test_finds_connected_components_across_edge_partitions(spark, kind, base):
    dense = [(1, src, dst) for src in range(60) for dst in range(src % 3, src, 3)]
    chain = [(2, src, src + 1) for src in range(9)]
    edges = [
        (graph_id, base + src, base + dst)
        for graph_id, src, dst in [*dense, *chain, (2, 50, 50)]
    ]
    null_and_duplicate_edges = [(1, None, base), (None, base, base + 1), edges[0]]
    edges_df = create_df(
        spark, f"net {kind}, one {kind}, other {kind}", edges + null_and_duplicate_edges
    )

    result = find_connected_components(
        edges_df, "net", "one", "other", links_per_task=10
    )

    expected = [
        *((1, n, n % 3) for n in range(60)),
        *((2, n, 0) for n in range(10)),
        (2, 50, 50),
    ]
    assert_same_rows(
        result,
        [
            (graph_id, base + node, base + min_node)
            for graph_id, node, min_node in expected
        ],
    )
    assert find_connected_components(
        edges_df.limit(0), "net", "one", "other", 10
    ).isEmpty()


def make_steady_ledger(num_outlets: int, num_families: int) -> list:
    """Build deliveries before and within the window, with a fixed sell-through per outlet and family."""
    rng = random.Random(0)

    def make_history(outlet, family, first_day):
        received = [rng.randint(5, 30) for _ in range(20)]
        sell_through = 0.2 + outlet / 20 + family / 20
        return make_bookings(
            outlet,
            family,
            [(qty, round(sell_through * qty)) for qty in received],
            first_day,
        )

    combinations = product(
        range(num_outlets), range(num_families), (datetime(2024, 1, 1), WINDOW.begin)
    )
    return [row for args in combinations for row in make_history(*args)]


def compute_sales_mae(spark, ledger: list) -> float:
    deliveries = get_complete_deliveries(create_df(spark, "retail_ledger", ledger))
    sales = DeliveryOutcomeModels(deliveries, WINDOW).sales()
    return sales.agg(F.avg(F.abs(F.col("predicted_sold") - F.col("sold")))).first()[0]


def test_sales_model_is_robust_to_outlier_delivery(spark):
    ledger = make_steady_ledger(8, 6)
    outlier = make_bookings(99, 9, [(10**9, 0)], datetime(2024, 1, 1))
    assert (
        compute_sales_mae(spark, ledger + outlier)
        < compute_sales_mae(spark, ledger) + 0.1
        < 0.6
    )


def test_sales_model_distinguishes_outlets_with_single_family(spark):
    assert compute_sales_mae(spark, make_steady_ledger(12, 1)) < 0.5


def test_sales_model_outperforms_global_rate_baseline(spark, sample_dir):
    result = modelling.delivery_sales_model(spark, sample_dir).toArrow()

    expected_query = f"""
        WITH usable AS (FROM ({COMPLETE_DELIVERIES}) WHERE received > 0 AND sold IS NOT NULL)
        SELECT {", ".join(DELIVERY_KEYS)}, received, sold,
            received * (SELECT sum(sold) / sum(received) FROM usable WHERE supply_ts < '2024-09-15')
        FROM usable WHERE supply_ts >= '2024-09-15' AND supply_ts < '2024-12-15'
    """
    assert_same_rows(
        result.drop_columns("predicted_sold"), run_sql(sample_dir, expected_query)
    )
    received, sold, baseline, predicted = (
        np.array(collect_tuples(result))[:, -4:].astype(float).T
    )
    assert ((predicted >= 0) & (predicted <= received)).all()
    assert abs(predicted - sold).mean() < 0.9 * abs(baseline - sold).mean()


def test_risk_model_ranks_sellouts_and_is_calibrated(spark, sample_dir):
    result = (
        modelling.sellout_risk_model(spark, sample_dir)
        .select("sold_out", "risk")
        .toPandas()
    )

    num_sellouts = result.sold_out.sum()
    mann_whitney_u = (
        result.risk.rank()[result.sold_out].sum()
        - num_sellouts * (num_sellouts + 1) / 2
    )
    assert result.risk.between(0, 1).all()
    assert mann_whitney_u / (num_sellouts * (len(result) - num_sellouts)) > 0.7
    assert result.risk.mean() == pytest.approx(result.sold_out.mean(), abs=0.05)


def test_delivery_models_have_no_target_leakage(spark, messy_dir):
    def collect_predictions(ledger):
        models = DeliveryOutcomeModels(get_complete_deliveries(ledger), WINDOW)
        joined_df = models.sales().join(models.sellout_risk(), DELIVERY_KEYS)
        return collect_tuples(joined_df, *DELIVERY_KEYS, "predicted_sold", "risk")

    ledger = Tables.from_parquet(spark, messy_dir).retail_ledger
    perturbed_ledger = perturb_sales_from(ledger, WINDOW.begin)
    assert_same_rows(
        collect_predictions(perturbed_ledger),
        collect_predictions(ledger),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("past", "baseline", "risk"),
    [([], None, 0.5), ([(4, 1)], 2.5, 0.0), ([(4, 4), (4, 6)], 12.5, 1.0)],
)
def test_delivery_models_handle_empty_or_minimal_history(spark, past, baseline, risk):
    ledger = make_bookings(1, 1, past, datetime(2024, 1, 1)) + make_bookings(
        2, 2, [(10, 3)]
    )
    models = DeliveryOutcomeModels(
        get_complete_deliveries(create_df(spark, "retail_ledger", ledger)), WINDOW
    )

    sales = models.sales().first()

    assert sales["baseline_sold"] == baseline and 0 <= sales["predicted_sold"] <= 10
    assert models.sellout_risk().first()["risk"] == risk


def test_cold_start_model_outperforms_regional_average(spark, sample_dir):
    result = modelling.cold_start_rate_model(spark, sample_dir).toArrow()

    cold_start_query = build_forecast_query(
        "FROM sized WHERE cold_start AND outlet_id + family_id IS NOT NULL",
        "2024-05-15",
    )
    expected_query = f"""
        SELECT region_id, outlet_id, family_id, region_rate, later.outlet_rate
        FROM ({cold_start_query})
        LEFT JOIN ({OUTLET_FAMILY_DEMAND}) later USING (region_id, outlet_id, family_id)
    """
    assert_same_rows(
        result.drop_columns("predicted_rate"), run_sql(sample_dir, expected_query)
    )
    rates = result.to_pandas()
    assert (np.isfinite(rates.predicted_rate) & (rates.predicted_rate >= 0)).all()
    labelled = rates.dropna()
    mae = (
        labelled[["predicted_rate", "fallback_rate"]]
        .sub(labelled.later_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_rate < 0.8 * mae.fallback_rate


def test_cold_start_model_has_no_lookahead_leakage(spark, messy_dir):
    def collect_predictions(tables):
        return collect_tuples(
            predict_cold_start_rates(tables, BACKTEST_WINDOW, WINDOW),
            *PAIR_KEYS,
            "predicted_rate",
        )

    tables = Tables.from_parquet(spark, messy_dir)
    expected = collect_predictions(tables)
    tables.retail_ledger = perturb_sales_from(tables.retail_ledger, BACKTEST_WINDOW.end)
    assert_same_rows(collect_predictions(tables), expected)


def test_segments_converge_and_reduce_within_cluster_variance(spark, data_dir):
    result = (
        modelling.outlet_segments(spark, data_dir).toPandas().set_index("outlet_id")
    )

    sales_query = """
        SELECT outlet_id, family_id, -sum(sold_signed)::DOUBLE AS sales FROM retail_ledger
        WHERE ready = 1 AND outlet_id + family_id IS NOT NULL GROUP BY ALL HAVING sales > 0
    """
    sales = (
        run_sql(data_dir, sales_query)
        .to_pandas()
        .pivot_table("sales", "outlet_id", "family_id")
    )
    sales_shares = sales.div(sales.sum(axis=1), axis=0).fillna(0)
    result = result.sort_index()
    centroids = sales_shares.groupby(result.segment).mean()
    distances = ((sales_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert result.families_sold.to_dict() == sales.count(axis=1).to_dict()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.segment]
    )
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert (
        result.distance.sum()
        < 0.8 * ((sales_shares - sales_shares.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_segment_count_matches_distinct_sales_mixes(spark, mixes):
    second_family_sales = [0] * 40 + [1000 + mix for mix in range(1, mixes)]
    ledger = [
        row
        for outlet, sold in enumerate(second_family_sales)
        for row in make_bookings(outlet, 1, [(9, 500)])
        + make_bookings(outlet, 2, [(9, sold)])
    ]
    result = segment_outlets(create_df(spark, "retail_ledger", ledger)).toPandas()
    assert result.segment.nunique() == mixes
    assert result.distance.max() < 1e-12


def test_detects_injected_typos_with_few_false_positives(spark, sample_dir):
    ledger = Tables.from_parquet(spark, sample_dir).retail_ledger
    marker_ts = datetime(2030, 1, 1)
    candidates_df = ledger.dropna().where(
        "received >= 3 AND sold_signed <= -3 AND retail_price > 0"
    )
    sampled_rows = collect_tuples(
        candidates_df.orderBy(F.xxhash64(*ledger.columns)).limit(150)
    )
    measures = ["received", "sold_signed", "retail_price"]
    # Inject synthetic typos: copy real bookings and multiply one measure by 100.
    injected_rows = []
    for i, row in enumerate(sampled_rows):
        booking = dict(
            zip(ledger.columns, row), booked_ts=marker_ts + timedelta(days=i)
        )
        booking[measures[i % 3]] *= 100
        injected_rows.append(booking)

    anomalies_df = detect_booking_anomalies(
        ledger.union(create_df(spark, "retail_ledger", injected_rows))
    )

    detected = collect_tuples(
        anomalies_df.where("observed <> 0"), "booked_ts", "measure"
    )
    expected = {(marker_ts + timedelta(days=i), measures[i % 3]) for i in range(150)}
    assert len(expected & set(detected)) >= 0.95 * len(expected)
    assert (
        len([anomaly for anomaly in detected if anomaly not in expected])
        < 0.001 * ledger.count()
    )


def test_anomaly_baselines_are_per_outlet(spark):
    small_outlet = make_bookings(1, 1, [(3, 2), (4, 2), (3, 3)] * 5 + [(300, 2)])
    large_outlet = make_bookings(2, 1, [(300, 200), (320, 250), (280, 190)] * 5)
    zero_price = make_bookings(2, 1, [(300, 200)], price=0)
    ledger = create_df(
        spark, "retail_ledger", [*small_outlet, *large_outlet, *zero_price, ()]
    )

    anomalies_df = detect_booking_anomalies(ledger).select(
        "outlet_id", "measure", "observed"
    )

    assert_same_rows(anomalies_df, [(1, "received", 300.0), (2, "retail_price", 0.0)])


@pytest.mark.parametrize(
    ("usual", "slips", "outlet", "family"),
    [
        (6, [10**6], 1, 1),
        (15, [300, 300], 1, 1),
        (6, [10**6], None, 1),
        (6, [10**6], 1, None),
    ],
)
def test_detects_extreme_outliers_in_short_history(spark, usual, slips, outlet, family):
    quantities = [(3 + day % 2, 2) for day in range(usual)] + [
        (outlier, 2) for outlier in slips
    ]
    anomalies_df = detect_booking_anomalies(
        create_df(spark, "retail_ledger", make_bookings(outlet, family, quantities))
    )
    assert_same_rows(
        anomalies_df.select("measure", "observed"),
        [("received", outlier) for outlier in slips],
    )


def test_price_anomalies_use_regional_baseline_when_available(spark):
    def make_region_bookings(region, price, count):
        return [
            (region, *row[1:])
            for row in make_bookings(region, 1, [(3, 2)] * count, price=price)
        ]

    ledger = (
        make_region_bookings(1, 50, 200)
        + make_region_bookings(2, 120, 30)
        + make_region_bookings(2, 50, 1)
        + make_region_bookings(3, 5000, 1)
    )
    anomalies_df = detect_booking_anomalies(create_df(spark, "retail_ledger", ledger))
    assert_same_rows(
        anomalies_df.select("region_id", "observed"), [(2, 50.0), (3, 5000.0)]
    )
