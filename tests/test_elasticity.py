import math
import random

import numpy as np
import pandas as pd

from kioskflow.models import elasticity
from kioskflow.models.elasticity import estimate_price_elasticities
from kioskflow.plans.modelling import title_price_elasticity
from tests.support import assert_same_rows, create_df, run_sql, write_tables

PRICED_DELIVERIES_SQL = """
FROM (
    SELECT family_id, outlet_id, item_id, sum(received) AS copies, -sum(sold_signed) AS sold,
        if(copies <= sold, 1.2 * sold, sold)::DOUBLE AS demand, max(retail_price) AS price
    FROM retail_ledger
    WHERE ready = 1 AND COLUMNS('_id|supply_ts') IS NOT NULL
    GROUP BY region_id, outlet_id, family_id, item_id, supply_ts
)
WHERE copies > 0 AND demand >= 0 AND price > 0
"""


def fit_reference_least_squares(data_dir: str) -> list[tuple]:
    """Fit a reference OLS model per title, with a dummy variable for every outlet and issue."""
    results = []
    for family_id, group in (
        run_sql(data_dir, PRICED_DELIVERIES_SQL).to_pandas().groupby("family_id")
    ):
        design = pd.get_dummies(group[["outlet_id", "item_id"]].astype(str)).to_numpy(
            float
        )
        values = np.column_stack([np.log(group["price"]), group["demand"]])
        price_resid, demand_resid = (
            values - design @ np.linalg.lstsq(design, values, rcond=1e-10)[0]
        ).T
        mean_demand = float(group["demand"].mean())
        price_sum_sq = price_resid @ price_resid
        fit = (None, None, None)
        if price_sum_sq >= 1e-4:
            slope = float(price_resid @ demand_resid / price_sum_sq)
            std_error = float(
                np.linalg.norm(price_resid * (demand_resid - slope * price_resid))
                / price_sum_sq
            )
            fit = slope, std_error, slope / mean_demand if mean_demand else None
        results.append((family_id, len(group), mean_demand, *fit))
    return results


def test_slopes_match_reference_least_squares(spark, data_dir):
    assert_same_rows(
        title_price_elasticity(spark, data_dir),
        fit_reference_least_squares(data_dir),
        1e-7,
    )


def test_large_titles_use_distributed_solver_and_match_reference(
    spark, monkeypatch, messy_dir
):
    task_cell_counts = []
    original_solver = elasticity._solved_in_tasks

    def solver_spy(cells_df):
        task_cell_counts.extend(
            size for _, size in cells_df.groupBy("family_id").count().collect()
        )
        return original_solver(cells_df)

    monkeypatch.setattr(elasticity, "CELLS_PER_TASK", 35)
    monkeypatch.setattr(elasticity, "_solved_in_tasks", solver_spy)
    expected = fit_reference_least_squares(messy_dir)
    assert_same_rows(title_price_elasticity(spark, messy_dir), expected, 1e-7)
    assert max(task_cell_counts, default=0) <= 35 and len(task_cell_counts) < len(
        expected
    )


def test_slopes_match_reference_when_outlet_issue_graph_is_a_long_chain(
    spark, tmp_path
):
    rng, base_id = random.Random(0), 2**62
    ledger = [
        (
            1,
            base_id + outlet,
            1,
            base_id + outlet + offset,
            f"2024-05-0{day}",
            99,
            -sold,
            price,
            1,
        )
        for outlet in range(400)
        for offset, day in ((0, 1), (1, 1), (1, 2))
        for sold, price in [(rng.randrange(50), rng.uniform(5, 50))]
    ]
    data_dir = write_tables(tmp_path, {"retail_ledger": ledger})
    assert_same_rows(
        title_price_elasticity(spark, data_dir),
        fit_reference_least_squares(data_dir),
        1e-7,
    )


def test_outlet_size_does_not_confound_price_effect(spark):
    # Doubling the price reduces each outlet's sales by three copies. Title 2 has one price per outlet.
    sales = [(1, 1, 10, 8), (1, 2, 20, 5), (2, 1, 80, 40), (2, 2, 40, 43)]
    ledger = [
        (1, outlet, 1, item, "2024-05-01", 99, -sold, price, 1)
        for outlet, item, price, sold in sales
    ]
    ledger += [
        (1, outlet, 2, item, "2024-05-01", 99, -sold, outlet, 1)
        for outlet, item, _, sold in sales
    ]
    slope = -3 / math.log(2)
    expected = [(1, 4, 24.0, slope, 0.0, slope / 24), (2, 4, 24.0, None, None, None)]
    assert_same_rows(
        estimate_price_elasticities(create_df(spark, "retail_ledger", ledger)), expected
    )
