"""DuckDB reference queries for the planning jobs with their default settings."""

from datetime import date

from kioskflow.periods import add_months
from kioskflow.plans.forecast_sql import FAMILY_PRICES, build_forecast_query
from kioskflow.plans.sales_sql import COMPLETE_DELIVERIES

_PLACED_ORDERS = "FROM forecast WHERE order_qty > 0"

FAMILY_PURCHASE_TOTALS = build_forecast_query(f"""
SELECT family_id, region_id, count(*) AS order_lines, sum(order_qty)::BIGINT AS copies_per_issue,
    sum(order_qty * (zone - 1))::BIGINT AS cold_start_copies,
    sum(order_qty * planned_issues)::BIGINT AS period_copies,
    sum(order_qty * planned_issues * price) AS retail_value
{_PLACED_ORDERS}
GROUP BY family_id, ROLLUP (region_id)
""")

ORDER_PACKING_PLAN = build_forecast_query(f"""
SELECT region_id, outlet_id, count(*) AS lines, sum(order_qty)::BIGINT AS copies,
    sum(whole)::BIGINT AS packs, sum(loose)::BIGINT AS loose_copies,
    count(*) FILTER (whole > 0) AS pack_picks, count(*) FILTER (loose > 0) AS loose_picks,
    sum(order_qty * weight_g / 1000) AS weight_kg, 0.0025 * weight_kg AS line_sleeve_kg
FROM (
    SELECT *, unnest(range(planned_issues)),
        if(pack_size > 0, order_qty // pack_size, 0) AS whole,
        if(pack_size > 0, order_qty % pack_size, 0) AS loose
    FROM ({_PLACED_ORDERS})
    LEFT JOIN (
        FROM issues QUALIFY item_id = max(item_id) OVER (PARTITION BY family_id)
    ) USING (family_id)
)
GROUP BY region_id, outlet_id
""")

SHORT_SUPPLY_ALLOCATION = build_forecast_query(f"""
SELECT region_id, outlet_id, family_id, order_qty, supply::BIGINT AS family_supply,
    (base + (
        row_number() OVER (PARTITION BY family_id ORDER BY remainder DESC, outlet_id, region_id)
        <= supply - sum(base) OVER (PARTITION BY family_id)
    )::INT)::BIGINT AS allocated
FROM (
    SELECT *, 4 * total // 5 AS supply, order_qty * supply // total AS base,
        order_qty * supply % total AS remainder
    FROM (SELECT *, sum(order_qty) OVER (PARTITION BY family_id) AS total {_PLACED_ORDERS})
)
""")

ORDER_BOOK_MERGE = f"""
SELECT region_id, outlet_id, family_id,
    coalesce(earlier.order_qty, 0) AS previous_qty, coalesce(later.order_qty, 0) AS order_qty,
    CASE
        WHEN earlier.order_qty IS NULL THEN 'opened'
        WHEN later.order_qty IS NULL THEN 'closed'
        WHEN earlier.order_qty = later.order_qty THEN 'kept'
        ELSE 'changed'
    END AS status,
    if(status = 'kept', DATE '2024-12-20', DATE '2025-01-20') AS changed_on
FROM ({build_forecast_query(_PLACED_ORDERS, "2024-08-15")}) earlier
FULL JOIN ({build_forecast_query(_PLACED_ORDERS)}) later USING (region_id, outlet_id, family_id)
"""

_SHIFTED_FORECASTS_SQL = " UNION ALL ".join(
    f"SELECT {shift} AS shift, * FROM ({build_forecast_query('FROM forecast', f'2024-0{9 - shift}-15')})"
    for shift in range(6)
)

FORECAST_SHIFT_SWEEP = f"""
SELECT region_id, outlet_id, family_id, count(*) AS runs,
    count(*) FILTER (zone = 2) AS cold_start_runs,
    min(order_qty) AS min_order, max(order_qty) AS max_order, avg(order_qty) AS mean_order,
    min(order_qty) FILTER (shift = 0) AS current_order
FROM ({_SHIFTED_FORECASTS_SQL})
GROUP BY ALL
"""


def _build_backtest_sql(uplift_pct: int, sell_through_pct: int) -> str:
    forecast_sql = build_forecast_query(
        "FROM forecast", "2024-05-15", uplift_pct / 100, sell_through_pct / 100
    )
    return f"""
SELECT {uplift_pct} AS uplift_pct, {sell_through_pct} AS sell_through_pct,
    region_id, zone, order_qty, outlet_rate
FROM ({forecast_sql}) JOIN ({build_forecast_query("FROM outlet_demand")}) USING (region_id, outlet_id, family_id)
WHERE order_qty IS NOT NULL AND outlet_rate IS NOT NULL
"""


_ERROR_METRICS = """
    sum(greatest(order_qty - outlet_rate, 0)) AS surplus,
    sum(greatest(outlet_rate - order_qty, 0)) AS shortage,
    (surplus + shortage) / pairs AS mean_abs_error
"""

FORECAST_BACKTEST = f"""
SELECT region_id, zone, count(*) AS pairs, sum(order_qty)::BIGINT AS ordered,
    sum(outlet_rate) AS realised, {_ERROR_METRICS}
FROM ({_build_backtest_sql(120, 70)})
GROUP BY region_id, zone
"""

_PARAMETER_GRID_SQL = " UNION ALL ".join(
    _build_backtest_sql(uplift, sell_through)
    for uplift in (100, 120, 140)
    for sell_through in (60, 70, 80)
)

FORECAST_CONSTANT_SWEEP = f"""
SELECT uplift_pct, sell_through_pct, count(*) AS pairs, sum(order_qty)::BIGINT AS ordered, {_ERROR_METRICS}
FROM ({_PARAMETER_GRID_SQL})
GROUP BY uplift_pct, sell_through_pct
"""

FORECAST_WINDOW_AUDIT = """
WITH runs AS (
    SELECT *, (date_trunc('month', run_date) - to_months(4 + shift))::DATE + 14 AS window_start,
        make_date(year(run_date - INTERVAL 3 MONTH), month(window_start), 15) AS legacy_start
    FROM (
        SELECT region_id, supply_ts, ready, (run % 3)::INT AS shift,
            (DATE '2024-02-20' + to_months(run // 3))::DATE AS run_date
        FROM (SELECT *, unnest(range(36)) AS run FROM retail_ledger WHERE region_id IS NOT NULL)
    )
)
SELECT region_id, run_date, shift, window_start, legacy_start,
    count(*) FILTER (
        ready = 1 AND supply_ts >= window_start AND supply_ts < window_start + INTERVAL 3 MONTH
    ) AS window_rows,
    count(*) FILTER (
        ready = 1 AND supply_ts >= legacy_start AND supply_ts < legacy_start + INTERVAL 3 MONTH
    ) AS legacy_rows
FROM runs
GROUP BY ALL
"""

FORECAST_DEMAND_COVERAGE = build_forecast_query("""
SELECT region_id,
    CASE
        WHEN is_locked = 1 THEN 'locked_outlet'
        WHEN o.outlet_id IS NULL THEN 'unknown_outlet'
        WHEN f.family_id IS NULL THEN 'unknown_title'
        WHEN planned_issues IS NULL THEN 'unplanned_title'
        ELSE 'forecast'
    END AS fate,
    count(DISTINCT [d.outlet_id, d.family_id]) AS pairs,
    coalesce(sum(demand), 0)::DECIMAL(30,7) AS demand
FROM deliveries d
LEFT JOIN outlets o ON o.outlet_id = d.outlet_id
LEFT JOIN families f ON f.family_id = d.family_id
LEFT JOIN planned p ON p.family_id = d.family_id
GROUP BY ALL
""")

LOCKED_OUTLET_EFFECT = build_forecast_query("""
, diluted AS (
    SELECT region_id, family_id, locked_outlets, count(*) FILTER (cold_start) AS cold_starts,
        region_rate, sum(outlet_rate) / nullif(family_outlets - locked_outlets, 0) AS open_rate,
        [round(rate / 0.7 / nullif(planned_issues, 0) * avg_issues, 9)
            FOR rate IN [region_rate, open_rate]] AS raw
    FROM region_demand
    JOIN (
        SELECT region_id, family_id, count(DISTINCT outlet_id) AS locked_outlets
        FROM deliveries JOIN outlets USING (outlet_id) WHERE is_locked = 1 GROUP BY ALL
    ) USING (region_id, family_id)
    LEFT JOIN outlet_demand USING (region_id, family_id)
    LEFT JOIN planned USING (family_id)
    GROUP BY region_id, family_id, locked_outlets, region_rate, family_outlets, planned_issues,
        avg_issues
)
SELECT * EXCLUDE raw,
    if(raw[1] > 0.15 AND raw[1] < 1, 1, round(raw[1]))::BIGINT AS order_qty,
    if(raw[2] > 0.15 AND raw[2] < 1, 1, round(raw[2]))::BIGINT AS open_order_qty
FROM diluted
""")

PRICE_OVERSTATEMENT = f"""
SELECT region_id, family_id, sum(-sold_signed)::DECIMAL(28,6) AS sold, price,
    weighted_avg(retail_price, -sold_signed) AS paid_price, price / paid_price - 1 AS overstatement
FROM retail_ledger JOIN ({FAMILY_PRICES}) USING (region_id, family_id)
WHERE ready = 1 AND supply_ts >= '2024-09-15' AND supply_ts < '2024-12-15'
    AND sold_signed < 0 AND retail_price > 0
GROUP BY region_id, family_id, price
"""

_RELEASE_MONTHS = [f"2024-{month:02}" for month in range(4, 13)] + ["2025-01"]

_RELEASED_ORDERS = " UNION ALL ".join(f"""(
    WITH retail_ledger AS (
        FROM main.retail_ledger WHERE booked_ts IS NULL OR booked_ts < '{run_month}-20'
    )
    SELECT DATE '{run_month}-20' AS run_date, region_id, outlet_id, family_id, order_qty
    FROM ({build_forecast_query("FROM forecast", f"{window_month}-15")})
    )""" for window_month, run_month in zip(_RELEASE_MONTHS, _RELEASE_MONTHS[4:]))

RELEASED_ORDER_COMPLIANCE = f"""
WITH supplies AS (
    SELECT least(date_trunc('month', supply_ts - INTERVAL 19 DAY)::DATE + 19, DATE '2025-01-20')
        AS run_date, region_id, outlet_id, family_id, item_id, sum(received) AS copies
    FROM ({COMPLETE_DELIVERIES}) WHERE received > 0 AND supply_ts >= '2024-08-20'
    GROUP BY ALL
)
SELECT run_date, region_id, family_id, count(*) FILTER (wanted = 0) AS unordered,
    count(*) FILTER (copies < wanted) AS below_order, count(*) FILTER (copies = wanted) AS at_order,
    count(*) FILTER (copies > wanted AND wanted > 0) AS above_order,
    sum(wanted)::BIGINT AS ordered, sum(copies)::DECIMAL(28,6) AS received
FROM (
    SELECT *, greatest(order_qty, 0) AS wanted
    FROM supplies LEFT JOIN ({_RELEASED_ORDERS}) USING (run_date, region_id, outlet_id, family_id)
)
GROUP BY ALL
"""


def _build_replay_step_sql(run: int) -> str:
    """Build the CTE that applies a run to the previous delivery state. Run 1 is April 2024."""
    run_date = date(2024, 3 + run, 20)
    window_start = str(add_months(run_date, -4, day_of_month=15))
    return f"""
state_{run} AS MATERIALIZED (
    WITH retail_ledger AS (
        SELECT *, -sold AS sold_signed, 1 AS ready, 0.0 AS retail_price
        FROM state_{run - 1} WHERE run_date IS NULL OR received > 0
    ), orders AS ({build_forecast_query("FROM sized WHERE order_qty IS NOT NULL", window_start)}),
    judged AS (
        SELECT d.*, DATE '{run_date}' AS this_run, greatest(order_qty, 0) AS sent,
            order_qty IS NOT NULL AND wanted IS NOT NULL
                AND supply_ts >= this_run AND supply_ts < this_run + INTERVAL 1 MONTH AS governed
        FROM state_{run - 1} d LEFT JOIN orders USING (region_id, outlet_id, family_id)
    )
    SELECT * EXCLUDE (this_run, sent, governed) REPLACE (
        if(governed, sent, received) AS received, if(governed, least(wanted, sent), sold) AS sold,
        if(governed, this_run, run_date) AS run_date
    )
    FROM judged
)"""


FORECAST_FEEDBACK_REPLAY = f"""
WITH state_0 AS (
    SELECT region_id, outlet_id, family_id, item_id, supply_ts, received, sold,
        if(demand < 0, 0, round(demand)) AS wanted, NULL::DATE AS run_date
    FROM ({COMPLETE_DELIVERIES})
), {",".join(map(_build_replay_step_sql, range(1, 10)))}
SELECT run_date, region_id, family_id, count(*) AS deliveries,
    count(*) FILTER (received = 0) AS unsupplied, sum(received)::BIGINT AS received,
    sum(sold)::BIGINT AS sold, sum(wanted - sold)::BIGINT AS lost
FROM state_9
WHERE run_date IS NOT NULL
GROUP BY ALL
"""
