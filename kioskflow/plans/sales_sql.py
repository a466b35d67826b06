"""DuckDB reference queries for the non-approximate sales jobs with their default settings."""

from kioskflow.plans.workload_sql import build_labour_hours_sql

COMPLETE_DELIVERIES = """
SELECT region_id, outlet_id, family_id, item_id, supply_ts,
    sum(b.received)::DECIMAL(28,6) AS received, (-sum(sold_signed))::DECIMAL(28,6) AS sold,
    (sum(b.received) <= sold) IS TRUE AS sold_out,
    if(sold_out, 1.2 * sold, sold)::DECIMAL(30,7) AS demand,
    count(*) AS bookings, min(batch) AS first_batch, max(batch) AS last_batch
FROM (
    SELECT *,
        CASE
            WHEN booked_ts >= '2025-01-01' THEN 3
            WHEN booked_ts >= '2024-12-01' THEN 2
            WHEN booked_ts >= '2024-11-01' THEN 1
            ELSE 0
        END AS batch
    FROM retail_ledger
    WHERE ready = 1 AND region_id IS NOT NULL AND outlet_id IS NOT NULL AND family_id IS NOT NULL
        AND item_id IS NOT NULL AND supply_ts IS NOT NULL
) b
GROUP BY region_id, outlet_id, family_id, item_id, supply_ts
"""

MONTHLY_SELL_THROUGH = f"""
SELECT *, CASE WHEN received > 0 THEN sold::DOUBLE / received::DOUBLE END AS sell_through
FROM (
    SELECT region_id, family_id, date_trunc('month', supply_ts)::DATE AS month_start,
        count(*) AS deliveries, count(*) FILTER (sold_out) AS sellouts,
        count(DISTINCT outlet_id) AS outlets, sum(received)::DECIMAL(28,6) AS received,
        sum(sold)::DECIMAL(28,6) AS sold, sum(demand)::DECIMAL(30,7) AS demand
    FROM ({COMPLETE_DELIVERIES})
    GROUP BY ALL
)
"""

SELLOUT_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER pair AS place, lead(item_id) OVER pair IS NULL AS is_last
    FROM ({COMPLETE_DELIVERIES})
    WINDOW pair AS (PARTITION BY region_id, outlet_id, family_id ORDER BY supply_ts, item_id)
), sellouts AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY region_id, outlet_id, family_id ORDER BY place)
            AS streak
    FROM numbered WHERE sold_out
)
SELECT region_id, outlet_id, family_id, min(supply_ts) AS first_ts,
    arg_min(item_id, place) AS first_item_id, max(supply_ts) AS last_ts, count(*) AS deliveries,
    sum(sold)::DECIMAL(28,6) AS sold, bool_or(is_last) AS still_open
FROM sellouts
GROUP BY region_id, outlet_id, family_id, streak
HAVING count(*) >= 3
"""

OUTLET_REVENUE_CLASSES = """
WITH takings AS (
    SELECT region_id, outlet_id,
        sum(round(-sold_signed::DECIMAL(28,6) * retail_price::DECIMAL(18,2), 2))::DECIMAL(28,2)
            AS revenue
    FROM retail_ledger
    WHERE ready = 1 AND year(supply_ts) = 2024 AND region_id IS NOT NULL AND outlet_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY region_id) AS total,
        sum(revenue) OVER (PARTITION BY region_id ORDER BY revenue DESC, outlet_id) AS so_far
    FROM takings
)
SELECT region_id, outlet_id, revenue, so_far / total AS cumulative_share,
    CASE
        WHEN so_far - revenue < 0.80 * total THEN 'A'
        WHEN so_far - revenue < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
"""

TITLE_PROFITABILITY = f"""
WITH priced AS (
    SELECT family_id, item_id, sum(received) AS received, -sum(sold_signed) AS sold,
        max(retail_price) AS price
    FROM retail_ledger
    WHERE ready = 1 AND region_id IS NOT NULL AND outlet_id IS NOT NULL AND item_id IS NOT NULL
        AND year(supply_ts) = 2024
    GROUP BY region_id, outlet_id, family_id, item_id, supply_ts
), money AS (
    SELECT family_id, count(*) FILTER (known) AS valued, count(*) FILTER (NOT known) AS unvalued,
        sum(sold * price) FILTER (known) AS revenue,
        sum(received * unit_cost) FILTER (known) AS purchases,
        sum(greatest(received - sold, 0) * return_credit) FILTER (known) AS credits
    FROM (
        SELECT *, received + sold + price + unit_cost + return_credit IS NOT NULL AS known
        FROM priced LEFT JOIN issue_costs USING (item_id)
    ) GROUP BY family_id
), titles AS (
    SELECT family_id, coalesce(COLUMNS(* EXCLUDE family_id), 0)
    FROM money FULL JOIN (
        SELECT family_id, sum(hours) AS hours
        FROM ({build_labour_hours_sql("family_id", "retail = 1")}) GROUP BY family_id
    ) USING (family_id)
    WHERE family_id IS NOT NULL
)
SELECT * EXCLUDE hours, revenue - purchases + credits AS profit, hours,
    CASE WHEN hours > 0 THEN profit / hours END AS profit_per_hour
FROM titles
"""

MISSED_OUTLET_ISSUES = f"""
WITH got AS (
    SELECT region_id, outlet_id, d.family_id, supply_ts,
        coalesce(main_item_id, item_id) AS canonical_item_id
    FROM ({COMPLETE_DELIVERIES}) d JOIN issues USING (item_id) WHERE received > 0
), reached AS (
    SELECT region_id, family_id, canonical_item_id, min(supply_ts) AS first_supply_ts,
        count(DISTINCT outlet_id) AS outlets_supplied, list(DISTINCT outlet_id) AS supplied
    FROM got GROUP BY ALL
), paired AS (
    SELECT *, list_contains(supplied, outlet_id) AS had,
        sum(had::INT) OVER (pair ORDER BY first_supply_ts, canonical_item_id) AS so_far,
        sum(had::INT) OVER pair AS in_all
    FROM (SELECT DISTINCT region_id, outlet_id, family_id FROM got)
    JOIN reached USING (region_id, family_id)
    WINDOW pair AS (PARTITION BY region_id, outlet_id, family_id)
)
SELECT region_id, outlet_id, family_id, canonical_item_id, first_supply_ts, outlets_supplied,
    count(*) OVER (PARTITION BY region_id, outlet_id, family_id, so_far) AS gap_issues
FROM paired WHERE NOT had AND so_far BETWEEN 1 AND in_all - 1
"""
