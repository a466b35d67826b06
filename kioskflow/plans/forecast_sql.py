"""DuckDB reference queries for the forecast jobs with their default settings."""

FAMILY_PRICES = """
SELECT region_id, family_id, max(retail_price) AS price
FROM retail_ledger
WHERE region_id IS NOT NULL AND family_id IS NOT NULL
GROUP BY ALL
"""

_BUSIEST_REGION = """
SELECT region_id FROM retail_ledger WHERE region_id IS NOT NULL
GROUP BY ALL ORDER BY count(*) DESC, region_id LIMIT 1
"""


def build_forecast_query(
    select: str,
    window_start: str = "2024-09-15",
    uplift: float = 1.2,
    sell_through: float = 0.7,
) -> str:
    """Prefix `select` with a CTE per forecast stage, computed on the full outlet-title grid."""
    start = f"TIMESTAMP '{window_start}'"
    window_filter = f"supply_ts >= {start} AND supply_ts < {start} + INTERVAL 3 MONTH"
    return f"""
WITH netted AS (
    SELECT region_id, outlet_id, family_id, item_id, supply_ts,
        sum(received)::DECIMAL(28,6) AS received, (-sum(sold_signed))::DECIMAL(28,6) AS sold
    FROM retail_ledger
    WHERE ready = 1 AND region_id IS NOT NULL AND {window_filter}
    GROUP BY ALL
), deliveries AS (
    SELECT *, (received <= sold) IS TRUE AS sold_out,
        (CASE WHEN received <= sold THEN sold * {uplift} ELSE sold END)::DECIMAL(30,7) AS demand
    FROM netted
), prices AS ({FAMILY_PRICES}), planned AS (
    SELECT family_id, count(DISTINCT supply_ts) AS planned_issues
    FROM planned_supplies JOIN issues USING (item_id)
    WHERE retail = 1 AND family_id IS NOT NULL AND {window_filter}
    GROUP BY ALL
), grid AS (
    FROM (
        SELECT region_id, outlet_id, family_id, row_number() OVER (
            PARTITION BY region_id ORDER BY outlet_id NULLS FIRST, family_id NULLS FIRST
        ) AS grid_no
        FROM (SELECT DISTINCT region_id, outlet_id FROM deliveries)
        JOIN (SELECT DISTINCT region_id, family_id FROM deliveries) USING (region_id)
    ) ANTI JOIN (FROM outlets WHERE is_locked = 1) USING (outlet_id)
), outlet_demand AS (
    SELECT region_id, outlet_id, family_id,
        round(sum(d.received), 2)::DECIMAL(20,2) AS received,
        round(sum(demand), 2)::DECIMAL(20,2) AS sold,
        coalesce(sum(demand), 0)::DECIMAL(30,7) AS sold_total,
        count(DISTINCT item_id) AS issue_count,
        sold_total::DOUBLE / nullif(issue_count, 0) AS outlet_rate,
        count(d.received) + count(demand) = 0 AS cold_start
    FROM grid LEFT JOIN deliveries d USING (region_id, outlet_id, family_id)
    GROUP BY region_id, outlet_id, family_id
), region_reach AS (
    SELECT region_id, count(DISTINCT outlet_id) AS region_outlets FROM deliveries GROUP BY ALL
), region_demand AS (
    SELECT region_id, family_id, region_received, region_sold, family_outlets, region_outlets,
        avg_issues, rates / nullif(family_outlets, 0) AS region_rate
    FROM (
        SELECT region_id, family_id, count(DISTINCT outlet_id) AS family_outlets,
            coalesce(round(sum(received), 2), 0)::DECIMAL(20,2) AS region_received,
            coalesce(round(sum(demand), 2), 0)::DECIMAL(20,2) AS region_sold
        FROM deliveries WHERE family_id IS NOT NULL GROUP BY ALL
    )
    JOIN region_reach USING (region_id)
    LEFT JOIN (
        SELECT region_id, family_id, sum(outlet_rate) AS rates,
            avg(nullif(issue_count, 0)) AS avg_issues
        FROM outlet_demand GROUP BY ALL
    ) USING (region_id, family_id)
), potentials AS (
    SELECT *, outlet_rate * planned_issues AS outlet_units, outlet_units * price AS outlet_revenue,
        region_rate * planned_issues AS region_units, region_units * price AS region_revenue
    FROM (
        SELECT * REPLACE (coalesce(planned_issues, 0) AS planned_issues)
        FROM outlet_demand
        JOIN region_reach USING (region_id)
        LEFT JOIN (SELECT * EXCLUDE region_outlets FROM region_demand) USING (region_id, family_id)
        LEFT JOIN prices USING (region_id, family_id)
        LEFT JOIN planned USING (family_id)
    )
), totalled AS (
    SELECT *,
        sum(outlet_units) OVER outlet AS all_units, sum(outlet_revenue) OVER outlet AS all_revenue,
        sum(region_units) OVER area / nullif(region_outlets, 0) AS usual_units,
        sum(region_revenue) OVER area / nullif(region_outlets, 0) AS usual_revenue
    FROM potentials
    WINDOW outlet AS (PARTITION BY region_id, outlet_id), area AS (PARTITION BY region_id)
), sized AS (
    SELECT *,
        if(all_units <> 0 AND all_revenue <> 0,
           0.3 * outlet_units / all_units + 0.7 * outlet_revenue / all_revenue,
           0) AS outlet_score,
        if(usual_units <> 0 AND usual_revenue <> 0,
           0.3 * region_units / usual_units + 0.7 * region_revenue / usual_revenue,
           0) AS region_score,
        if(cold_start, region_score, outlet_score) AS score,
        if(cold_start, region_rate, outlet_rate) AS rate,
        if(cold_start, avg_issues, issue_count) AS issues_at_outlet,
        rate / {sell_through} / nullif(planned_issues, 0) * issues_at_outlet AS raw_order,
        round(raw_order, 9) AS copies,
        (CASE WHEN copies > 0.4 AND copies < 1 OR cold_start AND copies > 0.15 AND copies <= 0.4
            THEN 1 ELSE round(copies) END)::BIGINT AS order_qty
    FROM totalled
), forecast AS (
    SELECT region_id,
        row_number() OVER (
            PARTITION BY region_id
            ORDER BY upper(rtrim(outlet_name, ' ')) NULLS FIRST, round(score, 9) DESC NULLS LAST,
                upper(rtrim(family_name, ' ')) NULLS FIRST, family_id, outlet_id
        ) AS row_no,
        row_number() OVER (
            PARTITION BY region_id, upper(rtrim(outlet_name, ' '))
            ORDER BY round(score, 9) DESC NULLS LAST,
                upper(rtrim(family_name, ' ')) NULLS FIRST, family_id, outlet_id
        ) AS outlet_rank,
        if(cold_start, 2, 1) AS zone, outlet_name, family_name, price,
        if(cold_start, coalesce(region_received / nullif(family_outlets, 0), 0), s.received)
            AS received,
        if(cold_start, coalesce(region_sold / nullif(family_outlets, 0), 0), s.sold) AS sold,
        issues_at_outlet, planned_issues, score, raw_order, order_qty, outlet_id, family_id,
        max_families
    FROM sized s JOIN outlets USING (outlet_id) JOIN families USING (family_id)
)
{select}
"""


RETAIL_FORECAST = build_forecast_query("FROM forecast")

RETAIL_FORECAST_ONE_REGION = build_forecast_query(
    f"FROM forecast WHERE region_id = ({_BUSIEST_REGION})", "2024-08-15"
)

FORECAST_REGION_REFRESH = f"""
SELECT *, 0 AS shift FROM ({RETAIL_FORECAST}) WHERE region_id <> ({_BUSIEST_REGION})
UNION ALL
SELECT *, 1 FROM ({RETAIL_FORECAST_ONE_REGION})
"""

_RECENT_ORDERS = " UNION ALL ".join(
    f"""SELECT {run} AS run, region_id, outlet_id, family_id, order_qty
    FROM ({build_forecast_query("FROM forecast WHERE order_qty <> 0", f"2024-0{6 + run}-15")})"""
    for run in range(4)
)

ORDER_HISTORY = f"""
SELECT region_id, outlet_id, family_id,
    (DATE '2024-10-20' + to_months(min(run)))::DATE AS valid_from,
    (DATE '2024-10-20' + to_months(nullif(max(run), 3) + 1))::DATE AS valid_to, order_qty
FROM (
    SELECT *, run - row_number() OVER (
        PARTITION BY region_id, outlet_id, family_id, order_qty ORDER BY run
    ) AS stretch
    FROM ({_RECENT_ORDERS})
)
GROUP BY region_id, outlet_id, family_id, order_qty, stretch
"""

DELIVERY_DEMAND = build_forecast_query("FROM deliveries")

ASSORTMENT_GRID = build_forecast_query("FROM grid")

PLANNED_ISSUE_COUNTS = build_forecast_query("FROM planned")

OUTLET_FAMILY_DEMAND = build_forecast_query("FROM outlet_demand")

REGION_FAMILY_DEMAND = build_forecast_query("FROM region_demand")

ASSORTMENT_SCORES = build_forecast_query("""
SELECT region_id, outlet_id, family_id, cold_start, outlet_units, outlet_revenue, region_units,
    region_revenue, outlet_score, region_score, score
FROM sized
""")

ORDER_SIZES = build_forecast_query("""
SELECT region_id, outlet_id, family_id, cold_start, rate, raw_order, order_qty FROM sized
""")

NONZERO_ORDERS = build_forecast_query("""
SELECT g.*, cold_start, raw_order, order_qty
FROM sized s JOIN grid g ON s.region_id = g.region_id
    AND s.outlet_id IS NOT DISTINCT FROM g.outlet_id
    AND s.family_id IS NOT DISTINCT FROM g.family_id
WHERE order_qty <> 0
""")

CAPPED_ASSORTMENT = build_forecast_query("""
SELECT region_id, outlet_id, family_id, outlet_rank, max_families, zone, score, order_qty
FROM forecast WHERE outlet_rank <= coalesce(max_families, outlet_rank)
""")
