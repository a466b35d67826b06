"""DuckDB reference query for demand trends, the only model with a closed-form solution."""

from kioskflow.plans.sales_sql import COMPLETE_DELIVERIES

FAMILY_DEMAND_TRENDS = f"""
SELECT region_id, family_id, count(*) AS deliveries, avg(y) AS mean_demand,
    CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
    mean_demand - slope * avg(x) AS intercept
FROM (
    SELECT *, supply_ts::DATE - DATE '2024-01-01' AS x, demand::DOUBLE AS y
    FROM ({COMPLETE_DELIVERIES}) WHERE demand IS NOT NULL
)
GROUP BY region_id, family_id
"""
