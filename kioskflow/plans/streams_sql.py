"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from kioskflow.plans.dispatch_sql import build_dispatch_query
from kioskflow.plans.forecast_sql import FAMILY_PRICES
from kioskflow.plans.sales_sql import COMPLETE_DELIVERIES

CYCLE_DEMAND = f"""
SELECT region_id, outlet_id, family_id,
    (make_date(year(supply_ts), month(supply_ts), 15) - to_months((day(supply_ts) < 15)::INT))::DATE
        AS cycle_start,
    count(*) AS deliveries, count(*) FILTER (sold_out) AS sellouts,
    sum(received)::DECIMAL(28,6) AS received, sum(demand)::DECIMAL(30,7) AS demand
FROM ({COMPLETE_DELIVERIES})
GROUP BY ALL
"""

PRICES_WITH_HISTORY = f"""
SELECT region_id, family_id, price, min(booked_ts) FILTER (retail_price = price) AS price_since,
    count(*) AS bookings
FROM retail_ledger JOIN ({FAMILY_PRICES}) USING (region_id, family_id)
GROUP BY ALL
"""

DAILY_PICKS = build_dispatch_query("""
SELECT sent_ts::DATE AS sent_date, retail, sort_mode, count(*) AS lines,
    sum(pack_picks)::BIGINT AS pack_picks, sum(packs)::BIGINT AS packs,
    sum(loose_picks)::BIGINT AS loose_picks, sum(loose_copies)::BIGINT AS loose_copies,
    sum(weight_kg) AS weight_kg
FROM picks JOIN tagged USING (shipment_id)
WHERE sent_ts IS NOT NULL
GROUP BY ALL
""")

PAPERWORK_WITH_SHIPMENTS = build_dispatch_query("""
FROM (SELECT manifest_id, count(*) AS shipments FROM routing GROUP BY ALL)
JOIN paperwork USING (manifest_id)
""")

CHECK_MATCHES = """
SELECT check_line_id, sack_id, item_id, checked_ts, l.qty AS packed_qty, w.qty AS checked_qty,
    w.qty::BIGINT - l.qty AS difference
FROM weight_checks w JOIN sack_lines l USING (sack_id, item_id)
"""
