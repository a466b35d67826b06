"""DuckDB reference queries for the audit jobs with their default settings."""

from kioskflow.plans.dispatch_sql import build_dispatch_query

LEDGER_CONTROL_TOTALS = """
SELECT
    CASE
        WHEN region_id IS NULL OR outlet_id IS NULL OR family_id IS NULL OR item_id IS NULL
            THEN 'missing_id'
        WHEN supply_ts IS NULL THEN 'missing_time'
        WHEN coalesce(received, sold_signed) IS NULL THEN 'no_quantity'
        WHEN ready IS NULL OR ready NOT IN (0, 1) THEN 'bad_flag'
        ELSE 'accepted'
    END AS verdict,
    date_trunc('month', supply_ts)::DATE AS month_start, count(*) AS bookings,
    sum(received)::DECIMAL(28,6) AS received, sum(sold_signed)::DECIMAL(28,6) AS sold_signed
FROM retail_ledger
GROUP BY ALL
"""

BOOKING_DELAY_PROFILE = """
WITH delays AS (
    SELECT *, greatest(booked_ts::DATE - supply_ts::DATE, 0) // 7 AS weeks_late,
        cume_dist() OVER (PARTITION BY region_id ORDER BY weeks_late) AS share_entered
    FROM retail_ledger
    WHERE ready = 1 AND region_id IS NOT NULL AND booked_ts - supply_ts IS NOT NULL
)
SELECT region_id, weeks_late, count(*) AS bookings,
    coalesce(sum(-sold_signed), 0)::DECIMAL(28,6) AS sold, share_entered
FROM delays
GROUP BY ALL
"""

_FOREIGN_KEY_REFERENCES = {
    "issues.item_id": [
        "retail_ledger.item_id",
        "planned_supplies.item_id",
        "receipt_lines.item_id",
        "sack_lines.item_id",
        "weight_checks.item_id",
        "issues.main_item_id",
    ],
    "families.family_id": ["retail_ledger.family_id", "issues.family_id"],
    "outlets.outlet_id": ["retail_ledger.outlet_id"],
    "shipments.shipment_id": ["sack_lines.shipment_id"],
    "sack_lines.sack_id": ["weight_checks.sack_id"],
    "manifests.manifest_id": ["shipments.manifest_id"],
    "destinations.destination_id": ["shipments.destination_id"],
    "routes.route_id": [
        "destinations.route_id",
        "routes.air_unload_id",
        "routes.rail_unload_id",
    ],
}

LINK_INTEGRITY = " UNION ALL ".join(
    f"""
SELECT '{foreign_key}' AS link, count(*) AS total_rows, count(*) - count(id) AS null_rows,
    count(id) - count(found) AS dangling_rows,
    count(DISTINCT id) - count(DISTINCT found) AS dangling_ids
FROM (SELECT {foreign_key} AS id FROM {foreign_key.split(".")[0]})
LEFT JOIN (SELECT DISTINCT {parent_key} AS found FROM {parent_key.split(".")[0]}) ON id = found
"""
    for parent_key, foreign_keys in _FOREIGN_KEY_REFERENCES.items()
    for foreign_key in foreign_keys
)

DISPATCH_LINE_RECONCILIATION = build_dispatch_query("""
, class_counts AS (
    SELECT retail, canonical_item_id, count(*) AS matches FROM classes GROUP BY ALL
), check_counts AS (
    SELECT sack_id, item_id, count(*) AS matches FROM weight_checks
    WHERE year(checked_ts) = 2024 GROUP BY ALL
), judged AS (
    SELECT l.qty, coalesce(c.matches, 0) * coalesce(w.matches, 1) AS repeats,
        CASE
            WHEN s.shipment_id IS NULL THEN 'no_shipment'
            WHEN s.shipment_id NOT IN (SELECT shipment_id FROM sent) THEN 'out_of_period'
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN repeats = 0 THEN 'unclassified'
            WHEN suffix IS NULL OR regexp_matches(suffix, '[Вв]') THEN 'excluded_number'
            WHEN repeats = 1 THEN 'counted_once'
            ELSE 'counted_repeatedly'
        END AS fate
    FROM sack_lines l
    LEFT JOIN tagged s ON s.shipment_id = l.shipment_id
    LEFT JOIN issues i ON i.item_id = l.item_id
    LEFT JOIN class_counts c
        ON c.retail = s.retail AND canonical_item_id = coalesce(i.main_item_id, i.item_id)
    LEFT JOIN check_counts w ON w.sack_id = l.sack_id AND w.item_id = l.item_id
)
SELECT fate, count(*) AS lines, coalesce(sum(qty), 0)::BIGINT AS copies,
    sum(if(fate LIKE 'counted%', repeats, 0))::BIGINT AS report_lines
FROM judged
GROUP BY fate
""")

WEIGHT_CHECK_DISCREPANCIES = """
WITH latest AS (
    SELECT DISTINCT ON (sack_id) sack_id, check_id FROM weight_checks
    ORDER BY checked_ts DESC NULLS LAST, check_id DESC
), entries AS (
    SELECT sack_id, item_id, check_id, qty, true AS packed
    FROM sack_lines JOIN latest USING (sack_id)
    UNION ALL
    SELECT sack_id, item_id, check_id, qty, false
    FROM weight_checks JOIN latest USING (sack_id, check_id)
)
SELECT sack_id, item_id, check_id,
    coalesce(sum(qty) FILTER (packed), 0)::BIGINT AS packed_qty,
    coalesce(sum(qty) FILTER (NOT packed), 0)::BIGINT AS checked_qty,
    CASE
        WHEN bool_and(packed) THEN 'missing'
        WHEN NOT bool_or(packed) THEN 'foreign'
        WHEN checked_qty < packed_qty THEN 'short'
        ELSE 'over'
    END AS kind
FROM entries
WHERE item_id IS NOT NULL
GROUP BY sack_id, item_id, check_id
HAVING packed_qty <> checked_qty
"""

SUPPLY_PLAN_FULFILMENT = """
WITH delays AS (
    SELECT contract_id, item_id, min(receipt_ts)::DATE - min(supply_ts)::DATE AS delay
    FROM planned_supplies LEFT JOIN (FROM receipt_lines WHERE qty_received > 0) USING (item_id)
    WHERE contract_id IS NOT NULL AND item_id IS NOT NULL AND supply_ts IS NOT NULL
    GROUP BY ALL
)
SELECT contract_id, count(*) AS planned_items, count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay > 0) AS late, planned_items - on_time - late AS never_received,
    avg(delay) FILTER (delay > 0) AS mean_days_late,
    (max(delay) FILTER (delay > 0))::INT AS max_days_late
FROM delays
GROUP BY contract_id
"""

DISPATCHED_VS_BOOKED = """
WITH sent AS (
    SELECT org_id AS region_id, coalesce(main_item_id, item_id) AS canonical_item_id,
        sum(qty) AS copies
    FROM sack_lines
    JOIN shipments USING (shipment_id)
    JOIN destinations USING (destination_id)
    LEFT JOIN issues USING (item_id)
    WHERE retail = 1 AND org_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), taken_in AS (
    SELECT region_id, coalesce(main_item_id, item_id) AS canonical_item_id, sum(received) AS copies
    FROM retail_ledger LEFT JOIN issues USING (item_id)
    WHERE ready = 1 AND region_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, canonical_item_id, coalesce(s.copies, 0)::BIGINT AS dispatched,
    coalesce(t.copies, 0)::DECIMAL(28,6) AS booked,
    (dispatched - booked)::DECIMAL(28,6) AS difference,
    if(s.region_id IS NULL, 'ledger', if(t.region_id IS NULL, 'dispatch', 'both')) AS seen_in
FROM sent s FULL JOIN taken_in t USING (region_id, canonical_item_id)
"""
