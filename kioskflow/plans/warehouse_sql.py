"""Reference DuckDB SQL for the warehouse jobs with exact results, using default settings."""

from kioskflow.plans.dispatch_sql import SHIPMENT_ROUTING

UNLOAD_POINT_LOADS = f"""
SELECT sent_ts::DATE AS sent_date, r.trip_id, upper(rtrim(unload_name, ' ')) AS unload_key,
    count(DISTINCT shipment_id) AS shipments, count(DISTINCT sack_id) AS sacks,
    coalesce(sum(qty), 0)::BIGINT AS copies, coalesce(sum(qty * weight_g / 1000), 0) AS weight_kg
FROM ({SHIPMENT_ROUTING}) r
JOIN shipments USING (shipment_id)
LEFT JOIN sack_lines USING (shipment_id)
LEFT JOIN issues USING (item_id)
GROUP BY ALL
"""

UNLOAD_CHAIN_TERMINALS = f"""
WITH RECURSIVE links AS (
    SELECT route_id, 'air' AS mode, air_unload_id AS link FROM routes
    UNION ALL SELECT route_id, 'rail', rail_unload_id FROM routes
), steps AS (
    FROM links WHERE link <> route_id AND link IN (SELECT route_id FROM routes)
), walks AS (
    SELECT mode, route_id AS origin, route_id, [route_id] AS visited FROM links
    UNION ALL
    SELECT mode, origin, link, list_append(visited, link)
    FROM walks JOIN steps USING (mode, route_id) WHERE NOT list_contains(visited, link)
), own AS (
    SELECT route_id AS origin, if(channel_type = 1, 'air', 'rail') AS mode, count(*) AS sent
    FROM ({SHIPMENT_ROUTING}) GROUP BY ALL
), terminals AS (
    SELECT origin, mode, route_id AS terminal_route_id, (len(visited) - 1)::INT AS hops
    FROM walks ANTI JOIN steps USING (mode, route_id)
), flows AS (
    SELECT route_id AS origin, mode, coalesce(sum(sent), 0)::BIGINT AS through_shipments
    FROM walks LEFT JOIN own USING (origin, mode) GROUP BY route_id, mode
)
SELECT origin AS route_id, mode, terminal_route_id, hops, coalesce(sent, 0) AS own_shipments,
    through_shipments
FROM flows LEFT JOIN terminals USING (origin, mode) LEFT JOIN own USING (origin, mode)
"""

ISSUE_ROOT_RESOLUTION = """
WITH RECURSIVE steps AS (
    SELECT item_id AS here, main_item_id FROM issues
    WHERE main_item_id <> item_id AND main_item_id IN (SELECT item_id FROM issues)
), walks AS (
    SELECT item_id, item_id AS here, [item_id] AS visited FROM issues
    UNION ALL
    SELECT item_id, main_item_id, list_append(visited, main_item_id)
    FROM walks JOIN steps USING (here) WHERE NOT list_contains(visited, main_item_id)
), resolved AS (
    SELECT item_id, coalesce(main_item_id, item_id) AS canonical_item_id, here AS root_item_id,
        (len(visited) - 1)::INT AS hops, coalesce(sent, 0)::BIGINT AS copies
    FROM issues
    LEFT JOIN (FROM walks ANTI JOIN steps USING (here)) USING (item_id)
    LEFT JOIN (SELECT item_id, sum(qty) AS sent FROM sack_lines GROUP BY ALL) USING (item_id)
)
SELECT *,
    (sum(copies) FILTER (root_item_id IS NOT NULL) OVER (PARTITION BY root_item_id))::BIGINT
        AS root_copies
FROM resolved
"""

ISSUE_STOCK_BALANCE = """
WITH movements AS (
    SELECT retail, item_id, receipt_ts AS moved_ts,
        coalesce(qty_received, 0)::BIGINT + coalesce(qty_error, 0) AS arriving, 0 AS leaving
    FROM receipt_lines
    UNION ALL
    SELECT retail, item_id, sent_ts, 0, coalesce(qty, 0)
    FROM sack_lines JOIN shipments USING (shipment_id)
), daily AS (
    SELECT retail, coalesce(main_item_id, item_id) AS canonical_item_id,
        moved_ts::DATE AS stock_date,
        sum(arriving)::BIGINT AS copies_in, sum(leaving)::BIGINT AS copies_out
    FROM movements JOIN issues USING (item_id)
    WHERE moved_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(copies_in - copies_out) OVER so_far)::BIGINT AS balance
FROM daily
WINDOW so_far AS (PARTITION BY retail, canonical_item_id ORDER BY stock_date)
"""

RECEIPT_LOT_TRACING = """
WITH moved AS (
    SELECT retail, coalesce(main_item_id, item_id) AS canonical_item_id, inbound, waybill,
        min(moved_ts) AS moved_ts, sum(copies) AS copies
    FROM (
        SELECT retail, item_id, true AS inbound, receipt_id AS waybill, receipt_ts AS moved_ts,
            coalesce(qty_received, 0)::BIGINT + coalesce(qty_error, 0) AS copies
        FROM receipt_lines
        UNION ALL
        SELECT retail, item_id, false, shipment_id, sent_ts, qty
        FROM sack_lines JOIN shipments USING (shipment_id)
    ) m JOIN issues USING (item_id)
    WHERE m.moved_ts IS NOT NULL
    GROUP BY ALL HAVING sum(m.copies) > 0
), ranges AS (
    -- An endless last lot and draw take up what the other side has too much.
    SELECT *, sum(copies) OVER (
        PARTITION BY retail, canonical_item_id, inbound ORDER BY moved_ts NULLS LAST, waybill
    ) AS upto
    FROM (
        FROM moved UNION
        SELECT retail, canonical_item_id, unnest([true, false]), NULL, NULL, 1e18::BIGINT FROM moved
    )
)
SELECT l.retail, l.canonical_item_id, l.waybill AS receipt_id, d.waybill AS shipment_id,
    (least(l.upto, d.upto) - greatest(l.upto - l.copies, d.upto - d.copies))::BIGINT AS copies,
    (d.moved_ts::DATE - l.moved_ts::DATE)::INT AS days_in_stock
FROM ranges l JOIN ranges d
    ON l.retail IS NOT DISTINCT FROM d.retail AND l.canonical_item_id = d.canonical_item_id
WHERE l.inbound AND NOT d.inbound AND l.upto - l.copies < d.upto AND d.upto - d.copies < l.upto
    AND coalesce(l.waybill, d.waybill) IS NOT NULL
"""

CO_PACKED_FAMILIES = """
WITH titles AS (
    SELECT sack_id, family_id, count(*) OVER (PARTITION BY family_id) AS sacks
    FROM sack_lines JOIN issues USING (item_id)
    WHERE qty > 0 AND family_id IS NOT NULL
    GROUP BY sack_id, family_id
)
SELECT a.family_id AS family_a, b.family_id AS family_b, count(*) AS sacks_both,
    a.sacks AS sacks_a, b.sacks AS sacks_b,
    sacks_both * (SELECT count(DISTINCT sack_id) FROM titles) / (a.sacks * b.sacks) AS lift
FROM titles a JOIN titles b ON a.sack_id = b.sack_id AND a.family_id < b.family_id
GROUP BY a.family_id, b.family_id, a.sacks, b.sacks
"""

PACK_SIZE_OPTIONS = """
WITH lines AS (
    SELECT family_id, qty, pack_size, unnest([5, 10, 20, 25, 40, 50, 100]) AS tried
    FROM sack_lines JOIN shipments USING (shipment_id) JOIN issues USING (item_id)
    WHERE qty > 0 AND family_id IS NOT NULL AND sent_ts BETWEEN '2024-01-01' AND '2025-01-01'
), best AS (
    SELECT DISTINCT ON (family_id) family_id, count(*) AS lines,
        sum(if(pack_size > 0, qty // pack_size + qty % pack_size, qty))::BIGINT AS handfuls,
        tried, sum(qty // tried + qty % tried)::BIGINT AS fewest
    FROM lines
    GROUP BY family_id, tried
    ORDER BY fewest, tried
)
SELECT family_id, lines, handfuls, CASE WHEN fewest < handfuls THEN tried END AS best_pack_size,
    least(fewest, handfuls) AS best_handfuls, handfuls - best_handfuls AS handfuls_saved
FROM best
"""

SHIPMENT_CONSOLIDATION = """
WITH drops AS (
    SELECT destination_id, trip_id, sent_ts::DATE, count(DISTINCT shipment_id) AS waybills,
        count(DISTINCT sack_id) AS used, coalesce(sum(qty * weight_g / 1000), 0) AS weight_kg
    FROM sack_lines JOIN shipments USING (shipment_id) LEFT JOIN issues USING (item_id)
    WHERE sent_ts BETWEEN '2024-01-01' AND '2025-01-01'
        AND destination_id IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT org_id, sum(waybills)::BIGINT AS shipments, count(*) AS shipments_needed,
    sum(used)::BIGINT AS sacks,
    sum(least(used, greatest(ceil(round(weight_kg / 14.5, 9)), 1)))::BIGINT AS sacks_needed
FROM drops LEFT JOIN destinations USING (destination_id)
GROUP BY org_id
"""
