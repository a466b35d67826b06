"""DuckDB reference queries for the dispatch stages with their default settings."""

SACK_CHECKED_TOTALS = """
SELECT sack_id, item_id, sum(qty)::BIGINT AS checked_qty, count(*) AS check_lines,
    count(DISTINCT check_id) AS checks
FROM weight_checks
WHERE sack_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
"""


def build_dispatch_query(
    select: str,
    begin: str = "2024-01-01",
    end: str = "2025-01-01",
    leaflet_max_g: int = 50,
    large_run_min: int = 1000,
    summed_checks: bool = False,
) -> str:
    """Prefix `select` with a CTE per dispatch stage, keeping duplicate lines as separate rows."""
    begin = f"TIMESTAMP '{begin}'"
    end = f"TIMESTAMP '{end}'"
    period_checks_query = f"""
        SELECT sack_id, item_id, qty AS checked_qty FROM weight_checks
        WHERE checked_ts >= {begin} AND checked_ts < {end}
    """
    checks_query = SACK_CHECKED_TOTALS if summed_checks else period_checks_query
    return f"""
WITH tagged AS (
    SELECT *,
        if(regexp_matches(shipment_no, '/[Ll]'), 'линия', 'ручная') AS sort_mode,
        if(shipment_no NOT LIKE '%/%', 'Нет', regexp_extract(shipment_no, '(?s)/.{{0,9}}'))
            AS suffix,
        if(channel_type IN (6, 10, 15), 'self', 'notself') AS pickup
    FROM shipments
), sent AS (
    FROM tagged WHERE sent_ts BETWEEN {begin} AND {end}
), classes AS (
    SELECT retail, upper(rtrim(family_name, ' ')) AS family_key,
        coalesce(main_item_id, item_id) AS canonical_item_id,
        (sum(qty_received) + sum(qty_error))::BIGINT AS qty, min(r.weight_g) AS min_weight_g,
        qty >= {large_run_min} AS large_run, (min_weight_g <= {leaflet_max_g}) IS TRUE AS leaflet
    FROM receipt_lines r JOIN issues USING (item_id) JOIN families USING (family_id)
    WHERE receipt_ts >= {begin} - INTERVAL 180 DAY AND receipt_ts < {end}
        AND receipt_type IN (1, 2, 3, 5, 6, 9, 10, 16, 100) AND family_id NOT IN (706, 59563)
    GROUP BY retail, family_key, canonical_item_id
    HAVING qty > 0 AND max(receipt_ts) >= {begin}
), routing AS (
    SELECT shipment_id, manifest_id, m.channel_type, trip_id, r.route_id, r.route_name,
        coalesce(rtrim(hub.route_name, ' '), 'ПВ ' || lpad(rtrim(r.wagon, ' '), 3, '0'))
            AS unload_name
    FROM sent
    JOIN manifests m USING (manifest_id)
    JOIN destinations USING (destination_id)
    JOIN routes r USING (route_id)
    LEFT JOIN routes hub ON hub.route_id = if(m.channel_type = 1, r.air_unload_id, r.rail_unload_id)
    WHERE trip_id IS NOT NULL AND m.channel_id IS NOT NULL
), form_rows AS (
    SELECT routing.*, upper(rtrim(unload_name, ' ')) AS unload_key, unnest(form_ids) AS form
    FROM routing JOIN manifests USING (manifest_id)
), sheets AS (
    SELECT manifest_id, form, (count(DISTINCT trip_id) + 13) // 14 AS pages
    FROM form_rows WHERE form IN (1, 5) GROUP BY manifest_id, form
    UNION ALL
    SELECT manifest_id, 4, (count(DISTINCT unload_key) + 31) // 32
    FROM form_rows WHERE form = 4 GROUP BY manifest_id, trip_id
    UNION ALL
    SELECT manifest_id, 3, (count(DISTINCT route_id) + 33) // 34
    FROM form_rows WHERE form = 3 GROUP BY manifest_id, trip_id, unload_key
    UNION ALL
    SELECT manifest_id, 2, 1 + (greatest(count(route_name) - 32, 0) + 39) // 40
    FROM form_rows WHERE form = 2 GROUP BY manifest_id, trip_id
    UNION ALL
    SELECT manifest_id, 7, 1 + (greatest(count(*) - 32, 0) + 39) // 40
    FROM form_rows WHERE form = 7 GROUP BY manifest_id
), paperwork AS (
    SELECT manifest_id,
        sum(if(form = 5, pages, 0))::BIGINT AS annex_pages,
        sum(if(form = 1, pages, 0))::BIGINT AS general_pages,
        sum(if(form = 4, pages, 0))::BIGINT AS unload_list_pages,
        sum(if(form = 3, pages, 0))::BIGINT AS route_list_pages,
        sum(if(form = 2, pages, 0))::BIGINT AS trip_sheet_pages,
        sum(if(form = 7, pages, 0))::BIGINT AS register_pages,
        coalesce(sum(pages), 0)::BIGINT AS total_pages
    FROM (SELECT DISTINCT manifest_id FROM routing) LEFT JOIN sheets USING (manifest_id)
    GROUP BY manifest_id
), sort_types AS (
    SELECT shipment_id, first(sort_type ORDER BY expiry, sort_type NULLS LAST) AS sort_type
    FROM sent s
    LEFT JOIN (
        SELECT destination_id, entry.sort_type, coalesce(entry.valid_until, '2025-01-20') AS expiry
        FROM (SELECT destination_id, unnest(sort_rules) AS entry FROM destinations)
        WHERE entry IS NOT NULL
    ) d ON d.destination_id = s.destination_id AND expiry > sent_ts
    WHERE retail = 1 AND NOT regexp_matches(shipment_no, '[Вв]')
    GROUP BY shipment_id
), shares AS (
    SELECT shipment_id, sack_id, item_id, qty, manifest_id,
        1 / nullif(count(manifest_id) OVER (PARTITION BY manifest_id), 0) AS manifest_share,
        1 / count(*) OVER (PARTITION BY shipment_id) AS shipment_share, sack_share
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY sack_id) AS sack_share FROM sack_lines)
    JOIN sent USING (shipment_id)
), picks AS (
    SELECT shipment_id, sack_id, item_id, qty,
        if(pack_size <> 0, floor(qty / pack_size), 0)::BIGINT AS packs,
        if(pack_size <> 0, qty::BIGINT % pack_size, 0) AS loose_copies,
        if(packs > 0, 1, 0) AS pack_picks, if(loose_copies > 0, 1, 0) AS loose_picks,
        if(pack_size <> 0, qty / pack_size, 0) AS pack_equiv,
        qty * weight_g / 1000 AS weight_kg, 0.0025 * weight_kg AS line_sleeve_kg
    FROM sack_lines JOIN issues USING (item_id)
), facts AS (
    SELECT l.shipment_id, l.sack_id, l.item_id, l.qty, l.manifest_id, sort_type,
        CASE s.retail
            WHEN 1 THEN 'МАП роз'
            WHEN 0 THEN if(leaflet, 'МАП под лист', if(large_run, 'МАП под кр тир', 'МАП под общ'))
        END AS product,
        sort_mode, suffix, pickup, checked_qty, coalesce(total_pages, 0) AS total_pages,
        manifest_share, shipment_share, sack_share, p.* EXCLUDE (item_id, qty)
    FROM shares l
    JOIN (SELECT DISTINCT * EXCLUDE (shipment_id, sack_id) FROM picks) p
        ON p.item_id = l.item_id AND p.qty IS NOT DISTINCT FROM l.qty
    JOIN issues i ON i.item_id = l.item_id
    JOIN sent s ON s.shipment_id = l.shipment_id
    JOIN classes c ON c.retail = s.retail AND canonical_item_id = coalesce(main_item_id, i.item_id)
    LEFT JOIN ({checks_query}) w ON w.sack_id = l.sack_id AND w.item_id = l.item_id
    LEFT JOIN sort_types t ON t.shipment_id = l.shipment_id
    LEFT JOIN paperwork f ON f.manifest_id = l.manifest_id
), reported AS (
    FROM facts WHERE NOT regexp_matches(suffix, '[Вв]')
)
{select}
"""


ISSUE_CLASSES = build_dispatch_query("FROM classes")

SHIPMENT_ROUTING = build_dispatch_query("FROM routing")

MANIFEST_PAPERWORK = build_dispatch_query("FROM paperwork")

RETAIL_SORT_TYPES = build_dispatch_query("FROM sort_types")

SHIPMENT_TAGS = build_dispatch_query(
    "SELECT shipment_id, sort_mode, suffix, pickup FROM sent"
)

LINE_SHARES = build_dispatch_query("FROM shares")

LINE_PICKS = build_dispatch_query("FROM picks SEMI JOIN sent USING (shipment_id)")

DISPATCH_LINE_FACTS = build_dispatch_query("FROM facts")

MANIFEST_SHARE_ALL_TIME = """
SELECT manifest_id, count(*) AS all_lines, 1 / all_lines AS manifest_share,
    count(*) FILTER (sent_ts BETWEEN '2024-01-01' AND '2025-01-01') AS period_lines,
    period_lines / all_lines AS period_portion
FROM sack_lines JOIN shipments USING (shipment_id)
WHERE manifest_id IS NOT NULL
GROUP BY manifest_id
"""
