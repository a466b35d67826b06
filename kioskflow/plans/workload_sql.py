"""Reference DuckDB SQL for the workload reports, using default settings."""

from kioskflow.plans.dispatch_sql import build_dispatch_query

_MEASURES = """
    sum(manifest_share) AS manifests, sum(checked_qty)::BIGINT AS checked_qty,
    sum(shipment_share) AS shipments, sum(sack_share) AS sacks,
    sum(pack_picks)::BIGINT AS pack_picks, sum(packs)::BIGINT AS packs,
    sum(loose_picks)::BIGINT AS loose_picks, sum(loose_copies)::BIGINT AS loose_copies,
    sum(pack_equiv) AS pack_equiv, sum(weight_kg) AS weight_kg,
    0.0175 * sum(sack_share) + sum(line_sleeve_kg) AS sleeve_kg,
    sum(total_pages * manifest_share) AS paper_pages, count(DISTINCT item_id) AS items
"""

_SORT_TYPE_COLUMN = "coalesce(r.sort_type, 0) AS sort_type"

_WORKLOAD_BY_SEGMENT_SQL = f"""
SELECT {_SORT_TYPE_COLUMN}, product, sort_mode, {_MEASURES}
FROM reported r
GROUP BY r.sort_type, product, sort_mode
ORDER BY 1, 2 NULLS FIRST, 3
"""

DISPATCH_WORKLOAD = build_dispatch_query(_WORKLOAD_BY_SEGMENT_SQL)

WORKLOAD_SUMMED_CHECKS = build_dispatch_query(
    _WORKLOAD_BY_SEGMENT_SQL, summed_checks=True
)

_PAGE_MEASURES = """
    sum(manifest_share * coalesce(annex_pages, 0)) AS annex_pages,
    sum(manifest_share * coalesce(general_pages, 0)) AS general_pages,
    sum(manifest_share * coalesce(unload_list_pages, 0)) AS unload_list_pages,
    sum(manifest_share * coalesce(route_list_pages, 0)) AS route_list_pages,
    sum(manifest_share * coalesce(trip_sheet_pages, 0)) AS trip_sheet_pages,
    sum(manifest_share * coalesce(register_pages, 0)) AS register_pages
"""

PAPER_BY_FORM = build_dispatch_query(f"""
SELECT {_SORT_TYPE_COLUMN}, product, sort_mode, {_PAGE_MEASURES}
FROM reported r LEFT JOIN paperwork USING (manifest_id)
GROUP BY r.sort_type, product, sort_mode
""")

WORKLOAD_BY_SUFFIX_PICKUP = build_dispatch_query(f"""
SELECT {_SORT_TYPE_COLUMN}, product, sort_mode, upper(rtrim(suffix, ' ')) AS suffix_key, pickup,
    {_MEASURES}
FROM reported r
GROUP BY r.sort_type, product, sort_mode, suffix_key, pickup
""")

WORKLOAD_BY_SHIPMENT = build_dispatch_query(f"""
SELECT shipment_id, product, shipment_no, {_SORT_TYPE_COLUMN}, sort_mode, suffix, pickup, {_MEASURES}
FROM reported r JOIN shipments USING (shipment_id)
GROUP BY shipment_id, product, shipment_no, r.sort_type, sort_mode, suffix, pickup
""")

BRANCH_WORKLOAD_ROLLUP = build_dispatch_query(f"""
, charged AS (
    FROM reported JOIN shipments USING (shipment_id) LEFT JOIN destinations USING (destination_id)
)
SELECT 'branch_product' AS level, org_id, product, {_MEASURES} FROM charged GROUP BY org_id, product
UNION ALL SELECT 'branch', org_id, NULL, {_MEASURES} FROM charged GROUP BY org_id
UNION ALL SELECT 'product', NULL, product, {_MEASURES} FROM charged GROUP BY product
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM charged HAVING count(*) > 0
""")

WORKLOAD_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"SELECT {leaflet_max_g} AS leaflet_max_g, {large_run_min} AS large_run_min, * FROM ("
    + build_dispatch_query(
        f"SELECT product, {_MEASURES} FROM reported GROUP BY product",
        leaflet_max_g=leaflet_max_g,
        large_run_min=large_run_min,
    )
    + ")"
    for leaflet_max_g in (20, 50, 100)
    for large_run_min in (100, 1000, 10000)
)


def build_labour_hours_sql(group_keys: str, condition: str = "true") -> str:
    """Build labour hours SQL by day, `group_keys` and sort mode for lines matching `condition`."""
    return build_dispatch_query(f"""
, daily AS (
    SELECT sent_ts::DATE AS sent_date, {group_keys}, sort_mode, sum(manifest_share) AS manifests,
        sum(shipment_share) AS shipments, sum(sack_share) AS sacks,
        sum(pack_picks)::BIGINT AS pack_picks, sum(loose_picks)::BIGINT AS loose_picks,
        sum(total_pages * manifest_share) AS paper_pages
    FROM reported JOIN shipments USING (shipment_id) JOIN issues USING (item_id)
    WHERE {condition}
    GROUP BY ALL
)
SELECT d.*, norm_id, CASE WHEN norm_id IS NOT NULL THEN list_sum([
        0, d.manifests * manifest_min, d.shipments * shipment_min, sacks * sack_min,
        pack_picks * pack_pick_min, loose_picks * loose_pick_min, paper_pages * page_min
    ]) / 60 END AS hours
FROM daily d LEFT JOIN LATERAL (
    FROM labour_norms n
    WHERE upper(rtrim(n.sort_mode, ' ')) = upper(d.sort_mode) AND valid_from <= sent_date
    ORDER BY valid_from DESC, norm_id DESC LIMIT 1
) ON true
""")


LABOUR_HOURS = build_labour_hours_sql("sort_type, product")

_ALL_LEVELS_SQL = f"""
SELECT
    CASE 0 WHEN grouping(pickup) THEN 'suffix_pickup' WHEN grouping(org_id) THEN 'branch'
        WHEN grouping(shipment_id) THEN 'shipment' ELSE 'summary' END AS level,
    sort_type, product, sort_mode, suffix_key, pickup, org_id, shipment_id, {_MEASURES}, {_PAGE_MEASURES}
FROM (
    SELECT r.*, upper(rtrim(suffix, ' ')) AS suffix_key, org_id,
        p.* EXCLUDE (manifest_id, total_pages)
    FROM reported r LEFT JOIN paperwork p ON p.manifest_id = r.manifest_id
    JOIN shipments USING (shipment_id) LEFT JOIN destinations USING (destination_id)
)
GROUP BY sort_type, product, sort_mode,
    GROUPING SETS ((), (suffix_key, pickup), (org_id), (shipment_id))
"""

WORKLOAD_AT_ALL_LEVELS = " UNION ALL ".join(
    f"SELECT {leaflet_max_g} AS leaflet_max_g, {large_run_min} AS large_run_min, * FROM ("
    + build_dispatch_query(
        _ALL_LEVELS_SQL, leaflet_max_g=leaflet_max_g, large_run_min=large_run_min
    )
    + ")"
    for leaflet_max_g, large_run_min in ((30, 200), (80, 2000))
)

_MONTH_STARTS = [f"2024-{month:02}-01" for month in range(1, 13)] + ["2025-01-01"]

MONTHLY_WORKLOAD = " UNION ALL ".join(
    f"SELECT DATE '{begin}' AS month_start, * FROM ("
    + build_dispatch_query(
        f"SELECT sort_type, product, sort_mode, {_MEASURES} FROM reported GROUP BY ALL",
        begin,
        end,
    )
    + ")"
    for begin, end in zip(_MONTH_STARTS, _MONTH_STARTS[1:])
)
