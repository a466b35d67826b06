import random
from collections import Counter, defaultdict

import pytest

from kioskflow.models import zones
from kioskflow.models.zones import ZoneRules, optimize_zone_layout
from kioskflow.plans.warehouse import picking_zone_layout
from tests.support import create_df, collect_tuples, run_sql

SACK_TITLES_SQL = """
SELECT DISTINCT sack_id, family_id FROM sack_lines JOIN issues USING (item_id)
WHERE qty > 0 AND family_id IS NOT NULL
"""
ZONES = range(1, 7)


def test_layout_is_locally_optimal_within_load_limit(spark, data_dir):
    sacks_by_title = defaultdict(set)
    for sack, title in collect_tuples(run_sql(data_dir, SACK_TITLES_SQL)):
        sacks_by_title[title].add(sack)
    baseline, loads = {}, dict.fromkeys(ZONES, 0)
    for title in sorted(
        sacks_by_title, key=lambda title: (-len(sacks_by_title[title]), title)
    ):
        baseline[title] = min(ZONES, key=loads.get)
        loads[baseline[title]] += len(sacks_by_title[title])
    load_limit = max(*loads.values(), 1.1 * sum(loads.values()) / 6)

    layout_df = picking_zone_layout(spark, data_dir)

    assert [dtype for _, dtype in layout_df.dtypes] == ["bigint"] * 2 + ["int"] * 2 + [
        "bigint"
    ] * 2
    rows = layout_df.collect()
    title_counts = Counter(
        (sack, row.zone) for row in rows for sack in sacks_by_title[row.family_id]
    )
    loads, visits = Counter(zone for _, zone in title_counts.elements()), Counter(
        zone for _, zone in title_counts
    )
    assert {row.family_id: row.baseline_zone for row in rows} == baseline
    assert len(title_counts) <= len(
        {(sack, baseline[t]) for t in sacks_by_title for sack in sacks_by_title[t]}
    )
    for title, sack_count, _, zone, zone_load, zone_visits in rows:
        assert (sack_count, zone_load, zone_visits) == (
            len(sacks_by_title[title]),
            loads[zone],
            visits[zone],
        )
        assert zone_load <= load_limit
        for target_zone in (
            z for z in ZONES if z != zone and loads[z] + sack_count <= load_limit
        ):
            visits_saved = sum(
                (title_counts[s, zone] == 1) - (title_counts[s, target_zone] == 0)
                for s in sacks_by_title[title]
            )
            assert visits_saved <= 0.0005 * len(title_counts)


def test_co_packed_titles_are_assigned_to_same_zone(spark):
    rng = random.Random(0)
    groups = [range(start, start + 10) for start in (0, 10, 20)]
    lines = [
        (sack, title)
        for sack in range(900)
        for title in rng.sample(groups[sack % 3], 3)
    ]
    layout_df = optimize_zone_layout(
        create_df(spark, "sack_id long, family_id long", lines), ZoneRules(3, 125)
    )
    assert set(collect_tuples(layout_df, "zone", "zone_visits")) == {
        (1, 300),
        (2, 300),
        (3, 300),
    }


def test_rejects_title_count_above_driver_limit(spark, monkeypatch):
    monkeypatch.setattr(zones, "MAX_TITLES", 1)
    with pytest.raises(ValueError, match="at most 1 titles"):
        optimize_zone_layout(
            create_df(spark, "sack_id long, family_id long", [(1, 1), (1, 2)])
        )
