"""Generate small random input tables that are dense in edge cases.

IDs are drawn from small ranges to produce collisions, dangling references and cycles. Any non-key
column may be null, rows are duplicated, quantities may be zero, negative or extreme, and
timestamps fall on period boundaries.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

MAX_INT32 = 2**31 - 1

NAMES = [
    "Вестник",
    "вестник  ",
    "ВЕСТНИК",
    " Вестник",
    "Hub",
    "hub ",
    "Ёж",
    "",
    "z" * 300,
]
SHIPMENT_NUMBERS = [
    "1",
    "2/L",
    "3/l ",
    "4/В",
    "5/в",
    "6/B",
    "В7",
    "8/123456789В",
    "9/2/L",
    "/",
    "10/Д",
    "",
]
SORT_MODES = ["линия", "ЛИНИЯ  ", " линия", "ручная", "Ручная", "ночная"]
FORM_LISTS = [[], [1, 2, 3, 4, 5, 7], [2, 2, 7, 7, 7, None], [4, 4, 3, 6], [5]]

_BOUNDARY_DATES = [
    datetime(2024, month, day) for month in range(1, 13) for day in (1, 15)
]
_BOUNDARY_DATES += [datetime(2023, 7, 5), datetime(2025, 1, 1), datetime(2025, 1, 20)]
_OFFSETS = [
    timedelta(milliseconds=-3),
    timedelta(0),
    timedelta(0),
    timedelta(days=4, hours=15),
]
BOUNDARY_TIMESTAMPS = [
    boundary + offset for boundary in _BOUNDARY_DATES for offset in _OFFSETS
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_row(*domains: Sequence) -> tuple:
        return tuple(
            None if rng.random() < 0.06 else rng.choice(domain) for domain in domains
        )

    def sample_per_key(keys: Sequence[int], *domains: Sequence) -> list[tuple]:
        return [(key, *sample_row(*domains)) for key in keys]

    def sample_with_duplicates(count: int, *domains: Sequence) -> list[tuple]:
        rows = [sample_row(*domains) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def prepend_random_key(keys: Sequence[int], rows: list[tuple]) -> list[tuple]:
        return [(rng.choice(keys), *row) for row in rows]

    family_ids = [*range(-1, 7), 706, 59563]
    item_ids = range(-2, 30)
    outlet_ids = range(-1, 12)
    route_ids = range(45)
    destination_ids = range(60)
    manifest_ids = [0, 0, 0, 0, 1, 2, 3, 2**40, -5]
    shipment_ids = range(400)
    sack_ids = [*range(150), 2**50, -(2**30)]
    flags = [0, 0, 0, 1, 1, 1, 2]
    quantities = [*range(13), 25, 100, -7, MAX_INT32]
    rules = [
        None,
        *({"sort_type": sort_type, "valid_until": None} for sort_type in (None, 0, 2)),
    ]
    rules += [
        dict(zip(rules[1], sample_row([0, 1, 3], _BOUNDARY_DATES[10:14])))
        for _ in range(6)
    ]
    rule_lists = [rng.choices(rules, k=size % 5) for size in range(15)]

    deliveries = sample_with_duplicates(
        1500,
        [1, 1, 1, 2, 3],
        outlet_ids,
        [*family_ids, 99],
        item_ids[:8],
        BOUNDARY_TIMESTAMPS,
    )
    booking_domains = (
        [0, 1, 2, 5, 5, 9, -1, 2.505],
        [0, -1, -2, -5, -5, 3, -0.335],
        [0, 9.9, 25, 120.5],
    )
    ledger = [
        (
            *delivery,
            *sample_row(*booking_domains, [1] * 9 + [0, 2], BOUNDARY_TIMESTAMPS),
        )
        for delivery in deliveries
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    # Add one region whose only outlet ID is null and one whose only family ID is null.
    ledger.append((4, None, 1, 1, "2024-10-01", 3, -1, 5, 1))
    ledger.append((5, 1, None, 1, "2024-10-01", 3, -1, 5, 1))

    main_item_ids = [*item_ids, *item_ids[:3], 77, *[None] * 25]
    weight_checks = sample_with_duplicates(
        500, [*sack_ids[60:], 999], BOUNDARY_TIMESTAMPS, item_ids[:16], quantities
    )
    return {
        "families": sample_per_key(family_ids, NAMES),
        "issues": sample_per_key(
            item_ids,
            main_item_ids,
            [*family_ids[1:], 99],
            [0, 19.5, 50, 800],
            [0, 1, 5, 12, -4],
        ),
        "outlets": sample_per_key(
            outlet_ids[:-1], NAMES, [0, 0, 0, 1, 2], [-1, 0, 3, 7, 50]
        ),
        "retail_ledger": ledger,
        "planned_supplies": sample_with_duplicates(
            600, range(9), range(4), range(5), flags, range(33), BOUNDARY_TIMESTAMPS
        ),
        "receipt_lines": prepend_random_key(
            range(40),
            sample_with_duplicates(
                900,
                flags,
                BOUNDARY_TIMESTAMPS,
                [1, 2, 16, 100, 4],
                [*item_ids, 88],
                [0, 10, 100, 500, -300],
                [0, 0, -10, 5, None],
                [20, 50, 50.5, *[99.9] * 8, *[400] * 20],
            ),
        ),
        "manifests": sample_per_key(
            sorted(set(manifest_ids) - {3}), range(4), [1, 1, 2, 6], FORM_LISTS
        ),
        "routes": sample_per_key(
            route_ids, NAMES, range(50), range(50), ["7 ", "1234", "", "А1", "007"]
        ),
        "destinations": sample_per_key(
            destination_ids, NAMES, range(47), range(4), rule_lists
        ),
        "shipments": sample_per_key(
            shipment_ids,
            manifest_ids,
            range(4),
            [1, 6, 15],
            range(62),
            range(17),
            flags,
            BOUNDARY_TIMESTAMPS,
            SHIPMENT_NUMBERS,
        ),
        "sack_lines": prepend_random_key(
            sack_ids,
            sample_with_duplicates(2500, range(410), [*item_ids, 88], quantities),
        ),
        "weight_checks": [
            (line_id, *row)
            for line_id, row in enumerate(prepend_random_key(range(4), weight_checks))
        ],
        "labour_norms": sample_per_key(
            range(25), SORT_MODES, BOUNDARY_TIMESTAMPS[20:40], *[[0, 0.5, 2, 7.25]] * 6
        ),
        "issue_costs": sample_per_key(
            [*item_ids[2:], 88], [0, 8, 20.5, 200], [0, 3, 8, 25]
        ),
    }
