"""Assign titles to picking zones to minimise zone visits per sack without overloading any zone.

The optimiser is a local search. Each pass computes, across all sacks, the visits saved by moving
any title to any zone. Sacks are materialised once as arrays of titles, so a pass shuffles only
per-title sums. Many titles are moved per step, and the next pass checks whether the step helped.

If it did not, the search falls back to a one-way step, in which source and target zones are
disjoint. Removing several titles from a zone saves at least the sum of their individual savings,
and adding several costs at most the sum of their individual costs, so this step is at least as good
as any single move. The search stops when a step no longer saves more than the minimum threshold.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.operators.joins import lookup
from kioskflow.sources.workspace import ScratchScope, ship_package, tabulate

# Bounds memory use: the driver holds a few numbers per title and zone, and a sack's titles form one array.
MAX_TITLES = 2_000_000


@dataclass(frozen=True)
class ZoneRules:
    zones: int = 6
    # Zone capacity as a percentage of the mean load. The baseline's maximum load applies if it is higher.
    load_percent: int = 110
    # A step is accepted only if it saves more than this fraction of total visits.
    min_saving: float = 0.0005


class _Layout(NamedTuple):
    zone_of: np.ndarray
    visits: np.ndarray  # indexed by zone
    savings: np.ndarray  # indexed by title and target zone


def optimize_zone_layout(
    sack_titles: DataFrame, rules: ZoneRules = ZoneRules()
) -> DataFrame:
    """Assign each title a 1-based `zone`, given distinct (`sack_id`, `family_id`) rows.

    A title's load is the number of `sacks` that contain it. `baseline_zone` comes from greedy load
    balancing alone: titles are assigned in descending order of load to the least loaded zone. The
    optimised layout never needs more visits than the baseline. `zone_load` and `zone_visits` are
    the totals for the title's assigned zone.
    """
    spark = sack_titles.sparkSession
    with ScratchScope():
        sack_titles = tabulate(sack_titles)
        sack_counts = sack_titles.groupBy("family_id").agg(F.count("*").alias("sacks"))
        titles = (
            sack_counts.orderBy(F.desc("sacks"), "family_id")
            .limit(MAX_TITLES + 1)
            .toArrow()
        )
        if len(titles) > MAX_TITLES:
            raise ValueError(f"Zones can be laid out for at most {MAX_TITLES} titles")
        title_indices = pa.table(
            {"family_id": titles["family_id"], "title": np.arange(len(titles))}
        )
        sacks = tabulate(
            lookup(
                sack_titles, spark.createDataFrame(title_indices), "family_id", "inner"
            )
            .groupBy("sack_id")
            .agg(F.sort_array(F.collect_list("title")).alias("titles"))
            .groupBy("titles")
            .count()
        )
        loads = titles["sacks"].to_numpy()
        baseline = _balance_zone_loads(loads, rules.zones)
        zone_of, visits, _ = _run_local_search(sacks, loads, baseline, rules)
    zone_columns = {
        "baseline_zone": baseline + 1,
        "zone": zone_of + 1,
        "zone_load": _compute_zone_loads(zone_of, loads, rules.zones)[zone_of],
        "zone_visits": visits[zone_of],
    }
    return spark.createDataFrame(
        pa.table(dict(zip(titles.column_names, titles.columns)) | zone_columns)
    )


def _balance_zone_loads(loads: np.ndarray, num_zones: int) -> np.ndarray:
    zone_of = np.zeros(len(loads), np.int32)
    load_heap = [(0, zone) for zone in range(num_zones)]
    for title, load in enumerate(loads.tolist()):
        zone_load, zone_of[title] = load_heap[0]
        heapq.heapreplace(load_heap, (zone_load + load, zone_of[title]))
    return zone_of


def _compute_zone_loads(
    zone_of: np.ndarray, loads: np.ndarray, num_zones: int
) -> np.ndarray:
    return np.bincount(zone_of, loads, num_zones).astype(np.int64)


def _run_local_search(
    sacks: DataFrame, loads: np.ndarray, baseline: np.ndarray, rules: ZoneRules
) -> _Layout:
    configured_capacity = int(loads.sum()) * rules.load_percent // (100 * rules.zones)
    capacity = max(
        _compute_zone_loads(baseline, loads, rules.zones).max(), configured_capacity
    )
    layout = _evaluate_layout(sacks, baseline, rules.zones)
    while True:
        headroom = capacity - _compute_zone_loads(layout.zone_of, loads, rules.zones)
        best_saving = (layout.savings * (loads[:, None] <= headroom)).max(initial=0)
        total_visits = layout.visits.sum()
        if best_saving == 0:
            return layout
        candidate = _evaluate_layout(
            sacks,
            _apply_best_moves(layout, loads, headroom, one_way=False),
            rules.zones,
        )
        if total_visits - candidate.visits.sum() < best_saving:
            candidate = _evaluate_layout(
                sacks,
                _apply_best_moves(layout, loads, headroom, one_way=True),
                rules.zones,
            )
        if total_visits - candidate.visits.sum() <= rules.min_saving * total_visits:
            return layout
        layout = candidate


def _apply_best_moves(
    layout: _Layout, loads: np.ndarray, headroom: np.ndarray, *, one_way: bool
) -> np.ndarray:
    """Return the zone assignment after applying all improving moves that fit, largest saving first."""
    zone_of = layout.zone_of.copy()
    headroom = headroom.copy()
    source_zones = set()
    target_zones = set()
    moves = np.argwhere(layout.savings > 0)
    for title, target in moves[
        np.argsort(-layout.savings[tuple(moves.T)], kind="stable")
    ]:
        source = layout.zone_of[title]
        violates_one_way = one_way and (
            source in target_zones or target in source_zones
        )
        if (
            zone_of[title] == source
            and loads[title] <= headroom[target]
            and not violates_one_way
        ):
            zone_of[title] = target
            headroom[[source, target]] += loads[title], -loads[title]
            source_zones.add(source)
            target_zones.add(target)
    return zone_of


def _evaluate_layout(sacks: DataFrame, zone_of: np.ndarray, num_zones: int) -> _Layout:
    """Compute visits and savings in one pass over distinct `titles` arrays, weighted by sack `count`."""
    ship_package(sacks.sparkSession)
    zone_broadcast = sacks.sparkSession.sparkContext.broadcast(zone_of)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (
                _count_visits_and_savings(b, zone_broadcast.value, num_zones)
                for b in batches
            ),
            np.zeros(1),
        )
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"place": indices, "total": totals.ravel()[indices].astype(np.int64)}
        )

    partial_totals = sacks.mapInArrow(aggregate_partition, "place long, total long")
    sparse_totals = (
        partial_totals.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    zone_broadcast.destroy()
    totals = np.zeros((len(zone_of) + 1, num_zones), np.int64)
    totals.ravel()[sparse_totals["place"].to_numpy()] = sparse_totals[
        "total"
    ].to_numpy()
    return _Layout(zone_of, totals[0], totals[1:])


def _count_visits_and_savings(
    sacks: pa.RecordBatch, zone_of: np.ndarray, num_zones: int
) -> np.ndarray:
    """Return a matrix with visits per zone in row 0, then one row per title of savings per target zone."""
    title_idx = sacks["titles"].flatten().to_numpy()
    weights = sacks["count"].to_numpy()
    sack_idx = np.repeat(np.arange(len(sacks)), sacks["titles"].value_lengths())
    zone_idx = zone_of[title_idx]
    title_counts = np.bincount(
        sack_idx * num_zones + zone_idx, minlength=len(sacks) * num_zones
    ).reshape(-1, num_zones)
    gain = weights[sack_idx] * (title_counts[sack_idx, zone_idx] == 1)
    line_savings = (
        (zone_idx != z) * gain - weights[sack_idx] * (title_counts[sack_idx, z] == 0)
        for z in range(num_zones)
    )
    savings = [np.bincount(title_idx, saving, len(zone_of)) for saving in line_savings]
    return np.vstack([weights @ (title_counts > 0), np.column_stack(savings)])
