"""Near-duplicate detection by embedding cosine similarity, using an inverted multi-index.

Each distinct vector is assigned to its nearest (home) cell and probes the next nearest cells in two
passes. The first pass shuffles only a code quantised to four bits per dimension, along with its
angular error. This is enough to prune, without false negatives, probes that have no match in the
cell. The second pass verifies the remaining probes with the exact vectors. Tasks return a count and
one edge per vector rather than all pairs, and skewed cells are split into tiles.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core import nibbles
from kioskflow.llm.core.batches import (
    Columns,
    map_chunks,
    map_groups,
    to_list_array,
    to_matrix,
)
from kioskflow.llm.core.components import union_pairs, with_component_ids
from kioskflow.llm.core.groups import TILE_COLUMNS, SaltedTable, assign_tiles
from kioskflow.llm.dedup.multi_index import MultiIndex, batch_slices, normalise_vectors
from kioskflow.llm.dedup.recall import IndexReport, IndexSettings, build_tuned_index
from kioskflow.sources.workspace import ScratchScope, tabulate

EDGE_SCHEMA = "node long, root long, links long"

# Index up to this many of the most common vector lengths. The rest use tiled all-pairs comparison.
INDEXED_LENGTHS = 8

# Well above the rounding error of a cosine computed in single precision.
ROUNDING_TOLERANCE = 1e-3


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    report: Callable[[IndexReport], None] = logging.getLogger(__name__).info,
) -> DataFrame:
    """Return one row per vector with its ID, `n_links`, `component_id` and a `kept` flag.

    Two vectors are linked if the index makes them a candidate pair and their cosine similarity, in
    double precision, is at least `min_cosine`. `n_links` counts the other directly linked rows.
    `component_id` is the smallest ID in the connected component, and the row with that ID is kept.
    The recall of each index is passed to `report`, which logs it by default.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Only vectors of the same length can be linked. Identical vectors, including duplicate rows, are
    always linked. A row with a null ID can connect other rows, but never provides a `component_id`
    and is not kept. No other columns are read, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < settings.target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    rows = rows.withColumn("digest", _digest_if_valid(F.col("vector")))
    component_id = F.coalesce("component_id", "id")
    with ScratchScope() as scratch:
        clusters = scratch.keep(
            tabulate(_cluster_vectors(rows, min_cosine, settings, report))
        )
    return (
        SaltedTable(rows.drop("vector"))
        .with_lookup(clusters, ["digest"])
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
        )
    )


def _cluster_vectors(
    rows: DataFrame, min_cosine: float, settings: IndexSettings, report: Callable
) -> DataFrame:
    nodes = tabulate(
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    probes = reduce(
        DataFrame.unionByName,
        _candidate_cell_probes(nodes, min_cosine, settings, report),
    )
    verify_tile = partial(_verify_tile_candidates, min_cosine=min_cosine)
    edges = tabulate(
        _map_tiles(probes, ["length", "cell"], settings, verify_tile, EDGE_SCHEMA)
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = (
        nodes.drop("vector").join(link_counts, "node", "left").fillna(0, ["links"])
    )
    return with_component_ids(nodes_with_counts, edges.where("node != root")).select(
        "digest",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )


def _digest_if_valid(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    hashes = F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    return F.when(is_valid, F.struct(*hashes))


def _candidate_cell_probes(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings, report: Callable
) -> Iterator[DataFrame]:
    """Yield exact vectors with all their `cells`, one row per `cell` that may contain a match."""
    length = F.col("length")
    nodes = nodes.withColumn("length", F.size("vector"))
    exact_vectors = nodes.select("node", "copies", "vector", length)
    length_counts = (
        nodes.groupBy(length).count().where(F.col("count") > max(settings.cell_rows, 1))
    )
    indexed_counts = dict(
        length_counts.orderBy(F.desc("count"), length).take(INDEXED_LENGTHS)
    )
    single_cell = {
        "cell": F.lit(0).cast("long"),
        "cells": F.lit([0]).cast("array<long>"),
    }
    yield exact_vectors.where(~length.isin(list(indexed_counts))).withColumns(
        single_cell
    )

    for dim, count in indexed_counts.items():
        dim_nodes = nodes.where(length == dim)
        index, index_report = build_tuned_index(
            dim_nodes, dim, count, min_cosine, settings
        )
        report(index_report)
        assignments = tabulate(_assign_cells(dim_nodes, index, index_report.probes))
        probes = assignments.select(
            "node", "code", "error", F.posexplode("cells").alias("turn", "cell")
        )
        filter_tile = partial(_filter_tile_candidates, min_cosine=min_cosine)
        candidates = _map_tiles(
            probes, ["cell"], settings, filter_tile, "node long, cell long"
        )
        candidate_cells = tabulate(
            candidates.groupBy("node").agg(F.collect_set("cell").alias("cell"))
        )
        candidate_vectors = exact_vectors.join(candidate_cells, "node").join(
            assignments.select("node", "cells"), "node"
        )
        yield candidate_vectors.withColumn("cell", F.explode("cell"))


def _assign_cells(nodes: DataFrame, index: MultiIndex, n_probes: int) -> DataFrame:
    """Return each vector's nearest `cells`, quantised `code` and angular quantisation `error`."""

    def assign_batch(rows: pa.RecordBatch) -> Columns:
        vectors = normalise_vectors(to_matrix(rows["vector"]))
        codes = nibbles.pack_unit_vectors(vectors)
        residual_norms = np.linalg.norm(
            vectors - _decode_vectors(codes)[:, : vectors.shape[1]], axis=1
        )
        cells = to_list_array(index.nearest_cells(vectors, n_probes))
        return (
            rows["node"],
            cells,
            codes,
            (2 * np.arcsin(residual_norms / 2)).astype(np.float32),
        )

    schema = "node long, cells array<long>, code binary, error float"
    return map_chunks(nodes.select("node", "vector"), "vector", assign_batch, schema)


def _decode_vectors(codes: pa.Array) -> np.ndarray:
    return nibbles.unpack_unit_vectors(
        nibbles.binary_to_matrix(codes, len(codes[0].as_py()))
    )


def _map_tiles(
    visits: DataFrame,
    keys: list[str],
    settings: IndexSettings,
    produce: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    def process_tiles(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        return (produce(rows[start:end]) for start, end in pairwise(bounds))

    tiles = assign_tiles(visits, keys, "node", settings.slice_rows)
    return map_groups(tiles, [*keys, *TILE_COLUMNS], process_tiles, schema)


def _filter_tile_candidates(tile: pa.RecordBatch, min_cosine: float) -> Columns:
    """Return the probes that may have a match, according to the triangle inequality for angles."""
    vectors = _decode_vectors(tile["code"])
    errors = tile["error"].to_numpy()
    members = np.flatnonzero(tile["turn"].to_numpy() == 0)
    is_candidate = np.zeros(len(tile), bool)
    for batch in batch_slices(len(members), len(tile)):
        batch_members = members[batch]
        max_angles = np.minimum(
            math.acos(min_cosine) + errors[batch_members].max() + errors, math.pi
        )
        is_near = (
            vectors[batch_members] @ vectors.T
            >= np.cos(max_angles) - ROUNDING_TOLERANCE
        )
        is_near[np.arange(len(batch_members)), batch_members] = False
        is_candidate |= is_near.any(axis=0)
        is_candidate[batch_members] |= is_near.any(axis=1)
    return tile["node"].filter(is_candidate), tile["cell"].filter(is_candidate)


def _verify_tile_candidates(tile: pa.RecordBatch, min_cosine: float) -> Columns:
    """Compare the cell's own members with the whole tile, skipping pairs counted elsewhere."""
    vectors = normalise_vectors(to_matrix(tile["vector"]))
    cells = to_matrix(tile["cells"], np.int64)
    nodes, copies, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    low_slice, high_slice = (tile[name][0].as_py() for name in TILE_COLUMNS)
    members = np.flatnonzero(cells[:, 0] == tile["cell"][0].as_py())
    home_cells, home_indices = np.unique(cells[:, 0], return_inverse=True)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch in batch_slices(
        len(members), max(len(tile), len(home_cells) * cells.shape[1])
    ):
        batch_members = members[batch]
        is_match = vectors[batch_members] @ vectors.T >= min_cosine
        # Mutual probes compare a pair twice, so count it only in the lower node ID's home cell.
        is_mutual = (cells[batch_members, :, None] == home_cells).any(axis=1)[
            :, home_indices
        ]
        is_match &= ~is_mutual | (nodes[batch_members, None] < nodes)
        if low_slice != high_slice:
            is_match &= slices[batch_members, None] != slices
        left, right = np.nonzero(is_match)
        np.add.at(link_counts, batch_members[left], copies[right])
        np.add.at(link_counts, right, copies[batch_members[left]])
        union_pairs(roots, batch_members[left], right)
    linked = np.flatnonzero(link_counts)
    return nodes[linked], nodes[roots[linked]], link_counts[linked]
