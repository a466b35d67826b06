"""Distributed connected components for graphs too large for one machine."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import Columns, map_batches, map_groups
from kioskflow.llm.core.groups import SaltedTable
from kioskflow.sources.workspace import discard, tabulate

EDGE_SCHEMA = "node long, root long"


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. `roots` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges of long ids `node` and `root`.

    Root nodes are omitted from the result. Iterations alternate the two steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star. The
    small-star step is extended to a union-find over each batch. This also runs once before any
    shuffle, which reduces even a high-degree node to one edge per batch. No step adds edges, and
    each iteration deletes the previous iteration's tables.
    """
    # Batch contents can change when a task is retried, so star edges are always materialised.
    links = tabulate(
        map_batches(
            links.select("node", "root"), partial(map, _to_star_edges), EDGE_SCHEMA
        )
    )
    stars = _small_star_step(links)
    discard(links)
    while True:
        parent_edges = stars.rows.select("node", F.col("root").alias("above"))
        child_edges = stars.rows.select("root", F.lit(None))
        unconverged_df = tabulate(
            parent_edges.union(child_edges)
            .groupBy(F.col("node").alias("root"))
            .agg(F.min("above").alias("above"), F.count("*").alias("links"))
            .where("above IS NOT NULL AND links > 1")
        )
        if unconverged_df.isEmpty():
            discard(unconverged_df)
            return stars.rows
        joined_df = stars.with_lookup(unconverged_df, ["root"])
        links = joined_df.select("node", F.coalesce("above", "root").alias("root"))
        previous_stars = stars
        stars = _small_star_step(links)
        previous_stars.discard()
        discard(unconverged_df)


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `root` and `component_id` of its connected component to each distinct `node`.

    These are the component's smallest `node` and smallest `first_id`, respectively.
    """
    nodes_with_roots = nodes.join(find_component_roots(links), "node", "left")
    members = SaltedTable(
        nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    return members.with_totals(["root"], F.min("first_id").alias("component_id"))


def _small_star_step(links: DataFrame) -> SaltedTable:
    return SaltedTable(
        map_groups(
            links, ["node"], lambda batch, _: [_to_star_edges(batch)], EDGE_SCHEMA
        )
    )


def _to_star_edges(links: pa.RecordBatch) -> Columns:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *node_indices.reshape(endpoints.shape))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
