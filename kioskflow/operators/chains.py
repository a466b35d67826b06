"""Traverse graphs in which each node has at most one successor, to any depth.

Uses pointer jumping: each iteration joins every node to the node it has reached, doubling the
distance covered. A chain of length n takes about log2(n) iterations over one row per node, and
ancestor lists are never materialised. Cycles are detected when the traversal stops making progress.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.operators.joins import lookup
from kioskflow.sources.workspace import discard, materialize


def chain_ends(links: DataFrame, graph: Sequence[str] = ()) -> DataFrame:
    """Return each node's terminal node (`end`) and the `hops` to it, or nulls if it leads to a cycle.

    `links` has one row per `node`, with its successor in `next`. A node is terminal if `next` is
    null, a self-reference or an unknown node. The `graph` columns identify independent graphs.
    """
    walk = materialize(_initialize_walk(links, graph))
    stride = 1
    active_count = None
    while True:
        previous_count = active_count
        active_count = walk.where(F.col("hops") == stride).count()
        if active_count in (0, previous_count):
            return walk.select(*graph, "node", *_chain_end_columns(stride))
        walk = _replace_checkpoint(walk, _leap(walk, graph))
        stride = 2 * stride


def chain_flows(links: DataFrame, graph: Sequence[str] = ()) -> DataFrame:
    """Like `chain_ends`, but also accumulate each node's `own` amount along its chain.

    A node's `through` is the sum of `own` over the node itself and all upstream nodes. Each node is
    counted once, even in a cycle.
    """
    initial_columns = {
        "through": F.col("own"),
        "lowest": F.col("node"),
        "lowered": F.lit(True),
    }
    walk = materialize(_initialize_walk(links, graph).withColumns(initial_columns))
    stride = 1
    previous_counts = None
    while True:
        active = walk.where(F.col("hops") == stride)
        active_count, reached_count, lowered_count = active.agg(
            F.count("*"), F.count_distinct(*graph, "reached"), F.count_if("lowered")
        ).first()
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes on cycles.
        if active_count == 0 or (
            (active_count, reached_count) == previous_counts and not lowered_count
        ):
            break
        previous_counts = (active_count, reached_count)
        walk = _replace_checkpoint(walk, _propagate_totals(walk, active, graph))
        stride = 2 * stride

    return walk.join(
        _compute_cycle_totals(active, graph), [*graph, "node"], "left"
    ).select(
        *graph,
        "node",
        *_chain_end_columns(stride),
        "own",
        F.coalesce("cycle_total", "through").alias("through"),
    )


def _replace_checkpoint(walk: DataFrame, next_walk: DataFrame) -> DataFrame:
    next_walk = materialize(next_walk)
    discard(walk)
    return next_walk


def _initialize_walk(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Set `reached` to each node's successor (one hop), or to the node itself if terminal (zero hops)."""
    nodes = links.select(
        *graph, F.col("node").alias("next"), F.col("node").alias("found")
    )
    reached = F.coalesce("found", "node")
    return (
        lookup(links, nodes, [*graph, "next"])
        .withColumns(
            {"reached": reached, "hops": (reached != F.col("node")).cast("long")}
        )
        .drop("next", "found")
    )


def _leap(walk: DataFrame, graph: Sequence[str], *extra_columns: Column) -> DataFrame:
    """Run one pointer-jumping step: advance each node to the `reached` of its own `reached` node."""
    successors = walk.select(
        *graph,
        F.col("node").alias("reached"),
        F.col("reached").alias("beyond"),
        F.col("hops").alias("more_hops"),
        *extra_columns,
    )
    return (
        lookup(walk, successors, [*graph, "reached"])
        .withColumns(
            {"reached": F.col("beyond"), "hops": F.col("hops") + F.col("more_hops")}
        )
        .drop("beyond", "more_hops")
    )


def _propagate_totals(
    walk: DataFrame, active: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step, adding each active node's total to the node one stride ahead.

    Also tracks the `lowest` node on each path, which converges to a cycle ID for nodes on a cycle.
    """
    inflows = active.groupBy(*graph, F.col("reached").alias("node")).agg(
        F.sum("through").alias("arriving")
    )
    updated_columns = {
        "through": F.col("through") + coalesce_zero("arriving"),
        "lowest": F.least("lowest", "lowest_ahead"),
        "lowered": F.col("lowest_ahead") < F.col("lowest"),
    }
    return (
        _leap(walk, graph, F.col("lowest").alias("lowest_ahead"))
        .join(inflows, [*graph, "node"], "left")
        .withColumns(updated_columns)
        .drop("arriving", "lowest_ahead")
    )


def _compute_cycle_totals(unresolved: DataFrame, graph: Sequence[str]) -> DataFrame:
    """For each node on a cycle, sum `own` over all nodes that are on or lead into that cycle."""
    cycle_nodes = (
        unresolved.groupBy(*graph, F.col("reached").alias("node"))
        .agg(F.sum("own").alias("landed"))
        .join(unresolved.select(*graph, "node", "lowest"), [*graph, "node"])
    )
    totals = cycle_nodes.groupBy(*graph, "lowest").agg(
        F.sum("landed").alias("cycle_total")
    )
    return lookup(cycle_nodes, totals, [*graph, "lowest"]).select(
        *graph, "node", "cycle_total"
    )


def _chain_end_columns(stride: int) -> list[Column]:
    is_resolved = F.col("hops") < stride
    return [
        F.when(is_resolved, F.col("reached")).alias("end"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    ]
