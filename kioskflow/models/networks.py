"""Connected components of graphs that have far more edges than nodes.

Edges are hashed into partitions of bounded size. Each partition is reduced to one edge per node,
pointing to the smallest node reachable within that partition, which preserves connectivity
(Lattanzi et al., 2011). Each pass keeps at most about half of the edges, and passes repeat until
every graph fits in a single partition.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.models.solvers import label_connected_components
from kioskflow.operators.joins import lookup
from kioskflow.sources.workspace import ScratchScope, tabulate

# Minimum partition capacity, in edges per node of the graph, so that every pass makes progress.
LINKS_PER_NODE = 4


def find_connected_components(
    edges: DataFrame, graph_col: str, src_col: str, dst_col: str, links_per_task: int
) -> DataFrame:
    """Return one row per graph and node, with the smallest reachable node as its `component`.

    Each row of `edges` connects `src_col` and `dst_col` within the graph identified by `graph_col`.
    Duplicate edges are allowed, and rows with a null are dropped. A task holds about
    `links_per_task` edges, or `LINKS_PER_NODE` per node if that is larger.
    """

    def reduce_edges(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoint_idx, nodes = pd.factorize(
            pd.concat([pdf[src_col], pdf[dst_col]]), sort=True
        )
        labels = label_connected_components(len(nodes), *endpoint_idx.reshape(2, -1))
        return pd.DataFrame(
            {graph_col: pdf[graph_col].iloc[0], src_col: nodes, dst_col: nodes[labels]}
        )

    edges = edges.select(graph_col, src_col, dst_col).dropna()
    capacity = F.greatest(
        F.lit(links_per_task), LINKS_PER_NODE * F.count_distinct("end")
    )
    num_partitions = F.ceil(F.count("*") / 2 / capacity).alias("parts")
    partition_id = F.pmod(F.xxhash64(src_col, dst_col), "parts")
    with ScratchScope() as scratch:
        while True:
            endpoints = edges.select(
                graph_col, F.explode(F.array(src_col, dst_col)).alias("end")
            )
            partition_counts = tabulate(
                endpoints.groupBy(graph_col).agg(num_partitions)
            )
            grouped = (
                lookup(edges, partition_counts, graph_col)
                .withColumn("part", partition_id)
                .groupBy(graph_col, "part")
            )
            edges = tabulate(grouped.applyInPandas(reduce_edges, edges.schema))
            if partition_counts.where("parts > 1").isEmpty():
                return scratch.keep(edges).withColumnRenamed(dst_col, "component")
