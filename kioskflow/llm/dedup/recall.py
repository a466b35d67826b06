"""Fit a multi-index and tune the number of cells probed per vector.

Training vectors lie unusually close to their codewords and would inflate any recall estimate, so
recall is only measured on held-out vectors, in two ways:

1. against synthetic neighbours placed exactly at the similarity threshold, the hardest case. The
   probe count is chosen so that the lower confidence bound on this recall reaches the target;
2. against their true neighbours in the full table, found by brute force. If there are any and
   recall is below the target, the probe count is doubled until the target is met.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import Columns, map_chunks, to_matrix
from kioskflow.llm.dedup.multi_index import MultiIndex, batch_slices, normalise_vectors

# z-score for a one-sided 99% lower confidence bound on recall.
CONFIDENCE_Z_SCORE = 2.33

MIN_ROWS_PER_CODEWORD = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. They affect cost and recall but never cause false positives."""

    # Fraction of all similar pairs to find.
    target_recall: float = 0.99
    # Target number of vectors per cell, used to size the grid.
    cell_rows: int = 256
    # Training vectors per codeword, and a cap on the total values in the training sample (128 MB).
    # If the cap leaves too few vectors per codeword, cells are made larger.
    rows_per_codeword: int = 256
    sample_values: int = 2**24
    # Number of synthetic pairs. As many vectors are held out, up to half of the table.
    planted_pairs: int = 4096
    # Number of held-out vectors used as brute-force queries against the full table.
    recall_queries: int = 1000
    # Cells that receive more vectors than this are split.
    slice_rows: int = 8192
    seed: int = 0


class RecallEstimate(NamedTuple):
    """Recall (`share`) over a number of similar `pairs`; `share` is None if there are no pairs."""

    share: float | None
    pairs: int


class IndexReport(NamedTuple):
    """Index size and recall statistics for the `vectors` of one dimension (`length`)."""

    length: int
    vectors: int
    cells: int
    probes: int
    planted: RecallEstimate
    lower_bound: float
    measured: RecallEstimate


def build_tuned_index(
    nodes: DataFrame,
    dimension: int,
    count: int,
    min_cosine: float,
    settings: IndexSettings,
) -> tuple[MultiIndex, IndexReport]:
    """Fit and tune an index on `count` >= 2 distinct vectors, each with a random `digest`."""
    rng = np.random.default_rng(settings.seed)
    target_recall = settings.target_recall
    num_codewords = math.ceil(math.sqrt(count / settings.cell_rows))
    holdout_size = min(settings.planted_pairs, count // 2)
    train_size = max(
        min(
            num_codewords * settings.rows_per_codeword,
            settings.sample_values // dimension,
        ),
        1,
    )
    held_out, train = np.split(
        _sample_vectors(nodes, count, holdout_size + train_size), [holdout_size]
    )
    num_codewords = min(num_codewords, max(len(train) // MIN_ROWS_PER_CODEWORD, 1))
    index = MultiIndex.fit(train, num_codewords, rng)

    originals = np.resize(held_out, (settings.planted_pairs, dimension))
    neighbours = _synthesise_neighbours(originals, min_cosine, rng)
    probes = probes_for(index, originals, neighbours, target_recall)
    queries = held_out[: settings.recall_queries]
    while True:
        measured = _measure_recall(nodes, index, probes, queries, min_cosine)
        if measured.pairs == 0 or measured.share >= target_recall:
            break
        probes = min(2 * probes, index.cells)
    recall = float(index.meet(originals, neighbours, probes)[:, -1].mean())
    recall_bound = (
        1.0 if probes == index.cells else float(lower_bound(recall, len(originals)))
    )
    synthetic = RecallEstimate(recall, len(originals))
    return index, IndexReport(
        dimension, count, index.cells, probes, synthetic, recall_bound, measured
    )


def probes_for(
    index: MultiIndex, left: np.ndarray, right: np.ndarray, target_recall: float
) -> int:
    """Return the fewest probes whose recall lower bound meets the target, or else all cells."""
    probes = 1
    while probes < index.cells:
        probes = min(4 * probes, index.cells)
        meets_target = (
            lower_bound(index.meet(left, right, probes).mean(axis=0), len(left))
            >= target_recall
        )
        if meets_target.any():
            return int(meets_target.argmax()) + 1
    return probes


def lower_bound(rate: np.ndarray | float, trials: int) -> np.ndarray | float:
    """Return the lower bound of the Wilson score interval for a success `rate` over `trials`."""
    z2_over_n = CONFIDENCE_Z_SCORE**2 / trials
    return (
        rate + z2_over_n / 2 - np.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def _sample_vectors(nodes: DataFrame, count: int, size: int) -> np.ndarray:
    """Return up to `size` unit vectors, sampled and ordered deterministically by digest."""
    uniform_hash = F.col("digest.high") / 2.0**64 + 0.5
    sample_df = (
        nodes.where(uniform_hash <= (1.2 * size + 64) / count)
        .orderBy("digest")
        .limit(size)
    )
    return normalise_vectors(to_matrix(sample_df.select("vector").toArrow()["vector"]))


def _synthesise_neighbours(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour per vector at similarity `cosine`, along a direction the data varies in."""
    if vectors.shape[1] == 1:
        return vectors
    direction = rng.permutation(vectors) + 1e-6 * rng.standard_normal(vectors.shape)
    direction -= vectors * (direction * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalise_vectors(direction)


def _measure_recall(
    nodes: DataFrame,
    index: MultiIndex,
    probes: int,
    queries: np.ndarray,
    min_cosine: float,
) -> RecallEstimate:
    """Measure mean per-query recall against the true neighbours found by brute force.

    Queries with neighbours are weighted equally, so one huge cluster can't dominate the estimate.
    """
    query_cells = index.nearest_cells(queries, probes)

    def count_neighbours(batch: pa.RecordBatch) -> Columns:
        vectors = normalise_vectors(to_matrix(batch["vector"]))
        close_counts, missed_counts = np.zeros((2, len(queries)), np.int64)
        for chunk in batch_slices(len(vectors), len(queries)):
            is_close = queries @ vectors[chunk].T >= min_cosine
            if not (is_neighbour := is_close.any(axis=0)).any():
                continue
            cells = index.nearest_cells(vectors[chunk][is_neighbour], probes)
            for query in np.flatnonzero(is_close.any(axis=1)):
                probed_cells = query_cells[query]
                neighbour_cells = cells[is_close[query, is_neighbour]]
                is_hit = np.isin(neighbour_cells[:, 0], probed_cells) | (
                    neighbour_cells == probed_cells[0]
                ).any(axis=1)
                close_counts[query] += len(is_hit)
                missed_counts[query] += np.count_nonzero(~is_hit)
        query_ids = np.flatnonzero(close_counts)
        return query_ids, close_counts[query_ids], missed_counts[query_ids]

    schema = "query long, close long, missed long"
    counts = map_chunks(nodes.select("vector"), "vector", count_neighbours, schema)
    # Exclude each query's match with itself.
    neighbour_count = (F.sum("close") - 1).alias("others")
    totals = counts.groupBy("query").agg(
        neighbour_count, F.sum("missed").alias("missed")
    )
    mean_recall = F.avg(1 - F.col("missed") / F.col("others"))
    recall, num_pairs = (
        totals.where("others > 0").agg(mean_recall, F.sum("others")).first()
    )
    return RecallEstimate(recall, num_pairs or 0)
