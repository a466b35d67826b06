"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, so two codebooks of
k codewords form a grid of k * k cells.
"""

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12

# Vectors are processed in batches so that no distance matrix exceeds this many entries.
MAX_MATRIX_ENTRIES = 2**21


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first so that squaring cannot overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def batch_slices(n_rows: int, width: int) -> list[slice]:
    """Split `n_rows` rows of `width` entries into slices that fit within `MAX_MATRIX_ENTRIES`."""
    batch_size = max(MAX_MATRIX_ENTRIES // width, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        halves = np.array_split(sample, 2, axis=1)
        return cls(tuple(_kmeans(half, n_codewords, rng) for half in halves))

    @property
    def codewords(self) -> int:
        return len(self.codebooks[0])

    @property
    def cells(self) -> int:
        return self.codewords**2

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest cells in order. The first is its home cell."""
        batches = batch_slices(len(vectors), self.codewords)
        return np.vstack(
            [self._multi_sequence(vectors[batch], n_probes) for batch in batches]
        )

    def meet(self, left: np.ndarray, right: np.ndarray, n_probes: int) -> np.ndarray:
        """Return whether either vector of each pair probes the other's home cell.

        The result has one row per pair and one column per probe count, from 1 to `n_probes`.
        """
        left = self.nearest_cells(left, n_probes)
        right = self.nearest_cells(right, n_probes)
        return np.logical_or.accumulate(
            (left == right[:, :1]) | (right == left[:, :1]), axis=1
        )

    def _multi_sequence(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Traverse the grid in order of distance without computing the distance to every cell.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell of
        some row. These cells form the frontier; each step takes the nearest and advances its row.
        """
        orders, distances = [], []
        for half, codebook in zip(
            np.array_split(vectors, 2, axis=1), self.codebooks, strict=True
        ):
            unsorted = _relative_squared_distances(half, codebook)
            orders.append(np.argsort(unsorted, axis=1, kind="stable")[:, :n_probes])
            distances.append(np.take_along_axis(unsorted, orders[-1], axis=1))
        row_distances = distances[0]
        column_distances = np.pad(
            distances[1], ((0, 0), (0, 1)), constant_values=np.inf
        )

        indices = np.arange(len(vectors))
        next_column = np.zeros(row_distances.shape, np.int64)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), n_probes), np.int64)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[indices, row]
            cells[:, step] = (
                orders[0][indices, row] * self.codewords + orders[1][indices, column]
            )
            next_column[indices, row] += 1
            frontier[indices, row] = (
                row_distances[indices, row] + column_distances[indices, column + 1]
            )
        return cells


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        batches = batch_slices(len(points), n_clusters)
        labels = np.concatenate(
            [
                _relative_squared_distances(points[batch], centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
