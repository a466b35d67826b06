import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kioskflow.llm.core.batches import to_list_array
from kioskflow.llm.dedup import embeddings, recall
from kioskflow.llm.dedup.embeddings import cluster_near_duplicate_vectors
from kioskflow.llm.dedup.multi_index import MultiIndex, normalise_vectors
from kioskflow.llm.dedup.recall import IndexSettings
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import create_df, collect_dicts, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def get_clusters_and_true_pairs(
    spark, vectors: np.ndarray, settings: IndexSettings
) -> tuple:
    df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    clusters = (
        cluster_near_duplicate_vectors(df, 0.95, settings)
        .toPandas()
        .sort_values("vec_id")
    )
    true_pairs = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    np.fill_diagonal(true_pairs, False)
    return clusters, true_pairs


def generate_near_threshold_pairs(num_pairs: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((num_pairs, 64))
    return np.vstack(
        [originals, originals + 0.31 * rng.standard_normal(originals.shape)]
    )


def test_multi_sequence_probes_cells_in_distance_order():
    rng = np.random.default_rng(0)
    vectors = normalise_vectors(rng.standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    for num_probes in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, num_probes), expected[:, :num_probes]
        )


def test_near_threshold_pairs_have_high_recall_and_no_false_positives(spark):
    clusters, true_pairs = get_clusters_and_true_pairs(
        spark, generate_near_threshold_pairs(1500), IndexSettings(cell_rows=16)
    )
    assert 1000 < true_pairs.sum() < 3000
    assert (clusters["n_links"] <= true_pairs.sum(axis=1)).all()
    assert clusters["n_links"].sum() >= 0.97 * true_pairs.sum()


def test_probe_count_increases_until_measured_recall_meets_target(spark, monkeypatch):
    monkeypatch.setattr(recall, "probes_for", lambda *_: 1)
    clusters, true_pairs = get_clusters_and_true_pairs(
        spark, generate_near_threshold_pairs(400), IndexSettings(cell_rows=16)
    )
    assert clusters["n_links"].sum() >= 0.99 * true_pairs.sum()


def test_recall_holds_for_high_dimensional_vectors_outside_small_sample(spark):
    rng = np.random.default_rng(2)
    num_pairs = 6000
    reports = []
    originals, noise = normalise_vectors(
        rng.standard_normal((2 * num_pairs, 768))
    ).reshape(2, num_pairs, -1)
    noise = normalise_vectors(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    neighbours = 0.951 * originals + math.sqrt(1 - 0.951**2) * noise
    vectors = to_list_array(np.vstack([originals, neighbours]).astype(np.float32))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(2 * num_pairs), "embedding": vectors})
    )
    settings = IndexSettings(cell_rows=40, sample_values=200 * 768)

    clusters = cluster_near_duplicate_vectors(
        df, settings=settings, report=reports.append
    ).toPandas()

    (report,) = reports
    assert clusters["n_links"].max() == 1 and clusters["n_links"].mean() >= 0.985
    assert report.probes < report.cells / 8 and report.lower_bound >= 0.99
    assert report.measured == (
        pytest.approx(clusters["n_links"].mean(), abs=0.01),
        1000,
    )


def test_skips_recall_measurement_and_full_vector_comparison_without_neighbours(
    spark, monkeypatch
):
    calls = []
    original_map_tiles = embeddings._map_tiles
    reports = []

    def map_tiles_spy(probes_df, *args):
        calls.append(("vector" in probes_df.columns, probes_df.count()))
        return original_map_tiles(probes_df, *args)

    monkeypatch.setattr(embeddings, "_map_tiles", map_tiles_spy)
    vectors = np.random.default_rng(3).standard_normal((1200, 63))
    df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    clusters = cluster_near_duplicate_vectors(
        df, settings=IndexSettings(cell_rows=16), report=reports.append
    )

    (report,) = reports
    assert clusters.where("kept").count() == 1200
    assert (
        report.measured == (None, 0)
        and report.planted.share > report.lower_bound >= 0.99
    )
    assert calls == [(False, 1200 * report.probes), (True, 0)]


def test_large_quantisation_error_causes_no_false_negatives(spark):
    # One component dominates the quantisation range, so the differences between vectors round away.
    vectors = (
        np.random.default_rng(4).standard_normal((400, 33)) * 0.045 + np.eye(33)[0]
    )
    clusters, true_pairs = get_clusters_and_true_pairs(
        spark, vectors, IndexSettings(target_recall=1, cell_rows=20)
    )
    assert (
        0 < true_pairs.mean() < 0.5
        and clusters["n_links"].tolist() == true_pairs.sum(axis=1).tolist()
    )


def test_cosine_threshold_is_inclusive_for_indexed_and_unindexed_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "INDEXED_LENGTHS", 1)
    vectors = [[1.0, 1, 1, 1], [1.0, 0, 0, 0], [-1.0, 0, 0, 0]]
    df = create_df(
        spark, enumerate(vectors + [[*vector, 0] for vector in vectors]), SCHEMA
    )
    clusters = cluster_near_duplicate_vectors(
        df, 0.5, IndexSettings(target_recall=1, cell_rows=1)
    )
    assert [row["component_id"] for row in sorted(clusters.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_tiling_oversized_cell_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    dense_cluster = rng.standard_normal(16) + 0.2 * rng.standard_normal((200, 16))
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:20],
            3 * dense_cluster[:5],
            rng.standard_normal((300, 16)),
        ]
    )
    settings = IndexSettings(target_recall=1, cell_rows=40, slice_rows=60)
    clusters, true_pairs = get_clusters_and_true_pairs(spark, vectors, settings)
    assert clusters["n_links"].tolist() == true_pairs.sum(axis=1).tolist()
    assert clusters["component_id"].tolist() == find_connected_components(
        len(vectors), np.argwhere(true_pairs)
    )


def test_handles_edge_case_vectors(spark):
    def unit_vector(degrees: float) -> list[float]:
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    cases = [
        (3, unit_vector(0), 2, 1, False),
        (2, unit_vector(17), 3, 1, False),
        (1, unit_vector(34), 1, 1, True),
        (4, [1e300, 0.0], 2, 1, False),
        (5, unit_vector(53), 0, 5, True),
        (6, unit_vector(180), 2, 6, True),
        (6, unit_vector(180), 2, 6, True),
        (None, unit_vector(181), 2, 6, False),
        (None, unit_vector(270), 0, None, False),
        (7, [1.0, 0.0, 0.0], 0, 7, True),
        (8, [2.0], 1, 8, True),
        (9, [5.0], 1, 8, False),
        *(
            (20 + n, vector, 0, 20 + n, True)
            for n, vector in enumerate(invalid_vectors * 2)
        ),
    ]
    df = add_conflicting_columns(
        create_df(spark, [case[:2] for case in cases], SCHEMA), "kept"
    )
    actual = Counter(map(tuple, cluster_near_duplicate_vectors(df).collect()))
    assert actual == Counter((vec_id, *expected) for vec_id, _, *expected in cases)


def test_handles_empty_input(spark):
    assert (
        collect_dicts(cluster_near_duplicate_vectors(create_df(spark, [], SCHEMA)))
        == []
    )
