import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_digest

from kioskflow.llm.core import nibbles
from kioskflow.llm.core.fitting import sigmoid
from kioskflow.llm.quality.classifier import QualityClassifier
from kioskflow.llm.quality.network import Network, fit_temperature
from kioskflow.llm.quality.random_indexing import (
    INDEX_SIGNS,
    RandomIndexing,
    WordVectors,
)
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import settings

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic text degraded by all caps, separator noise or word repetition."""
    words = generate_text(rng, rng.randint(30, 120)).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 80)]
    )


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rng = random.Random(0)
    texts = [
        (
            generate_text(rng, rng.randint(30, 120))
            if n % 4
            else generate_low_quality_text(rng)
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(500)]
    labels += [(None, 1), (1, 0), (2, 1), (501, None), (502, 7), (9999, 0), (600, 0)]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*enumerate([*texts, None]), (None, "x"), (2, "y")])
    )
    return QualityClassifier.fit(
        docs, create_df(spark, labels, LABELS_SCHEMA), max_labelled=400
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[0-9A-Za-z\x80-\xFF]+|[!-/:-@\[-`{-\x7F]+", (text or "").encode()
    )


def key_of(word: bytes) -> int:
    return int.from_bytes(xxh3_64_digest(word), "big", signed=True)


def collect_vectors_by_key(vectors: WordVectors) -> dict[int, np.ndarray]:
    table = vectors.table.toArrow().combine_chunks()
    packed = nibbles.binary_to_matrix(table["vector"].chunk(0), vectors.dimensions // 2)
    return dict(
        zip(table["key"].to_pylist(), nibbles.unpack_unit_vectors(packed).astype(float))
    )


def reference_score(
    text: str, vectors: dict[int, np.ndarray], network: Network
) -> float:
    words = split_words(text)
    embeddings = np.array([vectors.get(key_of(word), np.zeros(64)) for word in words])
    mean_log_count = np.mean([math.log(words.count(word)) for word in words])
    repeat_rate = sum(left == right for left, right in pairwise(words)) / len(words)
    stats = (
        np.linalg.norm(embeddings.mean(axis=0)),
        math.log(1 + len(words)),
        mean_log_count,
        repeat_rate,
    )
    inputs = (
        [*embeddings.mean(axis=0), *embeddings.std(axis=0), *stats] - network.centre
    ) / network.scale
    hidden = np.maximum(inputs @ network.inner + network.inner_bias, 0)
    logit = hidden @ network.outer + network.outer_bias[0]
    return 1 / (1 + math.exp(-logit / network.temperature))


def test_word_vectors_sum_neighbour_index_vectors(spark):
    texts = ["a b c a", "", "c, d", "e", "b a d!", "a b " * 20_000] * 2
    indexing = RandomIndexing(dimensions=16)
    sums = defaultdict(lambda: np.zeros(16))
    for keys in ([*map(key_of, split_words(text))] for text in texts):
        for i, key in enumerate(keys):
            neighbours = np.array(
                keys[max(i - 2, 0) : i] + keys[i + 1 : i + 3], np.int64
            )
            np.add.at(
                sums[key], indexing.index_places(neighbours), INDEX_SIGNS[:, None]
            )
    unit_vectors = nibbles.normalise_rows(np.array([*sums.values()]))
    centred = unit_vectors - unit_vectors.mean(axis=0)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        table = indexing.word_vectors(
            create_df(spark, zip(texts), "text string")
        ).table.toArrow()

    actual = nibbles.unpack(
        nibbles.binary_to_matrix(table["vector"].combine_chunks(), 8)
    )
    expected = dict(zip(sums, 7 * centred / np.abs(centred).max(axis=1, keepdims=True)))
    assert np.abs(actual - [*map(expected.get, table["key"].to_pylist())]).max() < 0.56
    counts = Counter(key_of(word) for text in texts for word in split_words(text))
    assert dict(zip(table["key"].to_pylist(), table["n"].to_pylist())) == counts


def test_word_vectors_are_distinct_in_large_vocabulary(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 10**5, 100)
    ]
    vectors_df = (
        RandomIndexing().word_vectors(create_df(spark, zip(texts), "text string")).table
    )
    assert vectors_df.count() == vectors_df.select("vector").distinct().count() == 10**5


@pytest.mark.parametrize("frequent_words", [0, 300, 2**20])
def test_scores_match_reference_pooling(spark, classifier, frequent_words):
    rng = random.Random(3)
    texts = [
        *(generate_text(rng, 60) for _ in range(8)),
        *(generate_low_quality_text(rng) for _ in range(8)),
        "unknown, ta",
    ]
    scored_df = classifier.score(
        create_documents_df(spark, enumerate(texts * 2)), frequent_words=frequent_words
    )
    vectors = collect_vectors_by_key(classifier.word_vectors)
    expected = [
        reference_score(text, vectors, classifier.network) for text in texts * 2
    ]
    assert [row["score"] for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=2e-3
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).standard_normal((3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:2000], labels[:2000], hidden=16, seed=0)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal(20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_classifies_unseen_texts_accurately(spark, classifier):
    rng = random.Random(1)
    rows = [
        (
            n % 2,
            (
                generate_text(rng, rng.randint(30, 120))
                if n % 2
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(300)
    ]
    actual = classifier.score(
        create_df(spark, rows, "good int, text string")
    ).toPandas()
    assert ((actual["score"] > 0.5) == actual["good"]).mean() > 0.98


def test_handles_edge_case_rows(spark, classifier):
    rng = random.Random(2)
    clean_text = generate_text(rng, 100)
    junk_with_clean_prefix = (
        f"{generate_text(rng, 2000)} {' | '.join(generate_text(rng, 200_000).split())}"
    )
    texts = [None, "", " \n", clean_text, clean_text, junk_with_clean_prefix]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    rows = collect_dicts(classifier.score(docs))
    assert len(rows) == len(texts) and has_passthrough_columns(rows)
    scores = {row["text"]: row["score"] for row in rows}
    assert scores[None] == scores[""] == scores[" \n"] == 0
    assert scores[junk_with_clean_prefix] < 0.3 < scores[clean_text] <= 1
    first, second = (row["score"] for row in rows if row["text"] == clean_text)
    assert first == pytest.approx(second)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = QualityClassifier.fit(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        untrained.score(create_documents_df(spark, [(1, "word")])).first()["score"]
        == 0.5
    )
    assert collect_dicts(untrained.score(create_documents_df(spark, []))) == []
