"""Document quality scoring from pooled word vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    unique_column_name,
    to_list_array,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.core.by_text import TEXT_KEY, text_key, join_text_results
from kioskflow.llm.core.vocabulary import MAX_FREQUENT_KEYS
from kioskflow.llm.quality.network import Network
from kioskflow.llm.quality.random_indexing import RandomIndexing, WordVectors
from kioskflow.sources.workspace import ScratchScope, freeing_shuffles, tabulate


@dataclass(frozen=True)
class QualityClassifier:
    word_vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_labelled: int = 20_000,
        indexing: RandomIndexing = RandomIndexing(),
        hidden: int = 64,
    ) -> "QualityClassifier":
        """Train word vectors on all `docs`, and the network on up to `max_labelled` of them.

        `labels` marks ids as good (1) or bad (0), and is sampled by id hash. Other values, null
        ids and ids with conflicting labels are ignored. If there are no valid labels, every text
        containing a word scores 0.5.
        """
        texts_df = docs.select(
            F.col(id_column).alias("id"), sanitise_text(text_column).alias("text")
        )
        word_vectors = indexing.word_vectors(texts_df.select("text"))
        labels_df = labels.select(
            F.col(id_column).alias("id"), F.col(label_column).alias("label")
        )
        with ScratchScope(), freeing_shuffles(docs.sparkSession):
            # Safe to broadcast: the sample has at most `max_labelled` rows.
            sample_df = F.broadcast(_sample_labelled(labels_df, texts_df, max_labelled))
            labelled_df = tabulate(
                texts_df.join(sample_df, "id").select("*", *text_key(F.col("text")))
            )
            features_df = word_vectors.pool(
                labelled_df, F.col("text"), _to_feature_lists, "features array<float>"
            )
            train_df = labelled_df.join(features_df, TEXT_KEY).orderBy(
                F.xxhash64("id", *TEXT_KEY)
            )
            train_table = (
                train_df.limit(max_labelled).select("label", "features").toArrow()
            )
        feature_weights = word_vectors.emphasis
        features = (
            train_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(feature_weights))
        )
        network = Network.fit(
            features,
            train_table["label"].to_numpy(),
            hidden,
            indexing.seed,
            feature_weights,
        )
        return cls(word_vectors, network)

    def score(
        self,
        docs: DataFrame,
        *,
        text_column: str = "text",
        frequent_words: int = MAX_FREQUENT_KEYS,
    ) -> DataFrame:
        """Add or replace `score`, the probability that the text is of good quality.

        The score depends only on the text, which is never truncated. All rows are preserved,
        duplicate rows get the same score, and empty input gives empty output. Null, empty and
        whitespace-only texts score 0. Up to `frequent_words` word vectors are broadcast, which
        does not affect results.
        """
        text = sanitise_text(text_column)
        result_column = unique_column_name(docs, "scores")
        network = self.network

        def predict(features: np.ndarray) -> Columns:
            return [network.probabilities(features) * features.any(axis=1)]

        with ScratchScope() as scratch:
            predictions_df = self.word_vectors.pool(
                docs, text, predict, "score double", frequent_words
            )
            scores_df = scratch.keep(tabulate(predictions_df))
        return with_struct_fields(
            join_text_results(docs, text, scores_df, result_column),
            F.col(result_column),
        ).drop(result_column)


def _to_feature_lists(features: np.ndarray) -> Columns:
    return [to_list_array(features.astype(np.float32))]


def _sample_labelled(labels_df: DataFrame, texts_df: DataFrame, size: int) -> DataFrame:
    label = F.col("label").cast("double")
    valid_labels_df = (
        labels_df.where(label.isin(0, 1))
        .groupBy("id")
        .agg(F.avg(label).alias("label"))
        .where(label.isin(0, 1))
    )
    matched_df = valid_labels_df.join(texts_df.select("id").distinct(), "id", "semi")
    return matched_df.orderBy(F.xxhash64("id")).limit(size)
