"""Text scoring by context mixing, with predictors fitted on the entire training corpus.

A byte's probability depends only on its n-gram, so Spark counts the n-grams and the model processes
each distinct one once. The counts table grows with the corpus and is never pruned. N-grams are
partitioned by the three bytes before their last, which co-locates all the counts that the longer
contexts need. The shorter contexts have at most 256 ** 3 counts in total, which are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core import vocabulary
from kioskflow.llm.core.batches import (
    Columns,
    split_into_batches,
    map_batches,
    map_groups,
    sanitise_text,
)
from kioskflow.llm.core.by_text import (
    DISTINCT_TEXT_COLUMNS,
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    select_keyed_texts,
)
from kioskflow.llm.scoring.mixer import Evidence, Mixer
from kioskflow.llm.scoring.predictors import (
    HASH_MULTIPLIER,
    MAX_ORDER,
    BitCounts,
    read_pieces,
)
from kioskflow.sources.workspace import tabulate

SHARED_SUFFIX_BYTES = 3
SHORT_ORDERS = range(SHARED_SUFFIX_BYTES)
LONG_ORDERS = range(SHARED_SUFFIX_BYTES, MAX_ORDER + 1)

NGRAMS_PER_BATCH = 2**13

PIECE_SCHEMA = f"{TEXT_KEY_SCHEMA}, part int, size long, frequent_bits double, rare {vocabulary.RARE_KEYS_TYPE}"


@dataclass(frozen=True)
class ContextModel:
    counts: DataFrame
    short_contexts: Broadcast
    mixer: Mixer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        passes: int = 2,
        stream_grams: int = 2**17,
    ) -> "ContextModel":
        """Fit on every text in full. Nulls are treated as empty, and duplicate rows all count.

        The n-grams are partitioned into streams of about `stream_grams`. One mixer is trained
        online per stream, and after each of the `passes` their parameters are averaged, weighted
        by usage. With empty input, every bit has a probability of 0.5.
        """
        texts_df = docs.select(sanitise_text(text_column).alias("text"))
        counts_df = tabulate(vocabulary.count_keys(texts_df, _iter_ngrams))
        by_suffix = counts_df.groupBy(
            (F.col("key") % 256**SHARED_SUFFIX_BYTES).alias("key")
        )
        suffix_counts = by_suffix.agg(F.sum("n").alias("n")).toArrow()
        short_predictors = BitCounts(
            suffix_counts["key"].to_numpy(), suffix_counts["n"].to_numpy(), SHORT_ORDERS
        )
        model = cls(
            counts_df,
            docs.sparkSession.sparkContext.broadcast(short_predictors),
            Mixer(),
        )
        num_streams = math.ceil(counts_df.count() / stream_grams)
        for _ in range(passes if num_streams else 0):
            model = replace(model, mixer=model._after_a_pass(num_streams))
        return model

    def scores(self, docs: DataFrame, text: Column, frequent_keys: int) -> DataFrame:
        """Compute the following columns per distinct text, for use by `score_texts`:

        - `bits`: the code length of the text, as normalised by `read_pieces`;
        - `bits_per_byte`: the code length per normalised byte;
        - `score`: the log10 probability of the text.
        """
        is_frequent = vocabulary.is_frequent(self.counts, frequent_keys)
        frequent_rows = self._code_lengths(self.counts.where(is_frequent)).toArrow()
        lookup = vocabulary.FrequentKeyTable(
            frequent_rows["key"].to_numpy(), frequent_rows["bits"].to_numpy()
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

        def score_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for text_ids, part_ids, ngrams, bounds in read_pieces(batch["text"]):
                    bits, is_rare = broadcast_lookup.value.find(ngrams)
                    piece_totals = np.diff(bounds), np.add.reduceat(bits, bounds[:-1])
                    rare_keys = vocabulary.build_rare_key_lists(ngrams, is_rare, bounds)
                    yield *batch.select(TEXT_KEY).take(
                        text_ids
                    ).columns, part_ids, *piece_totals, rare_keys

        pieces_df = tabulate(
            map_batches(select_keyed_texts(docs, text), score_pieces, PIECE_SCHEMA)
        )
        broadcast_lookup.destroy()
        rare_df = self._code_lengths(
            pieces_df.select(F.explode("rare.key").alias("key")).distinct()
        )
        rare_bits = F.sum(F.col("times") * F.col("bits")).alias("rare_bits")
        total_bits = F.sum(F.col("frequent_bits") + F.coalesce("rare_bits", F.lit(0.0)))
        return (
            vocabulary.with_rare_key_aggregates(
                pieces_df, rare_df, rare_bits, by=[*TEXT_KEY, "part"]
            )
            .groupBy(DISTINCT_TEXT_COLUMNS)
            .agg(
                total_bits.alias("bits"),
                (total_bits / F.sum("size")).alias("bits_per_byte"),
                (-math.log10(2) * total_bits).alias("score"),
            )
        )

    def _code_lengths(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute `bits` for each distinct n-gram in the `key` column, including unseen ones."""
        short_contexts = self.short_contexts
        mixer = self.mixer

        def compute_code_lengths(
            batch: pa.RecordBatch, _: np.ndarray
        ) -> Iterator[Columns]:
            keys = batch["key"].to_numpy()
            counts = batch["n"].to_numpy()
            long_predictors = BitCounts(keys, counts, LONG_ORDERS)
            query_keys = keys[counts == 0]
            for (ngrams,) in split_into_batches(query_keys, rows=NGRAMS_PER_BATCH):
                yield ngrams, mixer.code_lengths(
                    Evidence.of(
                        ngrams,
                        _lookup_bit_counts(
                            ngrams, short_contexts.value, long_predictors
                        ),
                    )
                )

        combined_df = self.counts.union(ngrams_df.select("key", F.lit(0))).withColumn(
            "deal", _context_partition_key()
        )
        return map_groups(
            combined_df, ["deal"], compute_code_lengths, "key long, bits double"
        )

    def _after_a_pass(self, num_streams: int) -> Mixer:
        short_contexts = self.short_contexts
        initial_params = self.mixer.parameters

        def train_mixers(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[Columns]:
            stream_keys, stream_counts = (
                np.split(batch[name].to_numpy(), bounds[1:-1]) for name in ("key", "n")
            )
            for ngrams, counts in zip(stream_keys, stream_counts, strict=True):
                mixer = Mixer(initial_params)
                usage = mixer.learn(
                    _training_stream(ngrams, counts, short_contexts.value)
                )
                used_indices = np.flatnonzero(usage)
                yield used_indices, mixer.parameters[used_indices], usage[used_indices]

        streams_df = self.counts.withColumn(
            "deal", F.pmod(F.hash(_context_partition_key()), F.lit(num_streams))
        )
        params_df = map_groups(
            streams_df, ["deal"], train_mixers, "place int, value double, uses double"
        )
        weighted_mean = F.sum(F.col("value") * F.col("uses")) / F.sum("uses")
        averaged_params = (
            params_df.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
        )
        mixer = Mixer(initial_params)
        mixer.parameters[averaged_params["place"].to_numpy()] = averaged_params[
            "value"
        ].to_numpy()
        return mixer


def _iter_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    return (pieces.grams for pieces in read_pieces(texts))


def _context_partition_key() -> Column:
    """Return the common suffix of an n-gram's long contexts. At most 256 ** 3 n-grams share one."""
    return F.shiftright("key", 8) % 256**SHARED_SUFFIX_BYTES


def _training_stream(
    ngrams: np.ndarray, counts: np.ndarray, short_predictors: BitCounts
) -> Iterator[tuple[Evidence, np.ndarray]]:
    """Yield training batches with n-grams grouped by context and contexts in pseudorandom order."""
    long_predictors = BitCounts(ngrams, counts, LONG_ORDERS)
    order = np.lexsort((ngrams, (ngrams >> 8).view(np.uint64) * HASH_MULTIPLIER))
    for batch, batch_counts in split_into_batches(
        ngrams[order], counts[order], rows=NGRAMS_PER_BATCH
    ):
        yield Evidence.of(
            batch,
            _lookup_bit_counts(batch, short_predictors, long_predictors),
            counted=True,
        ), batch_counts


def _lookup_bit_counts(ngrams: np.ndarray, *predictors: BitCounts) -> np.ndarray:
    return np.concatenate([predictor.seen(ngrams) for predictor in predictors], axis=2)
