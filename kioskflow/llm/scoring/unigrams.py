"""A unigram language model with add-one smoothing, used as the baseline for other models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kioskflow.llm.core import vocabulary
from kioskflow.llm.core.batches import Columns, sanitise_text
from kioskflow.llm.core.by_text import DISTINCT_TEXT_COLUMNS, compute_text_features
from kioskflow.llm.core.texts import NON_WHITESPACE_BYTES, tokenise
from kioskflow.sources.workspace import tabulate

# The empty string serves as the end-of-text token, since no word can be empty.
END_OF_TEXT_KEY = np.uint64(xxh3_64_intdigest(b"")).view(np.int64)


@dataclass(frozen=True)
class UnigramModel:
    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, *, text_column: str = "text") -> "UnigramModel":
        """Count tokens: the words split on ASCII whitespace, plus one end-of-text token per text.

        ASCII letters are lowercased, and words are keyed by a 64-bit hash. Nulls are treated as
        empty, and duplicate rows all count.
        """
        texts_df = docs.select(sanitise_text(text_column).alias("text"))
        counts_df = tabulate(
            vocabulary.count_keys(texts_df, lambda chunk: [_hash_tokens(chunk)[0]])
        )
        num_tokens, vocab_size = counts_df.agg(F.sum("n"), F.count("*")).first()
        return cls(counts_df, num_tokens or 0, vocab_size)

    def scores(self, docs: DataFrame, text: Column, frequent_keys: int) -> DataFrame:
        """Compute the following columns per distinct text, for use by `score_texts`:

        - `n_tokens` and `n_known`: the total and in-vocabulary token counts;
        - `base_score`: the sum of the tokens' log10 probabilities, with add-one smoothing and one
          extra count shared by all unknown tokens. It is 0 for a model fitted on empty input.
        """
        is_frequent = vocabulary.is_frequent(self.counts, frequent_keys)
        frequent_rows = self.counts.where(is_frequent).toArrow()
        lookup = vocabulary.FrequentKeyTable(
            frequent_rows["key"].to_numpy(), frequent_rows["n"].to_numpy()
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

        def compute_partial_scores(texts: pa.Array) -> Columns:
            keys, bounds = _hash_tokens(texts)
            counts, is_rare = broadcast_lookup.value.find(keys)
            num_known = np.add.reduceat(np.sign(counts), bounds[:-1])
            log_count_sums = np.add.reduceat(np.log10(counts + 1), bounds[:-1])
            return (
                np.diff(bounds),
                num_known,
                log_count_sums,
                vocabulary.build_rare_key_lists(keys, is_rare, bounds),
            )

        schema = (
            f"n_tokens long, known long, logs double, rare {vocabulary.RARE_KEYS_TYPE}"
        )
        partial_df = compute_text_features(docs, text, compute_partial_scores, schema)
        broadcast_lookup.destroy()
        totals_df = vocabulary.with_rare_key_aggregates(
            partial_df,
            self.counts.where(~is_frequent),
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
        log_denominator = F.col("n_tokens") * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        return totals_df.fillna(0, ["rare_known", "rare_logs"]).select(
            *DISTINCT_TEXT_COLUMNS,
            "n_tokens",
            (F.col("known") + F.col("rare_known")).alias("n_known"),
            (F.col("logs") + F.col("rare_logs") - log_denominator).alias("base_score"),
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key of every token and the offsets that delimit each text's tokens."""
    words = tokenise(pc.ascii_lower(texts), NON_WHITESPACE_BYTES)
    keys = np.insert(words.hashes()[words.codes], words.bounds[1:], END_OF_TEXT_KEY)
    return keys, words.bounds + np.arange(len(words.bounds))
