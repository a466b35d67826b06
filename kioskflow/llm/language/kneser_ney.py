"""Interpolated Kneser-Ney character models, estimated in Spark over all input texts.

With `own` the discounted probability of character c after context h, and `rest` the probability
mass freed by discounting, P(c | h) = own(hc) + rest(h) * P(c | h without its first character).

A model is stored as additive terms that turn a uniform log probability into log P. Each suffix h
of the context contributes the `backoff` log rest(h) if h was seen, and the `gain` of hc over pure
backoff if hc was seen. Since the terms are additive, a model too large to broadcast can be applied
block by block, so no pruning is needed.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    chunk_slices,
    apply_arrow_udf,
    map_batches,
    to_list_array,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.core.blocks import split_broadcast_blocks
from kioskflow.llm.core.by_text import (
    DISTINCT_TEXT_COLUMNS,
    compute_text_features,
    deduplicate_texts,
    join_text_results,
)
from kioskflow.llm.language import grams
from kioskflow.sources.workspace import discard, tabulate

# In every model, unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

CHUNK_BYTES = 2**21
TERM_BYTES = 32


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count occurrences (`n`) per `part` and `gram`, given rows of integer `part` and `text`."""
    counts_df = map_batches(
        texts,
        partial(_count_ngrams_in_partition, order=order),
        "part int, gram string, n long",
    )
    return counts_df.groupBy("part", "gram").agg(F.sum("n").alias("n"))


def estimate_model_terms(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate each model's terms, keyed by `hash`, from counts `n` per integer `model` and `gram`."""
    weights_df = tabulate(
        _interpolation_weights(
            counts_df.unionByName(_continuation_counts(counts_df, order))
        )
    )
    length = F.length("gram")
    probability = F.col("own") + F.col("rest") * F.col("lower")
    order_dfs = [
        weights_df.where(length == 1).withColumn("lower", F.lit(1 / ALPHABET_SIZE))
    ]
    for size in range(2, order + 1):
        lower_order_df = order_dfs[-1].select(
            "model", F.col("gram").alias("tail"), probability.alias("lower")
        )
        order_df = weights_df.where(length == size).withColumn(
            "tail", F.substr("gram", F.lit(2))
        )
        order_dfs.append(order_df.join(lower_order_df, ["model", "tail"]).drop("tail"))

    gain = F.log1p(F.col("own") / (F.col("rest") * F.col("lower")))
    gains_df = reduce(DataFrame.unionByName, order_dfs).select(
        "model", "gram", gain.alias("gain")
    )
    backoff = F.log("rest")
    backoffs_df = weights_df.select(
        "model", F.col("context").alias("gram"), backoff.alias("backoff")
    )
    terms_df = (
        gains_df.unionByName(backoffs_df, allowMissingColumns=True)
        .groupBy("model", "gram")
        .agg(F.max("gain").alias("gain"), F.max("backoff").alias("backoff"))
        .fillna(0.0)
    )

    def hash_strings(strings: pa.Array) -> Columns:
        return [grams.hash_ngrams(grams.strings_to_code_points(strings, order))]

    return with_struct_fields(
        terms_df, apply_arrow_udf(terms_df, [F.col("gram")], hash_strings, "hash long")
    ).drop("gram")


def with_cross_entropies(
    docs: DataFrame,
    text_column: str,
    terms_df: DataFrame,
    models: range,
    order: int,
    output_column: str,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column with each model's cross-entropy (nats per character) and text `length`.

    A single broadcast block is applied map-side. With multiple blocks, only the partial sums per
    distinct text are materialised between blocks, then joined back at the end.
    """
    model_terms_df = terms_df.where(
        F.col("model").between(models.start, models.stop - 1)
    )
    blocks = split_broadcast_blocks(model_terms_df, F.lit(TERM_BYTES), block_bytes)
    broadcast = docs.sparkSession.sparkContext.broadcast
    text = sanitise_text(text_column)
    schema = "entropies array<double>, length long"
    totals_df = None
    for block in blocks:
        broadcast_models = broadcast(_build_hashed_models(block.toArrow(), models))
        base = math.log(ALPHABET_SIZE) if totals_df is None else 0.0
        entropy_fn = partial(
            _compute_entropies, models=broadcast_models, order=order, base=base
        )
        if len(blocks) == 1:
            return docs.withColumn(
                output_column,
                apply_arrow_udf(docs, [text], entropy_fn, schema, CHUNK_BYTES),
            )
        partial_df = compute_text_features(docs, text, entropy_fn, schema)
        previous_df = totals_df
        totals_df = tabulate(_add_entropies(totals_df, deduplicate_texts(partial_df)))
        discard(*filter(None, [previous_df, partial_df]))
        broadcast_models.destroy()
    return join_text_results(docs, text, totals_df, output_column)


def _compute_entropies(
    texts: pa.Array, models: Broadcast, order: int, base: float
) -> Columns:
    ngrams = grams.extract_ngrams(texts, order)
    return to_list_array(base - grams.mean_terms(ngrams, models.value)), np.diff(
        ngrams.bounds
    )


def _add_entropies(totals_df: DataFrame | None, partial_df: DataFrame) -> DataFrame:
    if totals_df is None:
        return partial_df
    joined_df = totals_df.join(
        partial_df.select(*DISTINCT_TEXT_COLUMNS, F.col("entropies").alias("more")),
        DISTINCT_TEXT_COLUMNS,
    )
    summed = F.zip_with("entropies", "more", lambda acc, x: acc + x)
    return joined_df.withColumn("entropies", summed).drop("more")


def _count_ngrams_in_partition(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[Columns]:
    for batch in batches:
        for part in pc.unique(batch["part"]):
            texts = batch["text"].filter(pc.equal(batch["part"], part))
            for chunk in chunk_slices(texts, CHUNK_BYTES):
                ngrams = grams.extract_ngrams(texts[chunk], order)
                counts = np.bincount(ngrams.codes)
                yield pa.repeat(part, len(counts)), grams.code_points_to_strings(
                    ngrams.distinct
                ), counts


def _continuation_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Count the distinct characters that precede each lower-order n-gram."""
    suffixes = F.array(
        *(F.substring("gram", start, order) for start in range(1, order))
    )
    suffixes_df = counts_df.select(
        "model", F.explode(suffixes.cast("array<string>")).alias("gram")
    )
    lower_order_gram = F.substr("gram", F.lit(2)).alias("gram")
    return (
        suffixes_df.distinct()
        .groupBy("model", lower_order_gram)
        .agg(F.count("*").alias("n"))
    )


def _interpolation_weights(counts_df: DataFrame) -> DataFrame:
    """Compute `own` and `rest` using Ney's discount n1 / (n1 + 2 * n2) for each order.

    The discount is smoothed to stay strictly between 0 and 1.
    """
    n = F.col("n")
    sized_df = counts_df.withColumn("size", F.length("gram"))
    n1, n2 = F.count_if(n == 1), F.count_if(n == 2)
    discount = ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    discounts_df = sized_df.groupBy("model", "size").agg(discount)
    # Window partitions are bounded (at most one row per character), and the discounts are small
    # enough to broadcast (one row per model and order).
    context_window = Window.partitionBy("model", "context")
    context_total = F.sum(n).over(context_window)
    return (
        sized_df.join(F.broadcast(discounts_df), ["model", "size"])
        .withColumn("context", F.left("gram", F.col("size") - 1))
        .select(
            "model",
            "gram",
            "context",
            ((n - F.col("discount")) / context_total).alias("own"),
            (
                F.col("discount") * F.count("*").over(context_window) / context_total
            ).alias("rest"),
        )
    )


def _build_hashed_models(block: pa.Table, models: range) -> list[grams.HashedModel]:
    block = block.sort_by([("model", "ascending"), ("hash", "ascending")])
    columns = [block[name].to_numpy() for name in ("hash", "gain", "backoff")]
    starts, ends = (
        np.searchsorted(block["model"], models, side) for side in ("left", "right")
    )
    return [
        grams.HashedModel(*(column[start:end] for column in columns))
        for start, end in zip(starts, ends, strict=True)
    ]
