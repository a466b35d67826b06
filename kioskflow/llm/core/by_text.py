"""Storing per-text results keyed by text hash, and joining them back to the documents.

This lets multi-step operators write and shuffle hashes between steps instead of full texts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import Columns, map_chunks
from kioskflow.operators.hot_keys import ROW_COUNT_COLUMN
from kioskflow.operators.joins import lookup
from kioskflow.sources.workspace import tabulate

# The two halves of a 128-bit hash.
TEXT_KEY = ["text_id", "text_check"]
TEXT_KEY_SCHEMA = "text_id long, text_check long"

# The text key and the number of documents with that text.
DISTINCT_TEXT_COLUMNS = [*TEXT_KEY, ROW_COUNT_COLUMN]


def text_key(text: Column) -> list[Column]:
    hashes = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    return [
        hash_col.alias(name) for hash_col, name in zip(hashes, TEXT_KEY, strict=True)
    ]


def select_keyed_texts(docs: DataFrame, text: Column) -> DataFrame:
    return docs.select(*text_key(text), text.alias("text"))


def compute_text_features(
    docs: DataFrame,
    text: Column,
    feature_fn: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Materialise one row per document with `TEXT_KEY` and the features from `feature_fn`."""

    def process_chunk(batch: pa.RecordBatch) -> Columns:
        return *batch.select(TEXT_KEY).columns, *feature_fn(batch["text"])

    schema = f"{TEXT_KEY_SCHEMA}, {schema}"
    return tabulate(
        map_chunks(select_keyed_texts(docs, text), "text", process_chunk, schema)
    )


def deduplicate_texts(features_df: DataFrame, keys: list[str] = TEXT_KEY) -> DataFrame:
    """Keep one row per text or text fragment, with the number of rows in `ROW_COUNT_COLUMN`."""
    first_values = (
        F.first(name).alias(name) for name in features_df.drop(*keys).columns
    )
    return features_df.groupBy(keys).agg(
        F.count("*").alias(ROW_COUNT_COLUMN), *first_values
    )


def join_text_results(
    docs: DataFrame, text: Column, results_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join each text's row of `results_df` onto `docs` as the struct `output_column`.

    `results_df` must be materialised and include `DISTINCT_TEXT_COLUMNS`. The struct is null for
    unmatched texts. The join is salted for heavily duplicated texts.
    """
    result_struct = F.struct(*results_df.drop(*DISTINCT_TEXT_COLUMNS).columns).alias(
        "facts"
    )
    keyed_df = docs.select(*text_key(text), F.struct("*").alias("row"))
    joined_df = lookup(
        keyed_df,
        results_df.select(*TEXT_KEY, result_struct),
        TEXT_KEY,
        hot_in=results_df[DISTINCT_TEXT_COLUMNS],
    )
    return joined_df.select("row.*", F.col("facts").alias(output_column))
