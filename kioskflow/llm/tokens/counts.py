"""Token counting backed by a persistent cache, so each distinct text is encoded only once."""

import hashlib
import json
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    unique_column_name,
    sanitise_text,
)
from kioskflow.llm.core.groups import SaltedTable
from kioskflow.llm.tokens import words
from kioskflow.sources.files import StoragePath
from kioskflow.sources.workspace import discard, freeing_shuffles, tabulate

CACHE_SCHEMA = "digest binary, n_tokens long"

# Broadcast up to this many cache-miss digests (4 MB), so that only uncached texts are shuffled.
FEW_MISSES = 2**17


class TokenCounter:
    """Count tokens with a `tokenizers` definition, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ends = _word_ends(json.loads(definition))
        self._memo = words.WordCache(self._encode, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        can_split = self._word_ends is not None
        word_batch = (
            words.split_words(texts, self._find_cuts)
            if can_split
            else words.texts_as_single_words(texts)
        )
        return word_batch.sums(self._memo(word_batch.distinct))

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find split points, except after characters in Unicode blocks with non-ASCII whitespace."""
        split_mask = words.neighbours_in(self._word_ends, data)
        split_mask[1:] &= data[:-2] != 0xC2
        split_mask[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        return split_mask

    def _encode(self, segments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(segments, add_special_tokens=False),
            )
        )


class TokenCountCache:
    """Token counts keyed by content digest, stored in one Parquet folder per tokenizer version.

    The version is a hash of the definition and the library version, so changing either invalidates
    the cache. The cache is append-only; entries written by more than one run are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, folder: str, definition: str) -> None:
        version = hashlib.sha256(
            f"{tokenizers.__version__}\n{definition}".encode()
        ).hexdigest()
        self._spark = spark
        self._folder = f"{folder.rstrip('/')}/tokenizer={version}"

    def read(self) -> DataFrame:
        if not StoragePath(self._spark, self._folder).names():
            return self._spark.createDataFrame([], CACHE_SCHEMA).limit(0)
        cached_counts = self._spark.read.schema(CACHE_SCHEMA).parquet(self._folder)
        return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        with freeing_shuffles(counts.sparkSession):
            counts.write.mode("append").parquet(self._folder)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_folder: str,
    *,
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    threads: int = 1,
) -> DataFrame:
    """Return `docs` with the text column replaced by `n_bytes` and `n_tokens`.

    Content is looked up in the cache by SHA-256. Each distinct cache miss is encoded once, in full,
    and appended to the cache. The content is the text, with null treated as empty and `normalise`
    applied if given. No other preprocessing is done, since it could change the count. Special
    tokens in the text are counted according to the tokenizer definition.

    All rows are preserved, duplicate rows get the same count, and empty input gives empty output.
    Other columns pass through, but existing `n_bytes` and `n_tokens` columns are overwritten.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    cache = TokenCountCache(spark, cache_folder, definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    text = sanitise_text(text_column)
    content = text if normalise is None else F.coalesce(normalise(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    digest_column = unique_column_name(docs, "digest")
    metadata = docs.withColumns(
        {digest_column: digest, "n_bytes": F.octet_length(text).cast("long")}
    )
    metadata = metadata.drop(text_column)
    salted = SaltedTable(
        metadata.select(
            F.col(digest_column).alias("digest"), F.struct("*").alias("row")
        )
    )
    cache_misses = tabulate(
        salted.rows.select("digest").distinct().join(cache.read(), "digest", "anti")
    )

    def count_batch(contents: pa.Array) -> Columns:
        words.configure_thread_pool(threads)
        return [_get_token_counter(broadcast_definition.value).count(contents)]

    if not cache_misses.isEmpty():
        contents = docs.select(digest.alias("digest"), content.alias("content"))
        uncached = _distinct_contents(contents, cache_misses)
        counts = apply_arrow_udf(
            uncached, [F.col("content")], count_batch, "n_tokens long"
        )
        cache.append(uncached.select("digest", counts["n_tokens"].alias("n_tokens")))
    discard(cache_misses)
    joined = salted.with_lookup(cache.read(), ["digest"])
    row_with_count = F.col("row").withField("n_tokens", F.col("n_tokens"))
    return (
        joined.select(row_with_count.alias("row")).select("row.*").drop(digest_column)
    )


def _distinct_contents(contents: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Return one row per uncached digest, dropping duplicates before the shuffle."""
    if cache_misses.count() <= FEW_MISSES:
        return contents.join(
            F.broadcast(cache_misses), "digest", "semi"
        ).dropDuplicates(["digest"])
    return contents.dropDuplicates(["digest"]).join(cache_misses, "digest")


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _word_ends(definition: dict) -> np.ndarray | None:
    """Return a table of the byte pairs that a plain byte-level tokenizer always splits between.

    Its regex ends a word where whitespace follows non-whitespace, and at the end of a run of
    letters. Return None for any other kind of tokenizer.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", ())
    if (
        definition.get("normalizer") is not None
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    split_table = np.zeros((256, 256), bool)
    split_table[ord("!") :, list(b" \t\n\r")] = True
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    return words.forbid_splits_within(
        split_table, (token["content"] for token in added_tokens)
    )
