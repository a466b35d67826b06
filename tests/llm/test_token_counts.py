from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kioskflow.llm.tokens import counts
from kioskflow.llm.tokens.counts import TokenCounter, count_tokens
from kioskflow.llm.tokens.words import WordCache, resolve_tokenizer_path
from tests.llm.brute_force import count_reference_tokens
from tests.llm.corpus import (
    create_documents_df,
    has_passthrough_columns,
    collect_dicts,
    add_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = [
    *" " * 4,
    *"\n\ta'sé漢1.|!\r\x00\x1c\x85\xa0 　",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), max_size=6
)


def collect_token_counts(
    spark, texts, cache_dir, tokenizer_name=BYTE_LEVEL, **options
) -> list[int]:
    docs_df = create_documents_df(spark, enumerate(texts))
    rows = count_tokens(
        docs_df, resolve_tokenizer_path(tokenizer_name), str(cache_dir), **options
    ).collect()
    return [row["n_tokens"] for row in sorted(rows)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_counting_matches_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text()
    counter = TokenCounter(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(EDGE_CASE_TEXTS)
    def assert_counts_match(texts):
        expected = [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]
        assert counter.count(pa.array(texts, pa.string())).tolist() == expected

    assert_counts_match()


def get_cache_misses(batches: list[list[str]]) -> list[str]:
    """Run the batches through a WordCache, verify its output and return the cache misses."""
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or list(map(str.upper, words)), pa.string()
    )
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == list(
            map(str.upper, words)
        )
    return misses


def test_cache_encodes_each_word_once_while_under_capacity():
    assert get_cache_misses([["a", "b"], [], ["c", "b", ""], ["", "a"]]) == [
        "a",
        "b",
        "c",
        "",
    ]


def test_cache_eviction_retains_reused_words(monkeypatch):
    monkeypatch.setattr("kioskflow.llm.tokens.words.MEMO_BYTES", 25)
    assert get_cache_misses([["a", "b"], ["b", "c"], ["b", "a"]]) == [
        "a",
        "b",
        "c",
        "a",
    ]


def test_oversized_word_is_encoded_but_not_cached(monkeypatch):
    monkeypatch.setattr("kioskflow.llm.tokens.words.MEMO_BYTES", 25)
    assert get_cache_misses([["a" * 99], ["a" * 99]]) == ["a" * 99] * 2


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "Größe"), (3, "Größe"), (3, "other")]
    rows.append((None, "a b c " * 100_000))
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "n_bytes"
    )
    actual = collect_dicts(
        count_tokens(docs_df, resolve_tokenizer_path(BYTE_LEVEL), str(tmp_path))
    )
    token_counts = count_reference_tokens(BYTE_LEVEL, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(rows, token_counts)
    ]
    assert Counter(
        (r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in actual
    ) == Counter(expected)
    assert has_passthrough_columns(actual)


@pytest.mark.parametrize("few_misses", [0, 100])
def test_only_distinct_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, few_misses
):
    monkeypatch.setattr(counts, "FEW_MISSES", few_misses)
    first_batch = ["one two", "one two", None, ""]
    second_batch = ["one two", "three", "three"]
    for texts, expected_cache_size in (
        (first_batch, 2),
        (second_batch, 3),
        (second_batch, 3),
    ):
        assert collect_token_counts(spark, texts, tmp_path) == count_reference_tokens(
            BYTE_LEVEL, texts
        )
        assert pq.read_table(tmp_path).num_rows == expected_cache_size


def test_counts_are_cached_by_tokenizer_and_normalised_content(spark, tmp_path):
    texts = ["A   B\n", "a   b\n"]
    for name in (BYTE_LEVEL, WORD_LEVEL):
        actual = collect_token_counts(spark, texts, tmp_path, name, normalise=F.lower)
        assert actual == count_reference_tokens(name, texts[1:]) * 2
    assert sorted(pq.read_table(tmp_path)["n_tokens"].to_pylist()) == [2, 5]


def test_empty_input(spark, tmp_path):
    assert collect_token_counts(spark, [], tmp_path) == []
