"""Test spelling variant detection. All misspellings are synthetic test data."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kioskflow.llm.spelling import search, variants
from kioskflow.llm.spelling.bidirectional import LEFT, RIGHT, BidirectionalIndex
from kioskflow.llm.spelling.search import VocabularyIndex
from kioskflow.llm.spelling.variants import group_variants, explode_words
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    collect_dicts,
    add_conflicting_columns,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in positions)


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }

    def find_parent(word: str) -> str | None:
        candidates = [
            other for other in neighbours[word] if counts[other] >= 5 * counts[word]
        ]
        return min(candidates, key=lambda other: (-counts[other], other), default=None)

    def find_root(word: str) -> str:
        return find_root(find_parent(word)) if find_parent(word) else word

    return [
        (
            word,
            find_parent(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(find_parent(word)),
        )
        for word in sorted(counts)
    ]


def collect_variant_groups(spark, counts: dict, **kwargs) -> list[tuple]:
    words_df = create_df(spark, zip(Counter(counts).elements()), "word string")
    variants_df = group_variants(
        add_conflicting_columns(words_df, "n", "form"), **kwargs
    )
    return sorted(map(tuple, variants_df.collect()))


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.sampled_from(["<a", "<b", "<c", ">a", ">b", ">c"])),
)
def test_index_extends_matches_in_both_directions(text, steps):
    text, pattern = f"{text}cab", ""
    index = BidirectionalIndex(np.array([ord(letter) - 96 for letter in text]))
    match = index.empty_matches(1)
    for side, letter in steps:
        pattern = letter + pattern if side == "<" else pattern + letter
        match = index.extend(
            match, np.array([ord(letter) - 96]), LEFT if side == "<" else RIGHT
        )
        positions = index.positions[match.rank[0] :][: match.size[0]]
        assert sorted(positions) == [
            i for i in range(len(text)) if text.startswith(pattern, i)
        ]
        direct_match = index.locate(np.array([ord(letter) - 96 for letter in pattern]))
        assert (
            direct_match == match.take(0) if len(positions) else direct_match.size == 0
        )


@pytest.mark.parametrize("steps_per_leap", [0, search.STEPS_PER_LEAP])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=5), min_size=1, max_size=40, unique=True
    )
)
def test_search_schemes_find_all_pairs_at_edit_distance_one(steps_per_leap, words):
    index, actual = VocabularyIndex(words), set()
    for direction in (LEFT, RIGHT):
        with patch.object(search, "STEPS_PER_LEAP", steps_per_leap):
            pairs = list(zip(*index.one_edit_on(np.arange(len(words)), direction)))
        assert len(set(pairs)) == len(pairs)
        actual |= {(words[i], words[j]) for i, j in pairs}
    assert actual == {
        (a, b)
        for a in words
        for b in words
        if is_one_edit_apart(a, b) and len(a) <= len(b)
    }


@pytest.mark.parametrize("period", [1, 2, 50_000])
def test_searches_long_words_in_few_steps_without_truncation(period):
    letters = "ac" + "".join(random.Random(0).choices("acgt", k=period))
    word = letters[:period] * (50_000 // period)
    early_edit = f"{word[:900]}x{word[901:]}"
    late_edit = f"{word[:-900]}x{word[-900:]}"
    index = VocabularyIndex(
        [word, early_edit, late_edit, f"y{word[1:-1]}y", f"{word[:-3]}zaz"]
    )
    with (
        patch.object(index._index, "extend", wraps=index._index.extend) as extend_spy,
        patch.object(
            index._index, "branches", wraps=index._index.branches
        ) as branches_spy,
    ):
        actual = [
            list(zip(*index.one_edit_on(np.arange(5), direction)))
            for direction in (LEFT, RIGHT)
        ]
    assert sorted(actual[0]) == [(0, 1), (1, 0)] and actual[1] == [(0, 2)]
    assert extend_spy.call_count + branches_spy.call_count < 2000


def test_groups_variants_with_ties_chains_and_edge_cases(spark):
    long_word = "ab" * 1500
    counts = {"letters": 125, "leters": 25, "letirs": 5, "litters": 26, "lettres": 9}
    counts |= {"bandéd": 25, "banded": 25, "bandid": 5, long_word: 30, long_word[1:]: 5}
    actual = collect_variant_groups(
        spark, counts | {None: 50, "": 50, "short": 50, "letterz": 4}
    )
    assert actual == reference_variants(counts)
    assert ("letirs", "leters", "letters", 5, 1, 25) in actual
    assert ("bandid", "banded", "banded", 5, 2, 25) in actual
    assert ("litters", None, "litters", 26, 1, None) in actual
    assert ("lettres", None, "lettres", 9, 0, None) in actual


@pytest.mark.parametrize("slice_rows", [20, 2**14])
def test_handles_dense_vocabulary_with_skewed_prefix(spark, monkeypatch, slice_rows):
    max_group_sizes = []
    original_map_groups = variants.map_groups

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(
            df.groupBy(keys).count().agg({"count": "max"}).first()[0]
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(variants, "map_groups", map_groups_spy)
    rng = random.Random(0)
    words = ["".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(500)]
    words += [
        "aaaaa" + "".join(rng.choices("abé", k=rng.choice((5, 5, 6))))
        for _ in range(250)
    ]
    counts = {word: rng.choice((1, 1, 2, 5, 10, 25)) for word in words}
    actual = collect_variant_groups(
        spark, counts, min_length=1, min_count=1, slice_rows=slice_rows
    )
    assert actual == reference_variants(counts)
    assert max_group_sizes[0] < 3 * slice_rows


def test_explode_words_extracts_letter_runs_and_lowercases_only_ascii(spark):
    docs = create_documents_df(
        spark, [(1, "ÉCOLE's  two×two, a9Bc ŝx"), (2, None), (3, "")]
    )
    words_df = explode_words(add_conflicting_columns(docs, "word"), 2)
    assert [row["word"] for row in collect_dicts(words_df)] == [
        "École",
        "two×two",
        "bc",
    ]


def test_handles_empty_input(spark):
    assert collect_variant_groups(spark, {}) == []
