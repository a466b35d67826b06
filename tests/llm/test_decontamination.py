import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kioskflow.llm.decontamination.fm_index import FMIndex, build_suffix_array
from kioskflow.llm.decontamination.overlap import mark_benchmark_overlap
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    columns_written,
    create_documents_df,
    create_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_index_locates_every_occurrence(text, pattern):
    text = [*text, 3]
    index = FMIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_suffix_array_handles_text_too_long_for_packed_keys():
    text = np.append(np.random.default_rng(0).permutation(2**21) + 1, 0)
    assert np.array_equal(text[build_suffix_array(text)], np.arange(len(text)))


@pytest.mark.parametrize("block_bytes", [20, 2**23])
def test_marks_expected_overlap_including_edge_cases(spark, block_bytes):
    items = [
        (2, "One two three four"),
        (10, "two, three: four five"),
        (3, "Été"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "no id here"), (3, "Été")]
    cases = [
        (
            1,
            "Say ONE-two three_four five, then stop.",
            8,
            5,
            ["10", "2"],
            "Say , then stop.",
        ),
        (2, "ends in one two", 4, 0, [], "ends in one two"),
        (3, "three four", 2, 0, [], "three four"),
        (4, "été ÉTé", 2, 1, ["3"], "été "),
        (4, "été ÉTé", 2, 1, ["3"], "été "),
        (None, "no id here", 3, 3, [], ""),
        (6, None, 0, 0, [], ""),
        (7, "", 0, 0, [], ""),
        (8, "?!", 0, 0, [], "?!"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "n_hit"
    )
    single_shard_df = docs.coalesce(1).sortWithinPartitions("doc_id")
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    actual = collect_dicts(
        mark_benchmark_overlap(single_shard_df, benchmark, 3, block_bytes=block_bytes)
    )
    columns = "doc_id", "text", "n_words", "n_hit", "item_ids", "kept_text"
    assert sorted((tuple(map(row.get, columns)) for row in actual), key=str) == sorted(
        cases, key=str
    )
    assert has_passthrough_columns(actual)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 250}])
def test_random_and_long_texts_match_brute_force_across_shard_and_block_sizes(
    spark, sizes
):
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "c", "dé", "e", "7", "g"], k=num_words))

    texts = [
        *(make_text(rng.randrange(60)) for _ in range(150)),
        make_text(200_000),
        "a " * 5000,
    ]
    items = [
        *enumerate(make_text(rng.randint(3, 9)) for _ in range(30)),
        (99, "a " * 12),
    ]
    marked_df = mark_benchmark_overlap(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, items, ITEMS_SCHEMA),
        5,
        **sizes,
    )
    actual = sorted(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    )
    assert [row[1:] for row in actual] == find_benchmark_hits(texts, items, 5)


def test_multiple_blocks_reuse_index_without_writing_text(spark):
    rng = random.Random(1)
    items = [(item_id, generate_text(rng, 30)) for item_id in range(40)]
    texts = [
        f"{generate_text(rng, 50)} {rng.choice(items)[1]} {rng.choice(items)[1]}"
        for _ in range(30)
    ]
    docs = create_documents_df(
        spark, enumerate([*texts, *texts[:5], generate_text(rng, 50)])
    )
    benchmark = create_df(spark, items, ITEMS_SCHEMA)

    with columns_written() as written:
        multi_block_rows = sorted(
            mark_benchmark_overlap(docs, benchmark, block_bytes=2000).collect()
        )

    assert multi_block_rows == sorted(mark_benchmark_overlap(docs, benchmark).collect())
    assert written[0] == ["shard"] and len(written) >= 6
    assert {*sum(written[1:], [])} == {
        "text_id",
        "text_check",
        "_rows",
        "word_spans",
        "item_ids",
    }


def test_handles_empty_corpus_text_or_benchmark(spark):
    items = create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert (
        collect_dicts(mark_benchmark_overlap(create_documents_df(spark, []), items))
        == []
    )
    assert (
        mark_benchmark_overlap(create_documents_df(spark, [(1, "")]), items).first()[
            "n_words"
        ]
        == 0
    )
    unmatched = mark_benchmark_overlap(
        create_documents_df(spark, [(1, "a b")]), items.limit(0)
    ).first()
    assert (unmatched["n_words"], unmatched["n_hit"]) == (2, 0)
