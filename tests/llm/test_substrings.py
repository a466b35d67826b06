import os
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kioskflow.llm.core.batches import chunk_slices
from kioskflow.llm.core.spans import DOCUMENT_KEY, document_key
from kioskflow.llm.dedup import substrings
from kioskflow.llm.dedup.anchors import (
    AnchorSegments,
    find_previous_duplicates,
    find_anchor_segments,
)
from kioskflow.llm.dedup.substrings import remove_repeated_passages
from kioskflow.llm.dedup.suffix_sort import HashedSuffixes, sort_suffixes
from tests.llm.brute_force import find_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, size, **options) -> list[dict]:
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "kept_text", "origin"
    )
    actual = collect_dicts(remove_repeated_passages(docs_df, size, **options))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert has_passthrough_columns(actual)
    expected = find_repeated_passages([text for _, text in rows], size)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (row["kept_bytes"], spans) == expected[row["text"]]
    return actual


@pytest.mark.parametrize("base", [0x9E3779B97F, 1])
def test_suffixes_sort_within_groups_even_if_hashes_collide(base):
    suffixes = np.random.default_rng(0).integers(0, 3, (300, 7), dtype=np.uint8)
    bounds = np.array([0, 1, 3, 40, 300])
    order, lcp = sort_suffixes(suffixes, bounds, base)
    rows = [row.tobytes() for row in suffixes]
    for start, end in pairwise(bounds):
        assert order[start:end].tolist() == sorted(
            range(start, end), key=rows.__getitem__
        )
        expected_lcp = [
            len(os.path.commonprefix(pair))
            for pair in pairwise(sorted(rows[start:end]))
        ]
        assert lcp[start:end].tolist() == [-1, *expected_lcp]


def test_hash_base_one_causes_collisions():
    hashed = HashedSuffixes(np.array([[1, 2], [2, 1]], np.uint8), base=1)
    assert hashed.common_extension(np.array([0]), np.array([1])) == 2


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_segments_cover_each_window_once_with_consistent_anchors(
    texts, window_size, anchor_size
):
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *map(len, texts)])
    segments = find_anchor_segments(
        np.frombuffer(data, np.uint8),
        bounds,
        window_size,
        min(anchor_size, window_size),
    )
    anchor_offsets, window_starts = {}, []
    for start, anchor_pos, end in zip(*segments):
        for pos in range(start, end - window_size + 1):
            window_starts.append(pos)
            assert (
                anchor_offsets.setdefault(
                    data[pos : pos + window_size], anchor_pos - pos
                )
                == anchor_pos - pos
            )
    assert window_starts == [
        pos
        for start, end in pairwise(bounds)
        for pos in range(start, end - window_size + 1)
    ]


def test_only_pieces_with_a_shared_anchor_are_shuffled(spark, monkeypatch):
    rng = random.Random(2)
    shuffled_counts = []
    original_filter = substrings._likely_listed
    texts = ["".join(rng.choices("abcdefgh", k=400)) for _ in range(100)]

    def spy_filter(pieces_df, lists_df):
        filtered_df = original_filter(pieces_df, lists_df)
        shuffled_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr(substrings, "_likely_listed", spy_filter)
    assert_matches_brute_force(
        spark, [*enumerate(texts), (None, texts[0]), (7, texts[1][100:])], 200
    )
    assert shuffled_counts == [4]


def test_handles_duplicates_repeated_passages_and_edge_cases(spark):
    rng = random.Random(1)
    page, passage, self_repeated_text, split_text = (
        generate_text(rng, 90) for _ in range(4)
    )
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199)
    )
    texts = [
        *(None, "", "short", "short", page, page, page[:230] + "#" + page[231:]),
        *(
            f"<{at_threshold}é",
            f"[{at_threshold}è",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        *(
            "x" * 200,
            "y" * 201,
            "la " * 3000,
            f"{self_repeated_text} and {self_repeated_text}",
        ),
        *(
            f"{generate_text(rng, 40_000)} {passage}",
            f"{passage} {generate_text(rng, 9)}",
        ),
    ]
    duplicate_row = (90, generate_text(rng, 60))
    id_edge_cases = [
        (None, page),
        (None, generate_text(rng, 60)),
        (4, generate_text(rng, 60)),
        duplicate_row,
        duplicate_row,
    ]
    actual = assert_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 200)
    deduped_by_text = {row["text"]: row["kept_text"] for row in actual}
    assert deduped_by_text[f"<{at_threshold}é"] == "<�"
    assert deduped_by_text[f"<{below_threshold}>"] == f"<{below_threshold}>"
    assert (
        deduped_by_text[None]
        == deduped_by_text[page]
        == deduped_by_text["y" * 201]
        == deduped_by_text[duplicate_row[1]]
        == ""
    )


@pytest.mark.parametrize(
    ("size", "letters", "sort_rows"), [(14, "ab", 16), (3, "abcdefghijklm", 4096)]
)
def test_short_windows_and_partitioned_sorts_match_brute_force(
    spark, size, letters, sort_rows
):
    rng = random.Random(size)
    texts = ["".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(50)]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 25)), size, sort_rows=sort_rows
    )


def test_sort_groups_stay_bounded_under_heavy_duplication(spark, monkeypatch):
    max_group_sizes = []
    original_map_groups = substrings.map_groups

    def spy_map_groups(df, keys, *args):
        max_group_sizes.append(
            df.groupBy(keys).count().agg({"count": "max"}).first()[0]
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    rng = random.Random(0)
    duplicate_text, null_id_text, passage = (generate_text(rng, 60) for _ in range(3))
    rows = [(n, duplicate_text) for n in range(300)] + [(None, null_id_text)] * 300
    rows += [
        (n, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for n in range(300, 600)
    ]
    assert_matches_brute_force(spark, rows, 200, sort_rows=40)
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 80


@pytest.mark.parametrize("piece_bytes", [7, 500])
def test_periodic_text_matches_brute_force_across_piece_sizes(spark, piece_bytes):
    rng = random.Random(2)
    periods = "-", "ab", "a" * 10 + "b", "é" * 30 + "\n", generate_text(rng, 12)
    texts = [
        generate_text(rng, 9) + period * rng.randint(2, 90) + generate_text(rng, 9)
        for period in periods * 2
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 24, piece_bytes=piece_bytes
    )


def test_duplicate_segments_are_verified_on_hash_collision():
    # For any odd base, this Thue-Morse word and its complement have the same 64-bit hash.
    word = np.bitwise_count(np.arange(2048)) % 2
    data = np.concatenate([word, 1 - word, [7], 1 - word])
    starts = np.array([0, 2048, 4097])
    segments = AnchorSegments(starts, starts, starts + 2048)
    actual = find_previous_duplicates(data.astype(np.uint8), segments, np.zeros(3, int))
    assert actual.tolist() == [-1, -1, 1]


@pytest.mark.parametrize("period", ["-", "abc", "-" * 80 + "\n"])
def test_large_periodic_text_uses_bounded_memory(spark, period):
    text = f"start {period * (10**7 // len(period))} end"
    docs_df = create_documents_df(spark, [(1, text)])
    contents_df = docs_df.select(
        *document_key("doc_id", "text"), docs_df["text"].cast("binary")
    )
    pieces = substrings._split_into_pieces(
        contents_df.toDF(*DOCUMENT_KEY, "content"), 200, 2**16
    ).toArrow()
    (pieces,) = pieces.combine_chunks().to_batches()
    tracemalloc.start()
    chunks = chunk_slices(pieces["content"], substrings.CHUNK_BYTES)
    row_count = sum(
        len(substrings._hash_segment_anchors(pieces[chunk], 200, 50, 0)[0])
        for chunk in chunks
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * 2**20 and row_count < 20_000

    actual = (
        remove_repeated_passages(docs_df).select("kept_text", "removed_spans").first()
    )
    assert actual == ("start  end", [(6, len(text) - 4)])


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)
