import random

from pyspark.sql import functions as F

from kioskflow.llm.dedup.lines import remove_repeated_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpus import (
    create_documents_df,
    has_passthrough_columns,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import get_query_plan


def test_removes_repeated_lines_including_edge_cases(spark):
    cases = [
        (5, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (6, "x\na\nb\nc\nd\né", "x\né", 4),
        (7, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
        (8, "y\n\n b\r\n\nc\nd\n", "y\n\n", 4),
        (9, "a\nb\nc", "", 3),
        (10, "p\nq\nr\np\nq\nr", "p\nq\nr", 3),
        (11, None, "", 0),
        (12, "", "", 0),
        (13, "\n\n\n\n", "\n\n\n\n", 0),
        (14, "k\nl\nm", "k\nl\nm", 0),
        (14, "k\nl\nm", "k\nl\nm", 0),
        (14, "w\nb\nc\nd", "w", 3),
        (None, "s\nt\nu", "s\nt\nu", 0),
        (1, "s\nt\nu\nv", "v", 3),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "kept_text"
    )
    rows = collect_dicts(remove_repeated_lines(docs))
    actual = [
        (r["doc_id"], r["text"], r["kept_text"], r["n_lines_removed"]) for r in rows
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)
    assert has_passthrough_columns(rows)


def test_breaks_doc_id_ties_by_lowest_text_hash(spark):
    docs = create_documents_df(spark, [(1, "a\nb\nc\nleft"), (1, "a\nb\nc\nright")])
    rows = remove_repeated_lines(docs).orderBy(F.xxhash64("text")).collect()
    assert [row["n_lines_removed"] for row in rows] == [0, 3]


def test_matches_brute_force_on_random_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a"], k=rng.randrange(14)))
        for _ in range(200)
    ]
    texts.append("\n".join(str(rng.randrange(60)) for _ in range(100_000)))
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [row["kept_text"] for row in collect_dicts(deduped_df)] == deduplicate_lines(
        texts
    )


def test_handles_empty_input(spark):
    assert collect_dicts(remove_repeated_lines(create_documents_df(spark, []))) == []


def test_counts_newlines_only_in_texts_with_removed_spans(spark):
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")])
    )
    assert "CASE WHEN (size(" in get_query_plan(deduped_df.select("n_lines_removed"))
