"""Test the exact corpus jobs against their reference SQL on sample and edge-case data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kioskflow.llm import jobs, jobs_sql
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    "substring_dedup": jobs_sql.REPEATED_PASSAGES_SQL,
    "benchmark_decontamination": jobs_sql.BENCHMARK_OVERLAP_SQL,
    "fill_in_middle": jobs_sql.FILL_IN_MIDDLE_SQL,
    "spelling_variants": jobs_sql.SPELLING_VARIANTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    # All of this text is synthetic test data.
    rng = random.Random(0)
    passage, question, duplicate_text = (generate_text(rng, 60) for _ in range(3))
    documents = [
        (1, f"{passage} {generate_text(rng, 9)} {passage}"),
        (2, f"{generate_text(rng, 9)} {question.upper()}"),
        (2, f"Two; words! {question}"),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, f"é{passage}"),
        (4, None),
        (5, ""),
        (6, "x" * 200),
        (7, "y" * 201),
        (8, "p" * 200 + "q" * 200),
        (9, "q" * 200 + "-" + "p" * 200),
        (10, generate_text(rng, 20_000)),
    ]
    benchmark = [
        (9, question),
        (10, question),
        (10, "two words"),
        (None, "x" * 200),
        (11, None),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = ("documents", "doc_id", documents), ("benchmark", "item_id", benchmark)
    for name, id_column, rows in tables:
        columns = list(map(pa.array, zip(*rows)))
        pq.write_table(
            pa.table(columns, [id_column, "text"]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = jobs.JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_BY_JOB[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
def test_unigram_scores_match_sql_and_held_out_bits_per_byte_is_low(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = jobs.lm_scores(spark, data_dir).toArrow()
    expected = run_sql(data_dir, jobs_sql.UNIGRAM_SCORES_SQL)
    assert actual.schema.names == [*expected.schema.names, "score", "bits_per_byte"]
    assert actual.schema.types[:-2] == expected.schema.types
    assert_same_rows(actual.select(expected.schema.names), expected)
    scores = actual.to_pandas()
    assert (scores["score"] < 0).all()
    if tables == "sample_dir":
        assert scores[scores["held_out"]]["bits_per_byte"].median() < 2.6
