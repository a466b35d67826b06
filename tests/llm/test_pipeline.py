import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kioskflow.sources.workspace import tabulate
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.llm.test_quality import generate_low_quality_text
from tests.support import LARGE_DATA_CONF, get_query_plan, list_scratch_tables, settings
from tests.test_query_plans import (
    LONG_METADATA_CONF,
    count_shuffles,
    get_downstream_operators,
)

CLEAN, JUNK = range(150), range(150, 210)
COPY, SHARED_LINES, ORIGINAL, NEAR_COPY, LEAK, NULL, EMPTY, TWICE, LONG, EDITED = range(
    300, 310
)


def write_tables(spark, data_dir, docs, labels, benchmark_items) -> str:
    docs_df = create_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    output_columns = "score", "kept_text", "n_hit", "removed_spans", "component_id"
    add_conflicting_columns(docs_df, *output_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)

    def generate_page(num_lines: int = 4) -> str:
        return "\n".join(
            generate_text(rng, rng.randint(10, 200)) for _ in range(num_lines)
        )

    texts = {n: generate_page() for n in CLEAN} | {
        n: generate_low_quality_text(rng) for n in JUNK
    }
    question = generate_text(rng, 25)
    long_line = generate_text(rng, 50_000)
    page_lines = generate_page(40).split("\n")
    texts |= {
        COPY: texts[0],
        SHARED_LINES: f"{generate_page(2)}\n{texts[1]}",
        ORIGINAL: long_line,
        NEAR_COPY: f"{long_line} tare",
        LEAK: f"{generate_page(2)} {question}",
        NULL: None,
        EMPTY: "",
        TWICE: generate_page(),
        LONG: "\n".join(page_lines),
        EDITED: "\n".join(
            [*page_lines[:20], f"{page_lines[20]} tare", *page_lines[21:]]
        ),
    }
    docs = [*texts.items(), (TWICE, texts[TWICE]), (None, generate_page())]
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), docs, labels, [(1, question)]
    )


def test_each_stage_drops_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    schema = docs.dtypes
    input_by_id = {row["doc_id"]: row for row in collect_dicts(docs)}
    remaining_ids = set(input_by_id)
    dropped_by_stage = [{*JUNK, NULL, EMPTY}, {COPY, EDITED}, {NEAR_COPY}, {LEAK}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = tabulate(stage(spark, docs, planted_dir))
        rows, remaining_ids = collect_dicts(docs), remaining_ids - dropped_ids
        assert {row["doc_id"] for row in rows} == remaining_ids
        assert docs.dtypes == schema and has_passthrough_columns(rows)

    (changed_row,) = (row for row in rows if row != input_by_id[row["doc_id"]])
    unique_lines = "\n".join(input_by_id[SHARED_LINES]["text"].split("\n")[:2])
    assert changed_row == input_by_id[SHARED_LINES] | {
        "text": unique_lines,
        "n_chars": len(unique_lines),
    }

    encoded = collect_dicts(corpus_pipeline.encode_documents(spark, docs, planted_dir))
    assert (
        len(encoded) == len(remaining_ids)
        and {row["doc_id"] for row in encoded} == remaining_ids
    )
    assert all(
        row["n_tokens"] and row["parity"] and row["round_trip"] for row in encoded
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_and_empty_texts(spark, planted_dir, name, stage):
    rows = collect_dicts(
        stage(spark, create_documents_df(spark, [(1, None), (2, "")]), planted_dir)
    )
    assert sorted(row["doc_id"] for row in rows) == (
        [1] if name == "simhash_dedup" else [1, 2]
    )


@pytest.mark.parametrize(("stage", "expected"), [(1, 1), (2, 1), (3, 0), (4, 0)])
def test_stage_shuffles_text_at_most_once(spark, planted_dir, stage, expected):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    with settings(spark, LARGE_DATA_CONF | LONG_METADATA_CONF):
        plan = get_query_plan(
            corpus_pipeline.STAGES[stage][1](spark, docs, planted_dir)
        )
    assert (
        count_shuffles(get_downstream_operators(plan, "documents.parquet")) == expected
    )


def test_run_handles_empty_input_and_drops_intermediate_tables(spark, tmp_path):
    tables_before = list_scratch_tables(spark)
    assert (
        collect_dicts(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        )
        == []
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
