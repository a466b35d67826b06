"""Test each corpus job on the sample tables against brute-force results or held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from kioskflow.llm import jobs
from kioskflow.llm.dedup.multi_index import normalise_vectors
from kioskflow.llm.tokens.words import resolve_tokenizer_path
from tests.llm import brute_force
from tests.support import get_query_plan, settings


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_table(name: str) -> pd.DataFrame:
        pdf = pd.read_parquet(f"{sample_dir}/{name}.parquet")
        return pdf.set_index(pdf.columns[0]).sort_index()

    return read_table


@pytest.fixture(scope="module")
def texts(table) -> list[str]:
    return table("documents")["text"].tolist()


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    def run_job(job, schema: str, data_dir: str = sample_dir) -> pd.DataFrame:
        df = job(spark, data_dir)
        assert ", ".join(" ".join(column) for column in df.dtypes).startswith(schema)
        return df.toPandas().set_index(df.columns[0]).sort_index()

    return run_job


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False, name=None))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def get_fold_mask(ids: pd.Index, fold: int, num_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in ids]


def test_substring_dedup(run, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    results = map(brute_force.find_repeated_passages(texts, 200).get, texts)
    sizes = (len(text.encode()) for text in texts)
    expected = [
        (n, n - len(kept), len(spans), sha256(kept))
        for n, (kept, spans) in zip(sizes, results)
    ]
    assert to_tuples(run(jobs.substring_dedup, schema)) == expected


def test_language_id(run, table):
    actual = run(
        jobs.language_id,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert actual["held_out"].tolist() == get_fold_mask(actual.index, 2, 4)
    assert (actual["lang_pred"] == table("documents")["lang"])[
        actual["held_out"]
    ].mean() > 0.98
    assert actual["score"].between(0, 1).all()


def test_benchmark_decontamination(run, table, texts):
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    results = brute_force.find_benchmark_hits(
        texts, table("benchmark")["text"].items(), 10
    )
    expected = [
        (n, n_hit, len(ids), sha256(",".join(ids).encode()), n_hit > 0)
        for n, n_hit, ids in results
    ]
    assert to_tuples(run(jobs.benchmark_decontamination, schema)) == expected
    assert any(n_hit for _, n_hit, _ in results)


def test_quality_scores(run, table):
    actual = run(
        jobs.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert actual["held_out"].tolist() == get_fold_mask(actual.index, 0, 5)
    assert (actual["predicted"] == (actual["score"] >= 0.3)).all()
    held_out = actual[actual["held_out"]].join(table("labels"), how="inner")
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.97


def test_token_counts(run, texts):
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    counts = brute_force.count_reference_tokens(jobs.COUNTING_TOKENIZER, texts)
    expected = [(len(text.encode()), n, n > 512) for text, n in zip(texts, counts)]
    assert to_tuples(run(jobs.token_counts, schema)) == expected


def test_html_extraction(run, table):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    actual = run(
        jobs.html_extraction, "page_id bigint, url string, text string, n_chars bigint"
    )
    pages = to_tuples(table("pages"))
    assert to_tuples(actual) == [
        (url, extract_article(page), len(extract_article(page))) for url, page in pages
    ]


def test_sentencepiece_encoding(run, texts):
    actual = run(
        jobs.sentencepiece_encoding,
        "doc_id bigint, token_ids array<int>, n_tokens bigint",
    )
    reference = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL))
    )
    assert list(map(list, actual["token_ids"])) == reference.encode(texts)
    assert actual["parity"].all() and actual["round_trip"].all()


def test_embedding_dedup_with_injected_duplicates(run, table, tmp_path):
    base = normalise_vectors(np.stack(table("embeddings")["embedding"]).astype(float))
    noise = 0.03 * np.random.default_rng(0).standard_normal((2, 40, base.shape[1]))
    vectors = np.vstack(
        [base, base[:40] + noise[0], base[:40] + noise.sum(axis=0), base[:5]]
    )
    embeddings = pd.DataFrame(
        {"vec_id": range(len(vectors)), "embedding": list(vectors)}
    )
    embeddings.to_parquet(tmp_path / "embeddings.parquet")

    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    actual = run(jobs.embedding_dedup, schema, str(tmp_path))

    is_similar = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    roots = brute_force.find_connected_components(len(vectors), np.argwhere(is_similar))
    assert to_tuples(actual) == list(
        zip(is_similar.sum(axis=1) - 1, roots, actual.index == roots)
    )
    assert (~actual["kept"]).sum() > 70


def test_line_dedup(run, texts):
    actual = run(jobs.line_dedup, "doc_id bigint, text string, n_lines_removed bigint")
    assert actual["text"].tolist() == brute_force.deduplicate_lines(texts) != texts


def test_simhash_dedup(run, texts):
    actual = run(
        jobs.simhash_dedup, "doc_id bigint, fingerprint string, component_id bigint"
    )
    hashes = list(map(brute_force.plain_fingerprint, texts))
    roots = brute_force.find_connected_components(
        len(hashes), brute_force.find_close_pairs(hashes, 4)
    )
    assert to_tuples(actual) == [
        (f"{value:016x}", actual.index[root]) for value, root in zip(hashes, roots)
    ]


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.lm_scores])
def test_score_join_does_not_shuffle_text(spark, sample_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(job(spark, sample_dir), "formatted")
    exchanges = re.findall(r"Exchange\nInput.*", plan)
    assert exchanges and not any(
        re.search(r"\b(text|row)#", columns) for columns in exchanges
    )
