"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns, regardless of column names. Null text is treated as empty,
other nulls pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow import cli
from kioskflow.llm import jobs
from kioskflow.llm.decontamination.overlap import mark_benchmark_overlap
from kioskflow.llm.dedup.lines import remove_repeated_lines
from kioskflow.llm.dedup.simhash import drop_near_duplicates
from kioskflow.sources.workspace import ScratchScope, discard, tabulate

# A document with at least this fraction of duplicated text is a near-duplicate; the rest is edits.
NEAR_DUP_THRESHOLD = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including those with no words."""
    scored_df = jobs.with_quality_score(_pack_rows(docs), sf_dir)
    return scored_df.where(F.col("score") >= jobs.MIN_QUALITY).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of any three-line span, and drop documents with too little text left.

    What remains of a near-duplicate no longer resembles the original, so later stages would miss it.
    """
    deduped_df = remove_repeated_lines(_pack_rows(docs))
    kept_text = F.col("kept_text")
    is_unchanged = F.size("removed_spans") == 0
    updated_row = F.col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        length = F.length(kept_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    has_enough_text = kept_text.rlike(r"\S") & (
        F.length(kept_text) > (1 - NEAR_DUP_THRESHOLD) * F.length("text")
    )
    return (
        deduped_df.where(is_unchanged | has_enough_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of exact or near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the answer often follows the matched text."""
    marked_df = mark_benchmark_overlap(
        _pack_rows(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return marked_df.where(F.col("n_hit") == 0).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its SentencePiece token ids and validation checks."""
    return jobs.to_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the input documents, materialising each result as Parquet.

    After each stage, its scratch tables and the previous stage's output are deleted.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with ScratchScope() as scratch:
            previous_docs, docs = docs, scratch.keep(
                tabulate(stage(spark, docs, sf_dir))
            )
        discard(previous_docs)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and a `row` struct that protects the input columns from name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    cli.main(jobs={"run": run})
