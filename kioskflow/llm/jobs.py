"""Corpus processing jobs with production settings, each run over a full table in a data directory.

The directory holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as
`<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.llm.decontamination.overlap import mark_benchmark_overlap
from kioskflow.llm.dedup.embeddings import cluster_near_duplicate_vectors
from kioskflow.llm.dedup.lines import remove_repeated_lines
from kioskflow.llm.dedup.simhash import cluster_near_duplicates
from kioskflow.llm.dedup.substrings import remove_repeated_passages
from kioskflow.llm.extraction.main_text import ContentModel
from kioskflow.llm.infilling.fill_in_middle import FillInMiddle
from kioskflow.llm.language.identifier import LanguageIdentifier
from kioskflow.llm.quality.classifier import QualityClassifier
from kioskflow.llm.scoring.context_model import ContextModel
from kioskflow.llm.scoring.scores import score_texts
from kioskflow.llm.scoring.unigrams import UnigramModel
from kioskflow.llm.spelling.variants import group_variants, explode_words
from kioskflow.llm.tokens.counts import count_tokens
from kioskflow.llm.tokens.pieces import encode_pieces
from kioskflow.llm.tokens.words import resolve_tokenizer_path
from kioskflow.sources.workspace import new_scratch_path, tabulate

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY = 0.3

CONTEXT_TOKENS = 512
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte windows and return per-document stats and a digest of the rest."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (1 of 4) from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions_df = LanguageIdentifier.fit(docs.where(~F.col("held_out"))).identify(
        docs
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words and items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without labels from the `held_out` fold (1 of 5)."""
    scored_df = with_quality_score(read_table(spark, data_dir, "documents"), data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality `score` from a classifier fit on `docs` and 80% of the labels in `data_dir`."""
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~_in_fold(0, 5))
    return QualityClassifier.fit(docs, labels).score(docs)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Pass a `cache` directory to reuse counts across runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(
        docs, tokenizer_path, cache or new_scratch_path(spark, "token-counts")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = ContentModel.for_common_layouts().extract(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as token ids, with SentencePiece parity and round-trip checks."""
    return to_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def to_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster and a keep flag."""
    return cluster_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurs earlier in the corpus."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", F.col("kept_text").alias("text"), "n_lines_removed"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, linking at Hamming distance <= 4."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, training without the `held_out` fold (1 of 7).

    `score` comes from the context-mixing model and `base_score` from the unigram baseline.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 7)
    )
    train_df = docs.where(~F.col("held_out"))
    unigram_model = UnigramModel.fit(train_df)
    return score_texts(docs, [unigram_model, ContextModel.fit(train_df)]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def fill_in_middle(spark: SparkSession, data_dir: str, *, seed: int = 42) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text digests."""
    fim = FillInMiddle(seed=seed)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fim.transform(tabulate(fim.store(docs))).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, *, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Map each word to the much more frequent word that it is likely a misspelling of, if any."""
    words_df = explode_words(read_table(spark, data_dir, "documents"), min_length)
    return group_variants(words_df, min_length=min_length, min_count=min_count)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by id hash, which is stable as the corpus grows. Null ids match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


JOBS = {
    job.__name__: job
    for job in (
        substring_dedup,
        language_id,
        benchmark_decontamination,
        quality_scores,
        token_counts,
        html_extraction,
        sentencepiece_encoding,
        embedding_dedup,
        line_dedup,
        simhash_dedup,
        lm_scores,
        fill_in_middle,
        spelling_variants,
    )
}
