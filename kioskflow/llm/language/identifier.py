"""Language identification by lowest cross-entropy under per-language character n-gram models."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import unique_column_name, sanitise_text
from kioskflow.llm.language.kneser_ney import (
    count_ngrams,
    estimate_model_terms,
    with_cross_entropies,
)
from kioskflow.sources.workspace import ScratchScope, discard, tabulate

UNDETERMINED = "und"

# More distinct labels than there are languages indicates that the wrong column was passed.
MAX_LANGUAGES = 10_000

TEMPERATURES = tuple(2.0**power for power in range(13))

# Cross-entropy variance falls with text length, until topic dominates sampling noise.
SATURATION_LENGTH = 1000

# Some labels are wrong or too rare to learn. Assuming this much label noise stops a few such
# texts from inflating the global temperature.
LABEL_NOISE_RATE = 0.001


@dataclass(frozen=True)
class Calibration:
    """Baseline cross-entropies, rejection threshold and temperature, fitted on held-out texts."""

    usual_entropies: tuple[float | None, ...]
    max_surprise: float
    temperature: float


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    terms: DataFrame
    order: int
    calibration: Calibration
    block_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        order: int = 4,
        rejection_rate: float = 0.01,
        calibration_share: float = 0.05,
        block_bytes: int = 2**26,
    ) -> "LanguageIdentifier":
        """Fit one model per language on the full text of every labelled row containing a letter.

        Rows are not deduplicated. For calibration, validation models are fitted with
        `calibration_share` of the texts held out, then evaluated on those texts. The rejection
        threshold is set to reject `rejection_rate` of them; if there are none, the threshold is
        disabled. Models are broadcast in blocks of `block_bytes`, which does not affect results.
        """
        label = F.col(language_column).cast("string")
        text = sanitise_text(text_column)
        labelled_df = docs.select(label.alias("label"), text.alias("text"))
        labelled_df = labelled_df.where(
            F.col("label").isNotNull() & _has_letter(F.col("text"))
        )
        languages = _collect_languages(labelled_df)
        num_languages = len(languages)

        # Split by text hash so that duplicates cannot leak from training into validation.
        is_held_out = (
            F.pmod(F.xxhash64("text"), F.lit(10_000)) < calibration_share * 10_000
        )
        language_index = (
            F.array_position(_array_literal(languages, "string"), F.col("label")) - 1
        ).cast("int")
        part = language_index + is_held_out.cast("int") * num_languages
        counts_df = tabulate(
            count_ngrams(labelled_df.select(part.alias("part"), "text"), order)
        )
        with ScratchScope() as scratch:
            terms_df = scratch.keep(
                tabulate(
                    estimate_model_terms(
                        _final_and_validation_counts(counts_df, num_languages), order
                    )
                )
            )

        # A language whose texts were all held out has no validation model to evaluate them with.
        trained_parts = (
            counts_df.select("part")
            .where(F.col("part") < num_languages)
            .distinct()
            .collect()
        )
        held_out_df = labelled_df.where(
            is_held_out & language_index.isin([row["part"] for row in trained_parts])
        )
        held_out_df = held_out_df.select(language_index.alias("number"), "text")
        discard(counts_df)
        validation_models = range(num_languages, 2 * num_languages)
        with ScratchScope():
            scored_df = with_cross_entropies(
                held_out_df,
                "text",
                terms_df,
                validation_models,
                order,
                "fit",
                block_bytes,
            )
            calibration = _calibrate(
                tabulate(scored_df.select("number", "fit")),
                num_languages,
                rejection_rate,
            )
        return cls(languages, terms_df, order, calibration, block_bytes)

    def identify(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add these columns, computed from the text only, replacing any with the same names:

        - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name;
        - `cross_entropy`: that value, in nats per character;
        - `rejected`: whether the text exceeds the rejection threshold, as an unknown language would;
        - `score`: the calibrated probability of that language among the trained ones. For a
          rejected text it decays towards 0 with the distance beyond the threshold.

        All rows are preserved, duplicate rows get the same result, and empty input gives empty
        output. A text that is null or has no letter is rejected as `und` with a score of 0, as is
        every text if no language was trained. Texts are never truncated.
        """
        stats_column = unique_column_name(docs, "fit")
        models = range(len(self.languages))
        scored_df = with_cross_entropies(
            docs,
            text_column,
            self.terms,
            models,
            self.order,
            stats_column,
            self.block_bytes,
        )
        stats = F.col(stats_column)
        calibration = self.calibration
        min_entropy = F.when(
            _has_letter(sanitise_text(text_column)), F.array_min(stats["entropies"])
        )
        best_index = (F.array_position(stats["entropies"], min_entropy) - 1).cast("int")
        language = F.get(_array_literal(self.languages, "string"), best_index)
        probability = F.exp(
            _log_probability(stats, best_index, calibration.temperature)
        )
        excess = (
            _excess_entropy(stats, best_index, calibration.usual_entropies)
            - calibration.max_surprise
        )
        score_decay = F.exp(-F.greatest(excess, F.lit(0.0)))
        output_columns = {
            "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
            "cross_entropy": min_entropy,
            "score": F.coalesce(probability * score_decay, F.lit(0.0)),
            "rejected": F.coalesce(excess > 0, best_index.isNull()),
        }
        return scored_df.withColumns(output_columns).drop(stats_column)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _array_literal(values: tuple, element_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{element_type}>")


def _collect_languages(labelled_df: DataFrame) -> tuple[str, ...]:
    label_rows = labelled_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The language column has more than {MAX_LANGUAGES} distinct values"
        )
    return tuple(sorted(row["label"] for row in label_rows))


def _final_and_validation_counts(counts_df: DataFrame, num_languages: int) -> DataFrame:
    """Aggregate n-gram counts for each language's final and validation models.

    Language i has training part i and held-out part i + `num_languages`. Its final model, i, uses
    both parts; its validation model, i + `num_languages`, uses only the training part.
    """
    part = F.col("part")
    model_ids = F.when(part < num_languages, F.array(part, part + num_languages))
    model_id = F.explode(model_ids.otherwise(F.array(part - num_languages)))
    return (
        counts_df.withColumn("model", model_id)
        .groupBy("model", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _calibrate(
    scored_df: DataFrame, num_languages: int, rejection_rate: float
) -> Calibration:
    stats = F.col("fit")
    language_index = F.col("number")
    median = F.percentile_approx(F.get(stats["entropies"], language_index), 0.5)
    medians = dict(scored_df.groupBy("number").agg(median).collect())
    # Languages without validation data fall back to the highest (most lenient) median.
    max_median = max(medians.values(), default=None)
    baselines = tuple(medians.get(index, max_median) for index in range(num_languages))
    if not medians:
        return Calibration(baselines, math.inf, 1.0)
    probabilities = (
        F.exp(_log_probability(stats, language_index, temperature))
        for temperature in TEMPERATURES
    )
    threshold, *log_likelihoods = scored_df.agg(
        F.percentile_approx(
            _excess_entropy(stats, language_index, baselines), 1 - rejection_rate
        ),
        *(
            F.avg(F.log(probability + LABEL_NOISE_RATE))
            for probability in probabilities
        ),
    ).first()
    return Calibration(
        baselines, threshold, TEMPERATURES[log_likelihoods.index(max(log_likelihoods))]
    )


def _excess_entropy(stats: Column, language_index: Column, baselines: tuple) -> Column:
    """Return the relative excess of cross-entropy over the baseline, normalised for text length."""
    baseline = F.get(_array_literal(baselines, "double"), language_index)
    excess = F.try_divide(F.get(stats["entropies"], language_index), baseline) - 1
    return excess * F.sqrt(F.least(stats["length"], F.lit(SATURATION_LENGTH)))


def _log_probability(
    stats: Column, language_index: Column, temperature: float
) -> Column:
    """Return a language's log-softmax over the text's temperature-scaled log-likelihoods."""
    entropies = stats["entropies"]

    def to_logit(entropy: Column) -> Column:
        return (F.array_min(entropies) - entropy) * stats["length"] / temperature

    normaliser = F.aggregate(
        entropies, F.lit(0.0), lambda acc, x: acc + F.exp(to_logit(x))
    )
    return to_logit(F.get(entropies, language_index)) - F.log(normaliser)
