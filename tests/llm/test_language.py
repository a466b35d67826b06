import math
import random
from collections import Counter
from dataclasses import astuple

import pyarrow as pa
import pytest

from kioskflow.llm.language.grams import BEGIN, END, normalise
from kioskflow.llm.language.identifier import LanguageIdentifier
from kioskflow.llm.language.kneser_ney import (
    ALPHABET_SIZE,
    count_ngrams,
    estimate_model_terms,
    with_cross_entropies,
)
from kioskflow.sources.workspace import tabulate
from tests.llm.corpus import (
    columns_written,
    create_documents_df,
    create_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)

# Syllables for synthetic test languages. The first two share half of their syllables.
SYLLABLES = {
    "aa": "ta re mi on el us",
    "bb": "ta re mi ko shu va",
    "cc": "да ро ми ну ле",
}
LABELLED_SCHEMA = "lang string, text string"


def reference_entropy(training_texts: list[str], text: str, order: int) -> float:
    """Compute cross-entropy using the recursive definition of interpolated Kneser-Ney."""

    def extract_ngrams(doc: str) -> list[str]:
        padded = BEGIN * (order - 1) + doc + END
        return [padded[i : i + order] for i in range(len(doc) + 1)]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        order_counts = counts[len(ngram)]
        backoff = probability(ngram[1:])
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return backoff
        count_of_counts = Counter(order_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff
        ) / sum(context_counts)

    return -sum(math.log(probability(ngram)) for ngram in extract_ngrams(text)) / (
        len(text) + 1
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, rng.randint(1, 40), SYLLABLES[lang]))
        for lang in [*SYLLABLES] * 700
    ]
    rows += [(None, "unlabelled"), ("aa", None), ("dd", "123")]
    training_df = add_conflicting_columns(
        create_df(spark, rows, LABELLED_SCHEMA), "part", "fit"
    )
    return LanguageIdentifier.fit(
        training_df, calibration_share=0.3, rejection_rate=0.02
    )


def test_normalise_keeps_only_words():
    assert normalise(pa.array(["  Éa,\x02 B7c!\n", "1"])) == ["éa b c", ""]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**20), (4, 3000)])
def test_cross_entropies_match_reference(spark, order, block_bytes):
    corpora = [["abra cadabra", "a bar", "a bar"], ["banana band", "né"]]
    texts = ["abracadabra", "nab a ban", "zzz é", ""]
    training_df = create_df(
        spark,
        [(n, t) for n, corpus in enumerate(corpora) for t in corpus],
        "part int, text string",
    )
    terms = tabulate(
        estimate_model_terms(
            count_ngrams(training_df, order).withColumnRenamed("part", "model"), order
        )
    )
    docs = create_documents_df(spark, enumerate(texts))
    with columns_written() as written:
        scored_df = with_cross_entropies(
            docs, "text", terms, range(2), order, "fit", block_bytes
        )
    assert bool(written) == (order == 4) and "text" not in sum(written, [])
    for row in scored_df.collect():
        expected = [reference_entropy(corpus, row["text"], order) for corpus in corpora]
        assert row["fit"]["entropies"] == pytest.approx(expected)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(1)
    known_langs = [*SYLLABLES] * 100
    rows = [
        (lang, generate_text(rng, rng.randint(8, 60), SYLLABLES[lang]))
        for lang in known_langs
    ]
    rows += [("xx", generate_text(rng, 30, "ta re mi pra zi gol")) for _ in range(50)]
    actual = identifier.identify(create_df(spark, rows, LABELLED_SCHEMA)).toPandas()
    known_lang_rows = actual[actual["lang"] != "xx"]
    assert identifier.languages == ("aa", "bb", "cc")
    assert (known_lang_rows["lang_pred"] == known_lang_rows["lang"]).mean() > 0.99
    assert known_lang_rows["rejected"].mean() < 0.06
    assert actual[actual["lang"] == "xx"]["rejected"].all()


def test_handles_edge_case_rows(spark, identifier):
    rng = random.Random(2)
    long_text = f"{generate_text(rng, 2000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    texts = [None, "", "12 !? ½", "tare", "tare", long_text, "漢"]
    docs = create_documents_df(spark, [(None, text) for text in texts])
    actual = collect_dicts(
        identifier.identify(add_conflicting_columns(docs, "score", "lang_pred"))
    )
    assert len(actual) == len(texts) and has_passthrough_columns(actual)
    results = {
        row["text"]: (row["lang_pred"], row["score"], row["rejected"]) for row in actual
    }
    assert results[None] == results[""] == results["12 !? ½"] == ("und", 0, True)
    assert results["tare"][0] in ("aa", "bb") and 0.4 < results["tare"][1] < 0.8
    assert results[long_text][:2] == ("bb", 1)
    assert results["漢"][0] in SYLLABLES and results["漢"][1] < 0.5 and results["漢"][2]


def test_scores_are_consistent_with_reference_entropies(spark):
    rng, langs = random.Random(3), ["aa", "bb"]
    corpora = {
        lang: [generate_text(rng, 8, SYLLABLES[lang]) for _ in range(40)]
        for lang in langs
    }
    rows = [(lang, text) for lang in langs for text in corpora[lang]]
    model = LanguageIdentifier.fit(
        create_df(spark, rows, LABELLED_SCHEMA), order=2, calibration_share=0.5
    )
    baseline_entropies, threshold, temperature = astuple(model.calibration)
    texts = [
        "ta",
        "tare mi",
        "onel us",
        "kova shu tare",
        "καλημέρα κόσμε",
        "こんにちは",
    ]
    actual = model.identify(create_documents_df(spark, enumerate(texts))).collect()
    for row in actual:
        entropies = [reference_entropy(corpora[lang], row["text"], 2) for lang in langs]
        best, length = entropies.index(min(entropies)), len(row["text"]) + 1
        weights = [
            math.exp((entropies[best] - entropy) * length / temperature)
            for entropy in entropies
        ]
        excess = (entropies[best] / baseline_entropies[best] - 1) * math.sqrt(
            length
        ) - threshold
        score = math.exp(-max(excess, 0)) / sum(weights)
        assert (row["lang_pred"], row["rejected"]) == (langs[best], excess > 0)
        assert row["score"] == pytest.approx(score)
        assert row["text"].isascii() or row["score"] < 0.01


def test_single_document_languages_do_not_affect_other_scores(spark):
    rng = random.Random(4)
    rows = [
        (lang, generate_text(rng, 30, SYLLABLES[lang])) for lang in [*SYLLABLES] * 60
    ]
    # Half of all texts are held out, so some of these languages have no model during calibration.
    rare_rows = [
        (f"x{n}", generate_text(rng, 30, f"q{letter} {letter}w"))
        for n, letter in enumerate("bcdfgh")
    ]
    docs = create_df(spark, [*rows, ("el", "καλημέρα κόσμε")], LABELLED_SCHEMA)
    before, after = (
        LanguageIdentifier.fit(
            create_df(spark, training_rows, LABELLED_SCHEMA),
            order=3,
            calibration_share=0.5,
        )
        .identify(docs)
        .toPandas()
        .set_index("text")["score"]
        for training_rows in (rows, rows + rare_rows)
    )
    assert (before - after).abs().max() < 0.01
    assert after.median() > 0.99 and after["καλημέρα κόσμε"] < 0.01


def test_breaks_ties_alphabetically(spark):
    tied_df = create_df(
        spark, [("y", "same text"), ("x", "same text")], LABELLED_SCHEMA
    )
    actual = (
        LanguageIdentifier.fit(tied_df, order=2, calibration_share=0)
        .identify(tied_df)
        .first()
    )
    assert (actual["lang_pred"], actual["score"], actual["rejected"]) == (
        "x",
        0.5,
        False,
    )


def test_handles_empty_training_set_and_empty_input(spark, identifier):
    untrained = LanguageIdentifier.fit(create_df(spark, [], LABELLED_SCHEMA), order=2)
    actual = untrained.identify(create_documents_df(spark, [(1, "word")])).first()
    assert (actual["lang_pred"], actual["score"]) == ("und", 0)
    assert collect_dicts(identifier.identify(create_documents_df(spark, []))) == []
