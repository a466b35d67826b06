import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kioskflow.llm.scoring import mixer, predictors
from kioskflow.llm.scoring.context_model import ContextModel
from kioskflow.llm.scoring.mixer import Evidence, Mixer
from kioskflow.llm.scoring.predictors import (
    END_OF_TEXT,
    MAX_ORDER,
    BitCounts,
    read_pieces,
)
from kioskflow.llm.scoring.scores import score_texts
from kioskflow.llm.scoring.unigrams import UnigramModel
from tests.llm.corpus import (
    create_documents_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)

ORDERS = range(MAX_ORDER + 1)
TRAINING_TEXTS = [
    None,
    "",
    "Ta  RE\n",
    *(generate_text(random.Random(seed % 55), 40) for seed in range(60)),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_bit_contexts(text: str | None) -> list[tuple[list[bytes], str, int]]:
    """Return (contexts by order, preceding bits in the byte, bit) for each bit of the text."""
    padded = (
        END_OF_TEXT * MAX_ORDER
        + b"".join(word + b" " for word in split_words(text))
        + END_OF_TEXT
    )
    return [
        (
            [padded[i - order : i] for order in ORDERS],
            f"{padded[i]:08b}"[:bit_index],
            int(bit),
        )
        for i in range(MAX_ORDER, len(padded))
        for bit_index, bit in enumerate(f"{padded[i]:08b}")
    ]


def reference_code_length(
    text: str | None, bit_counts: Counter, trained_mixer: Mixer
) -> float:
    """Compute the code length bit by bit from a dictionary of counts."""
    total = 0.0
    for contexts, prefix, bit in get_bit_contexts(text):
        counts = [
            (bit_counts[context, prefix, 0], bit_counts[context, prefix, 1])
            for context in contexts
        ]
        log_odds = [math.log((ones + 0.4) / (zeros + 0.4)) for zeros, ones in counts]
        highest_order = max(
            (order for order in ORDERS if any(counts[order])), default=0
        )
        level = min(sum(counts[highest_order]).bit_length(), mixer.COUNT_LEVELS - 1)
        weight_index = (highest_order * mixer.COUNT_LEVELS + level) * 2 + all(
            counts[highest_order]
        )
        logit = trained_mixer.weights[weight_index] @ [*log_odds, 1]
        corrected = logit + np.interp(
            logit, mixer.KNOTS, trained_mixer.corrections[int(f"1{prefix}", 2)]
        )
        total += math.log2(1 + math.exp(-corrected if bit else corrected))
    return total


@pytest.fixture(scope="module")
def models(spark) -> tuple[UnigramModel, ContextModel]:
    training_df = add_conflicting_columns(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)), "n", "deal"
    )
    return UnigramModel.fit(training_df), ContextModel.fit(
        training_df, stream_grams=2000
    )


@pytest.mark.parametrize("piece_bytes", [1, 4, 2**20])
def test_ngrams_do_not_cross_text_boundaries_at_any_chunk_size(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(predictors, "PIECE_BYTES", piece_bytes)
    texts = ["A", "", " bcdefg\t\v  h\n", "é"]
    actual = [[] for _ in texts]
    for batch in read_pieces(pa.array(texts)):
        assert len(batch.grams) < 2 * piece_bytes
        for text, ngrams in zip(batch.texts, np.split(batch.grams, batch.bounds[1:-1])):
            actual[text] += [int(ngram).to_bytes(6, "big") for ngram in ngrams]
    for text, ngrams in zip(texts, actual):
        assert [ngram[:-1] for ngram in ngrams] == [
            entry[0][-1] for entry in get_bit_contexts(text)[::8]
        ]
    assert bytes(ngram[-1] for ngram in actual[2]) == b"bcdefg h " + END_OF_TEXT


def test_next_byte_probabilities_sum_to_one(models):
    (batch,) = read_pieces(pa.array(TRAINING_TEXTS[1:]))
    counts = BitCounts(*np.unique_counts(batch.grams), ORDERS)
    for context in (b"ta re", b"zzzta", b"zzzzz"):
        ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
        bits = models[1].mixer.code_lengths(Evidence.of(ngrams, counts.seen(ngrams)))
        assert (2**-bits).sum() == pytest.approx(1)


@pytest.mark.parametrize("frequent_keys", [50, 2**20])
def test_scores_match_bitwise_reference(spark, models, frequent_keys):
    texts = [
        None,
        "",
        " \n",
        "TA re",
        *[TRAINING_TEXTS[9]] * 2,
        generate_text(random.Random(99), 60),
        "漢 É",
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    rows = collect_dicts(score_texts(docs, models, frequent_keys=frequent_keys))
    assert Counter(row["text"] for row in rows) == Counter(
        texts
    ) and has_passthrough_columns(rows)

    bits = (entry for text in TRAINING_TEXTS for entry in get_bit_contexts(text))
    bit_counts = Counter(
        (context, prefix, bit) for contexts, prefix, bit in bits for context in contexts
    )
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), END_OF_TEXT]
    )
    for row in rows:
        code_length = reference_code_length(row["text"], bit_counts, models[1].mixer)
        assert row["bits"] == pytest.approx(code_length)
        assert row["score"] == pytest.approx(-code_length * math.log10(2))
        assert row["bits_per_byte"] == pytest.approx(
            8 * code_length / len(get_bit_contexts(row["text"]))
        )
        token_counts = [
            counts[token] for token in [*split_words(row["text"]), END_OF_TEXT]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        probabilities = [
            (n + 1) / (counts.total() + len(counts) + 1) for n in token_counts
        ]
        assert row["base_score"] == pytest.approx(np.log10(probabilities).sum())


def test_bits_per_byte_falls_with_training_and_rises_out_of_distribution(spark, models):
    rng, model = random.Random(100), models[1]
    in_domain = generate_text(rng, 200_000)
    docs = create_documents_df(
        spark,
        enumerate(
            [in_domain, in_domain[:3000][::-1], generate_text(rng, 50, "xy zq wv")]
        ),
    )
    baseline_model = ContextModel(model.counts, model.short_contexts, Mixer())
    trained_bpb, baseline_bpb = (
        [
            row["bits_per_byte"]
            for row in score_texts(docs, [scorer]).orderBy("doc_id").collect()
        ]
        for scorer in (model, baseline_model)
    )
    # A generated word averages 6.25 bytes and has 2 + 2.5 * log2(10) bits of entropy.
    entropy = (2 + 2.5 * math.log2(10)) / 6.25
    assert entropy < trained_bpb[0] < (entropy + baseline_bpb[0]) / 2
    assert trained_bpb[0] + 1 < trained_bpb[1] < trained_bpb[2]


def test_handles_empty_training_set_and_empty_input(spark, models):
    empty_df = create_documents_df(spark, [])
    untrained = UnigramModel.fit(empty_df), ContextModel.fit(empty_df)
    actual = score_texts(
        create_documents_df(spark, [(1, "two words")]), untrained
    ).first()
    assert (actual["n_tokens"], actual["n_known"], actual["base_score"]) == (3, 0, 0)
    assert actual["bits_per_byte"] == pytest.approx(8)
    assert collect_dicts(score_texts(empty_df, models)) == []
