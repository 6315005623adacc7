import math
import random
from collections import Counter

import numpy as np
import pytest

from fillgauge.llm.bloom import Quantiser, build_segment, read_levels
from fillgauge.llm.lm_scoring import score_texts, train_ngram_model
from fillgauge.llm.unigrams import compute_unigram_scores
from fillgauge.session import scoped_settings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

RNG = random.Random(4)
PHRASES = [generate_text(RNG, 4) for _ in range(30)]
TRAINING_TEXTS = [" ".join(RNG.choices(PHRASES, k=20)) for _ in range(150)] + [
    None,
    "",
    "Å\x0bb\x1cc\u00a0d  A",
    "x" * 99,
]
TEXTS = [
    *TRAINING_TEXTS[-8:],
    generate_text(RNG, 50),
    "x" * 98 + "y",
    PHRASES[0].upper(),
]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def brute_force_scores(order, quantiser):
    """Compute reference scores by applying the model's smoothing to a dictionary of n-gram counts."""
    counts = Counter()
    for sequence in ([None, *tokens(text)] for text in TRAINING_TEXTS):
        for end in range(1, len(sequence)):
            counts.update(
                tuple(sequence[start : end + 1])
                for start in range(max(end - order + 1, 0), end + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_quantised_count(ngram):
        return float(quantiser.counts(quantiser.levels(counts[tuple(ngram)])))

    def compute_probability(sequence, end):
        probability = (get_quantised_count(sequence[end : end + 1]) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for start in range(end - 1, max(end - order, -1), -1):
            context_count = get_quantised_count(sequence[start:end])
            backoff_weight = 100 * math.sqrt(max(context_count, 1))
            probability = (
                get_quantised_count(sequence[start : end + 1])
                + backoff_weight * probability
            ) / (context_count + backoff_weight)
        return probability

    sequences = [[None, *tokens(text)] for text in TEXTS]
    return [
        sum(math.log10(compute_probability(words, end)) for end in range(1, len(words)))
        for words in sequences
    ]


def scores(df):
    return [score for _, score in collect_sorted_rows(df, "doc_id", "score")]


def test_quantisation_error_is_bounded_and_small_counts_are_exact():
    quantiser = Quantiser(1.5)
    counts = np.array([*range(2000), 10**15])
    estimates = quantiser.counts(quantiser.levels(counts))
    assert (
        list(estimates[:4]) == [0, 1, 2, 3]
        and np.abs(np.log(estimates[1:] / counts[1:])).max() <= np.log(1.5) / 2
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 64, size=40_000, dtype=np.uint64)
    levels = rng.geometric(0.4, 40_000) - 1
    words = build_segment(keys, levels, bits_per_entry=10)
    errors = read_levels(words, np.array([0, len(words)]), keys, 100) - levels
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.002
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_bloom_filter_matches_exact_lookup_scores(spark, order):
    model = train_ngram_model(
        make_documents_df(spark, TRAINING_TEXTS),
        order,
        bits_per_entry=2000,
        segment_bytes=10_000,
    )
    assert model.segment_count > 5
    expected = brute_force_scores(order, model.smoothing.quantiser)
    assert scores(score_texts(make_documents_df(spark, TEXTS), model)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("segment_bytes, block_bytes", [(100, 2 << 20), (20_000, 200)])
def test_shuffle_scoring_matches_broadcast_scoring(spark, segment_bytes, block_bytes):
    model = train_ngram_model(
        make_documents_df(spark, TRAINING_TEXTS), 3, segment_bytes=segment_bytes
    )
    docs_df = make_documents_df(spark, TEXTS * 2)
    # Tiny Arrow batches put a segment in a different batch from most of its lookup requests.
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert scores(score_texts(docs_df, model, 0, block_bytes)) == scores(
            score_texts(docs_df, model)
        )


def test_shuffle_preserves_levels_larger_than_one_byte(spark):
    model = train_ngram_model(
        make_documents_df(spark, ["sk " * 5000 + "ul"]), order=1, base=1.01
    )
    assert model.smoothing.quantiser.levels(5000) > 255
    expected = math.log10(5000.1 / 5002.4) + math.log10(1.1 / 5002.4)
    for max_broadcast_bytes in (0, 1 << 20):
        assert scores(
            score_texts(make_documents_df(spark, ["sk"]), model, max_broadcast_bytes)
        ) == pytest.approx([expected], abs=0.01)


def test_shuffle_scoring_handles_empty_segments_edge_case_rows_and_empty_input(spark):
    model = train_ngram_model(
        make_documents_df(spark, ["sk ul " * 50]), segment_bytes=10
    )
    assert model.segments.count() < model.segment_count
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    assert Counter(score_texts(docs_df, model, 0).collect()) == Counter(
        score_texts(docs_df, model).collect()
    )
    assert score_texts(docs_df.limit(0), model, 0).collect() == []


def test_training_word_order_scores_higher_than_reversed(spark):
    words = " ".join(PHRASES).split()
    docs_df = make_documents_df(spark, [" ".join(words), " ".join(reversed(words))])
    original_score, reversed_score = scores(
        score_texts(
            docs_df, train_ngram_model(make_documents_df(spark, TRAINING_TEXTS))
        )
    )
    assert reversed_score + 50 < original_score < 0


def test_model_trained_on_empty_corpus_scores_zero(spark):
    assert scores(
        score_texts(
            make_documents_df(spark, ["a b", None]),
            train_ngram_model(make_documents_df(spark, [])),
        )
    ) == [0, 0]


@pytest.mark.parametrize("max_broadcast_tokens", [1, 100, 1 << 22])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(
    spark, max_broadcast_tokens
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    result = collect_sorted_rows(
        compute_unigram_scores(
            make_documents_df(spark, TEXTS),
            make_documents_df(spark, TRAINING_TEXTS),
            max_broadcast_tokens,
        )
    )
    for (_, *actual), text in zip(result, TEXTS, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert actual == pytest.approx(
            [len(token_counts), np.count_nonzero(token_counts), counts.total(), score],
            rel=1e-12,
        )
