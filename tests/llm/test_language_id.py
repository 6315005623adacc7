import random

import numpy as np
import pytest

from fillgauge.llm.language_id import (
    ByteConvNet,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    languages = ["north"] * 400 + ["south"] * 30 + ["east"] * 30
    rows = [(generate_text(rng, 60, lang), lang) for lang in languages] + [
        ("123", "digits"),
        (None, "none"),
        ("word", None),
    ]
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def network(labelled):
    return train_language_model(labelled, max_examples=90, steps=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteConvNet.untrained(["a", "b"], rng)
    network = ByteConvNet(
        untrained.languages, *[weights.astype(float) for weights in untrained.weights]
    )
    windows = rng.integers(256, size=(6, 68), dtype=np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(
            network.window_probabilities(windows)[np.arange(6), labels]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = 1e-8 * rng.normal(size=weights.shape) * (gradient != 0)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts_regardless_of_case(spark, network):
    rng = random.Random(9)
    languages = [*SYLLABLES] * 40
    texts = [
        rng.choice([str.upper, str.lower])(
            generate_text(rng, rng.randint(3, 200), lang)
        )
        for lang in languages
    ]
    result = collect_sorted_rows(
        identify_language(make_documents_df(spark, texts), network),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert network.languages == sorted(SYLLABLES) and all(
        0 < score <= 1 for *_, score in result
    )
    assert (
        np.mean(
            [predicted == lang for (_, predicted, _), lang in zip(result, languages)]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, network):
    rng = random.Random(10)
    text = f"{generate_text(rng, 20_000, 'south')} {generate_text(rng, 60_000, 'east')}"
    result = identify_language(make_documents_df(spark, [text]), network).first()
    assert result.lang_pred == "east" and result.score == pytest.approx(0.75, abs=0.05)


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_filtered_out(
    spark, network
):
    rng = random.Random(11)
    gibberish = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=600))
    bilingual = f"{generate_text(rng, 100, 'south')} {generate_text(rng, 100, 'north')}"
    corpus = make_documents_df(
        spark,
        [None, "", "12 + 3 = 🙂", "Это совсем другой язык. " * 9, gibberish, bilingual],
    )
    predictions = collect_sorted_rows(
        identify_language(corpus, network), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0)] * 3 and predictions[3][
        1
    ] in SYLLABLES
    assert collect_sorted_rows(filter_by_language_score(corpus, network)) == [
        (5, bilingual)
    ]


def test_training_is_independent_of_partitioning(labelled):
    first, second = (
        train_language_model(df, 60, steps=5)
        for df in (labelled, labelled.repartition(5))
    )
    assert all(map(np.array_equal, first.weights, second.weights))
