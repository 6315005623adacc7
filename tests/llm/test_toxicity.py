"""Test toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from fillgauge.llm.deobfuscation import build_lattice, deobfuscate_text
from fillgauge.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "fool"]
NEUTRAL_WORDS = "you are a good little friend and this is still all it will be so look at the list".split()
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "l0$3r": "loser",
    "1o53r": "loser",
    "STUUUUPID!!!": "stupid!!!",
    "fooooool": "fool",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "f-0-0-1": "fool",
    "st*p!d": "stupid",
}


def generate_sentence(rng, num_neutral_words, *extra_words):
    words = [
        *rng.choices(NEUTRAL_WORDS, k=num_neutral_words),
        *generate_text(rng, 3).split(),
        *extra_words,
    ]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    texts = [
        generate_sentence(
            rng, rng.randint(10, 200), *rng.choices(INSULTS, k=doc_id % 5 == 0)
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (500, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, texts),
        make_df(spark, "doc_id bigint, toxic bigint", labels),
        400,
    )


def scores(spark, texts, model):
    return np.array(
        collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
        )
    )[:, 1]


@pytest.mark.parametrize(
    "stretch", ["1d10t", "a11", " g o o d ", "wi11l", "l*$$t", "x|7"]
)
def test_viterbi_matches_exhaustive_search(model, stretch):
    def compute_log_probability(path):
        context, total = 0, 0
        for candidate, cost in (*path, (" ", 0)):
            context, log_prob = model.characters.step(context, candidate)
            total += log_prob - cost
        return total

    best_path = max(product(*build_lattice(stretch)), key=compute_log_probability)
    assert model.characters.decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    plain_texts = [
        "In 2024 it cost $15, a good price!",
        "Look: 1 2 3 4",
        "A b",
        "",
        "ÉTÉ 🙂",
    ]
    texts = [*(f"You {word} friend" for word in OBFUSCATED_INSULTS), *plain_texts]
    deobfuscated = collect_sorted_rows(
        make_documents_df(spark, texts).select(
            "doc_id", deobfuscate_text(model.characters).alias("text")
        )
    )
    expected = [
        *(f"you {word} friend" for word in OBFUSCATED_INSULTS.values()),
        *map(str.lower, plain_texts),
    ]
    assert [text for _, text in deobfuscated] == expected


def test_classifies_unseen_texts_despite_obfuscation(spark, model):
    rng = random.Random(17)
    clean_texts = [generate_sentence(rng, rng.randint(1, 500)) for _ in range(100)] + [
        None,
        "",
    ]
    toxic_texts = [
        f"{generate_sentence(rng, 30)} friend {word} friend"
        for word in (*INSULTS, *OBFUSCATED_INSULTS)
    ]
    toxicity_scores = scores(spark, clean_texts + toxic_texts, model)
    assert (0 < toxicity_scores).all() and (toxicity_scores < 1).all()
    assert list(toxicity_scores >= 0.5) == [False] * len(clean_texts) + [True] * len(
        toxic_texts
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_sentence(random.Random(18), 100_000)
    clean_score, toxic_score, _ = scores(
        spark,
        [long_text, f"{long_text} 1d10t l0ser stuuupid f00l", "a1" * 20_000],
        model,
    )
    assert clean_score < 0.5 < toxic_score
