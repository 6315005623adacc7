import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fillgauge.llm.decontamination import (
    HammingIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", list(enumerate(items)))


def collect_similarities(result):
    return {
        (row.doc_id, match.item_id): match.similarity
        for row in result.collect()
        for match in row.matches
    }


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_similarities(texts, items):
    """Compare every text window with every item and return each pair's best weighted Jaccard similarity, if >= 0.8."""
    item_freq = Counter(shingle for item in items for shingle in set(shingles(item)))

    def weight(bag):
        return sum(
            count * math.ceil(256 / (1 + math.log(item_freq[shingle] or 1)))
            for shingle, count in bag.items()
        )

    similarities = {}
    for doc_id, text in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(map(shingles, items)):
            windows = (
                Counter(text[start : start + len(item)])
                for start in range(max(len(text) - len(item), 0) + 1)
            )
            max_similarity = max(
                weight(window & Counter(item)) / weight(window | Counter(item))
                for window in windows
            )
            if max_similarity >= 0.8:
                similarities[doc_id, item_id] = max_similarity
    return similarities


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    shared_prefix = generate_text(rng, 12)
    items = [
        f"{shared_prefix} {generate_text(rng, rng.randint(10, 70))}" for _ in range(8)
    ]
    texts = []
    for doc_id in range(80):
        words = items[doc_id % 8].split()
        for _ in range(doc_id % 3):
            words[rng.randrange(len(words))] = "changed"
        passage = " ".join(words[: len(words) - doc_id % 5])
        texts.append(
            f"{generate_text(rng, doc_id % 4 * 20)} {passage} {generate_text(rng, doc_id % 2 * 20)}"
        )
    texts += [generate_text(rng, 100), f"{shared_prefix} {generate_text(rng, 30)}"]
    return texts, items, brute_force_similarities(texts, items)


@pytest.mark.parametrize("radius, blocks", [(0, 1), (3, 4), (14, 5), (17, 6)])
def test_index_finds_exactly_the_fingerprints_within_the_radius(radius, blocks):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for value in indexed
        for flips in range(20)
    ]
    item_sizes = np.arange(len(indexed)) % 2
    probe_sizes = np.arange(len(probes)) // 7 % 2
    index = HammingIndex(np.array(indexed, np.uint64), item_sizes, radius, blocks)
    assert index.search(np.array(probes, np.uint64), probe_sizes) == {
        (probe_idx, item_idx, (probe_hash ^ item_hash).bit_count())
        for probe_idx, probe_hash in enumerate(probes)
        for item_idx, item_hash in enumerate(indexed)
        if (probe_hash ^ item_hash).bit_count() <= radius
        and probe_sizes[probe_idx] == item_sizes[item_idx]
    }


def test_large_radius_matches_brute_force(spark, planted):
    texts, items, expected = planted
    result = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        MatchRule(radius=31, blocks=16),
    )
    assert 20 < len(expected) < 80 and collect_similarities(result) == pytest.approx(
        expected
    )


def test_default_radius_has_high_recall_and_no_false_positives(spark, planted):
    texts, items, expected = planted
    actual = set(
        collect_similarities(
            find_contamination(
                make_documents_df(spark, texts), make_benchmark_df(spark, items)
            )
        )
    )
    assert (
        {pair for pair, similarity in expected.items() if similarity > 0.9}
        <= actual
        <= set(expected)
    )
    assert len(actual) >= 0.9 * len(expected)


def test_sharding_benchmark_does_not_change_matches(spark, planted):
    corpus = make_documents_df(spark, planted[0])
    benchmark = make_benchmark_df(spark, planted[1])
    unsharded, sharded = (
        collect_sorted_rows(
            find_contamination(corpus, benchmark, part_bytes=size).selectExpr(
                "doc_id", "inline(matches)"
            )
        )
        for size in (1 << 20, 1500)
    )
    assert len(unsharded) > 20 and sharded == unsharded


def test_shingles_below_frequency_threshold_have_full_weight(spark, planted):
    texts, items, weighted = planted
    rule = MatchRule(radius=31, blocks=16, common_one_in=2)
    unweighted = {
        (doc_id, item_id): score
        for item_id, item in enumerate(items)
        for (doc_id, _), score in brute_force_similarities(texts, [item]).items()
    }
    result = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), rule
    )
    assert unweighted != weighted and collect_similarities(result) == pytest.approx(
        unweighted
    )


@pytest.mark.parametrize("part_bytes", [700, 1 << 20])
def test_finds_matches_ignoring_case_and_punctuation_and_at_end_of_long_text(
    spark, part_bytes
):
    rng = random.Random(2)
    items = [
        generate_text(rng, 20),
        generate_text(rng, 40),
        "Quite short item",
        None,
        "",
        "?!",
    ]
    texts = [
        items[0].upper().replace(" ", "!!” |\u00a0«\n"),
        f"{generate_text(rng, 60_000)} {items[1]}",
        "a quite short item.",
    ]
    corpus = make_documents_df(spark, [*texts, "quite", None])
    duplicated_benchmark = make_benchmark_df(spark, items).union(
        make_benchmark_df(spark, items)
    )
    matches = find_contamination(
        corpus, duplicated_benchmark, part_bytes=part_bytes
    ).selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_rows(matches) == [
        (0, 0, 1, 0, 0),
        (1, 1, 1, 60_000, 0),
        (2, 2, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(corpus, duplicated_benchmark, part_bytes=part_bytes)
    ) == [(3, "quite"), (4, None)]


def test_no_matches_across_document_boundaries_or_for_empty_benchmark(spark):
    words = generate_text(random.Random(3), 40).split()
    corpus = make_documents_df(
        spark, [" ".join(words[:20]), " ".join(words[20:])], partitions=1
    )
    for items in ([" ".join(words)], []):
        assert drop_contaminated(corpus, make_benchmark_df(spark, items)).count() == 2
