import random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from fillgauge.llm.hamming import hamming_ball
from fillgauge.llm.near_duplicates import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import get_final_plan, make_df, recorded_tasks, collect_sorted_rows


def brute_force_components(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return list(enumerate(labels))


def make_fingerprints_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return make_df(spark, "doc_id bigint, fingerprint bigint", list(enumerate(signed)))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles_by_text = {
        "One  TWO\tsix\x0bÄ one two SIX": [
            "one two six",
            "two six Ä",
            "six Ä one",
            "Ä one two",
            "one two six",
        ],
        "an even vote here": ["an even vote", "even vote here"],
        " two\nwords ": ["two words"],
        "no\u00a0break": ["no\u00a0break"],
        " \r\n": [],
        None: [],
    }
    actual = collect_sorted_rows(
        make_documents_df(spark, list(shingles_by_text)).select(
            "doc_id", simhash().alias("fingerprint")
        )
    )
    for (_, fingerprint), shingles in zip(actual, shingles_by_text.values()):
        hashes = (
            spark.range(1)
            .select(array(*[xxhash64(lit(shingle)) for shingle in shingles]))
            .first()[0]
        )
        majority_bits = [
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            for bit in range(64)
        ]
        assert [bool(fingerprint >> bit & 1) for bit in range(64)] == majority_bits


@pytest.mark.parametrize(
    "radius, max_per_route", [*((radius, 8192) for radius in range(5)), (3, 12), (2, 0)]
)
def test_groups_match_all_pairs_comparison(spark, radius, max_per_route):
    rng, fingerprints = random.Random(radius), []
    for value in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))):
        for _ in range(25):
            fingerprints.append(value)
            bits = rng.choice([range(64), range(52, 64), range(12)])
            value ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randint(0, radius + 1))
            )
    rng.shuffle(fingerprints)
    groups = group_fingerprints(
        make_fingerprints_df(spark, fingerprints), radius, max_per_route
    )
    assert collect_sorted_rows(
        groups, "doc_id", "component_id"
    ) == brute_force_components(fingerprints, radius)


def test_groups_dense_cluster_without_enumerating_all_pairs(spark):
    cluster = (hamming_ball(64, 2) ^ np.uint64(0x0123456789ABCDEF)).tolist()
    with recorded_tasks(spark) as tasks:
        assert set(
            collect_sorted_rows(
                group_fingerprints(make_fingerprints_df(spark, cluster * 3)),
                "component_id",
            )
        ) == {(0,)}
    assert sum(task["shuffles"] for task in tasks) < 150 * len(cluster)


def test_keeps_smallest_id_per_group(spark):
    rng = random.Random(12)
    text = generate_text(rng, 5000)
    unrelated_text = generate_text(rng, 5000)
    corpus = make_documents_df(
        spark, [unrelated_text, f"{text} more", text, text.replace(" ", "\n"), None, ""]
    )
    assert [
        group
        for _, group in collect_sorted_rows(
            near_duplicate_groups(corpus), "doc_id", "component_id"
        )
    ] == [0, 1, 1, 1, 4, 4]
    assert collect_sorted_rows(drop_near_duplicates(corpus), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = random.Random(13)
    first, second, third, fourth, fifth = (generate_text(rng, 50) for _ in range(5))
    expected_rows = [(1, first), (2, second), (3, third), (3, fourth), (None, fifth)]
    duplicate_rows = [
        (2, first),
        (None, second),
        (3, f"{third} "),
        (3, fourth),
        (4, fourth),
        (None, f"{fifth}\n"),
    ]
    corpus = make_df(
        spark, "doc_id bigint, text string", duplicate_rows + expected_rows
    ).repartition(3)
    assert collect_sorted_rows(drop_near_duplicates(corpus)) == collect_sorted_rows(
        make_df(spark, "doc_id bigint, text string", expected_rows)
    )


def test_texts_with_unique_ids_are_not_shuffled(spark):
    corpus = make_df(
        spark, "doc_id bigint, text string", [(1, "sk ul"), (2, "sk ul"), (3, "la mi")]
    )
    assert "hashpartitioning" not in get_final_plan(drop_near_duplicates(corpus))
