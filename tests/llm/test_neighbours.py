import re
from itertools import product
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from fillgauge.llm.neighbours import exact_neighbours, nearest_neighbours
from fillgauge.llm.stable_hashing import (
    CELL_MASK,
    HashSettings,
    StableHashes,
    fit_hashes,
    generate_perturbations,
)
from tests.support import get_final_plan, recorded_tasks, collect_sorted_rows


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "'x' as cell", "'x' as score", "'x' as rank"
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors, query_ids, k=5):
    for query_id in query_ids:
        similarities = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(
            axis=1
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, stable=True)
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, similarities[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def clustered(rng, count=3000):
    return rng.normal(size=(150, 32))[rng.integers(150, size=count)] + 0.2 * rng.normal(
        size=(count, 32)
    )


def test_perturbations_are_ordered_by_expected_cost():
    boundary_distances = np.sort(
        np.random.default_rng(0).random((200_000, 4)) / 2, axis=1
    )
    costs = {
        0: np.zeros(4),
        1: (boundary_distances**2).mean(axis=0),
        -1: ((1 - boundary_distances) ** 2).mean(axis=0),
    }

    def compute_cost(perturbation):
        return sum(costs[step][rank] for rank, step in enumerate(perturbation))

    lowest_costs = sorted(map(compute_cost, product(costs, repeat=4)))[:30]
    assert list(map(compute_cost, generate_perturbations(4, 30))) == pytest.approx(
        lowest_costs, abs=0.003
    )


def test_probes_have_decreasing_hit_rates_and_span_few_cells():
    rng = np.random.default_rng(1)
    hashes = StableHashes.draw(16, 1.5, 1, 8, 2, 64, seed=0)
    queries = l2_normalize(rng.normal(size=(4000, 16)))
    probes = hashes.probes(queries)[:, 0]
    hit_rates = (
        probes
        == hashes.buckets(l2_normalize(queries + 0.1 * rng.normal(size=queries.shape)))
    ).mean(axis=0)
    assert (
        hit_rates[0]
        > hit_rates[1:4].mean()
        > hit_rates[4:16].mean()
        > hit_rates[16:].mean()
        > 0
    )
    assert all(
        len(set(keys)) == 64 and len(set(keys & CELL_MASK)) <= 9 for keys in probes
    )


def test_fitted_hash_tables_return_few_candidates_on_clustered_data():
    vectors = l2_normalize(clustered(np.random.default_rng(2)))
    query_ids, _, neighbour_ids, _ = map(
        list, zip(*brute_force_neighbours(vectors, range(100)))
    )
    hashes = fit_hashes(
        vectors[query_ids],
        vectors[neighbour_ids],
        len(vectors),
        500,
        HashSettings(bucket_rows=16),
    )
    buckets = hashes.buckets(vectors)
    assert (
        np.mean(
            [
                np.isin(buckets, probes).any(axis=1).mean()
                for probes in hashes.probes(vectors[:50])
            ]
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "draw",
    [
        clustered,
        lambda rng: rng.normal(size=(3000, 32)) * rng.uniform(0.1, 9, (3000, 1)),
    ],
)
def test_recall_generalises_beyond_fitted_sample_and_scores_are_exact(spark, draw):
    vectors = draw(np.random.default_rng(3))
    embeddings_df = make_embeddings_df(spark, vectors)
    actual = collect_sorted_rows(
        nearest_neighbours(
            embeddings_df.filter("vec_id % 10 = 0"),
            embeddings_df,
            sample_queries=80,
            tile_bytes=100_000,
        )
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, len(vectors), 10)
        )
    }
    query_ids, ranks, neighbour_ids, scores = map(np.array, zip(*actual))
    assert len(expected_pairs & set(zip(query_ids, neighbour_ids))) >= 0.9 * len(
        expected_pairs
    )
    assert (
        list(ranks) == [1, 2, 3, 4, 5] * 300
        and (np.diff(scores.reshape(-1, 5)) <= 0).all()
    )
    assert scores == pytest.approx(
        (l2_normalize(vectors)[query_ids] * l2_normalize(vectors)[neighbour_ids]).sum(
            axis=1
        ),
        abs=1e-14,
    )


def test_tiled_exact_search_matches_brute_force(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8))
    embeddings_df = make_embeddings_df(spark, vectors)
    result = exact_neighbours(embeddings_df, embeddings_df, tile_bytes=3000)
    assert np.array(collect_sorted_rows(result)) == pytest.approx(
        np.array(list(brute_force_neighbours(vectors, range(200))))
    )
    assert not re.search("Cartesian|NestedLoop", get_final_plan(result))


def test_duplicate_vectors_break_ties_by_smallest_id_and_isolated_query_gets_neighbours(
    spark,
):
    vectors = np.vstack(
        [np.random.default_rng(5).normal(size=(100, 16)), np.ones((6000, 16))]
    )
    embeddings_df = make_embeddings_df(spark, vectors)
    query_ids = range(0, len(vectors), 100)
    with recorded_tasks(spark) as tasks:
        actual = collect_sorted_rows(
            nearest_neighbours(embeddings_df.filter("vec_id % 100 = 0"), embeddings_df)
        )
    assert np.array(actual) == pytest.approx(
        np.array(list(brute_force_neighbours(vectors, query_ids)))
    )
    assert sum(task["shuffles"] for task in tasks) < 3 * len(vectors)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [1, -inf], [1, 1, 1]]
    vectors = [
        [1, 0],
        [1e-300, 1e-300],
        [0, 1e300],
        [0, 1e300],
        [1, 0],
        *invalid_vectors,
    ]
    embeddings_df = make_embeddings_df(
        spark, vectors, [0, 1, 2, 2, None, *range(3, 10)]
    )
    actual = collect_sorted_rows(
        nearest_neighbours(embeddings_df, embeddings_df), "query_id", "rank", "vec_id"
    )
    assert actual == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_no_rows_without_candidates(spark, count):
    embeddings_df = make_embeddings_df(spark, [[1.0, 2.0]] * count)
    assert nearest_neighbours(embeddings_df, embeddings_df).collect() == []
