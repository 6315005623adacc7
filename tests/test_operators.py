"""Test the generic operators against brute-force results, with limits lowered to exercise the large-group code paths."""

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from fillgauge.operators.asof import asof_join
from fillgauge.operators.clipping import sigma_clip
from fillgauge.operators.correlation import find_correlated_pairs
from fillgauge.operators.graphs import connected_components, find_roots
from fillgauge.operators.percentiles import exact_percentiles
from fillgauge.operators.ranking import count_smaller
from fillgauge.operators.running import number_and_forward_fill, with_range_slice
from fillgauge.operators.smoothing import with_ewma
from fillgauge.operators.time_weighted import with_time_weighted_mean
from fillgauge.session import scoped_settings
from tests.support import make_timestamp, clipped, make_df, collect_sorted_rows


@pytest.mark.parametrize("accuracy", [20, 200, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(size=5000),
        "heavy tails": rng.standard_cauchy(3001),
        "ties": rng.integers(0, 4, 4000).astype(float),
        "narrow": 1000 + rng.random(2000) * 1e-9,
        "sorted": np.arange(61.0),
        "one": np.array([2.5]),
        None: rng.exponential(size=700),
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("ties", None),
        ("none", None),
    ]
    percentiles = {
        "least": 0.0,
        "p05": 0.05,
        "p49": 0.49,
        "p50": 0.5,
        "p99": 0.99,
        "most": 1.0,
    }
    df = make_df(spark, "key string, value double", rows).repartition(7)
    actual = {
        row[0]: row[1:]
        for row in exact_percentiles(
            df, ["key"], "value", percentiles, accuracy=accuracy
        ).collect()
    }
    assert actual.pop("none") == (None,) * len(percentiles)
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        np.testing.assert_allclose(
            actual[key],
            np.quantile(values, list(percentiles.values())),
            rtol=1e-15,
            atol=1e-15,
        )


def test_count_smaller_ranks_amounts_across_magnitudes(spark):
    rng = random.Random(2)
    amounts = [
        rng.choice(
            [rng.randint(1, 9), rng.randint(5000, 5100), 2**62 + rng.randint(0, 5)]
        )
        for _ in range(400)
    ]
    ranked = count_smaller(
        make_df(spark, "key string, amount bigint", [("k", a) for a in amounts]),
        ["key"],
        "amount",
    )
    assert collect_sorted_rows(ranked) == [
        ("k", a, sum(b < a for b in amounts), 400) for a in sorted(set(amounts))
    ]


@pytest.mark.parametrize(
    "max_age", [None, timedelta(seconds=45), timedelta(minutes=20)]
)
def test_asof_join_across_empty_slices(spark, max_age):
    rng = random.Random(5)

    def make_random_timestamp():
        return make_timestamp("09:00:00") + timedelta(
            seconds=15 * rng.choice([rng.randint(0, 60), rng.randint(0, 20_000)])
        )

    events = sorted({(rng.choice("ab"), make_random_timestamp()) for _ in range(120)})
    probes = [
        (probe_id, rng.choice(["a", "b", "c", None]), make_random_timestamp())
        for probe_id in range(300)
    ] + [(300, "a", None)]

    def get_latest_event_time(key, time):
        prior_times = [
            event_time
            for event_key, event_time in events
            if event_key == key and time and event_time <= time
        ]
        return (
            prior_times[-1]
            if prior_times and (max_age is None or time - prior_times[-1] <= max_age)
            else None
        )

    joined = asof_join(
        make_df(spark, "number bigint, key string, asked timestamp_ntz", probes),
        make_df(spark, "key string, seen timestamp_ntz", events),
        ["key"],
        at="asked",
        event_time="seen",
        max_age=max_age,
    )
    assert collect_sorted_rows(joined, "number", "seen") == [
        (probe_id, get_latest_event_time(key, time)) for probe_id, key, time in probes
    ]


def test_number_and_forward_fill_handles_key_spanning_slices(spark):
    rows = [
        ("hot", step, float(step) if step % 170 == 5 else None) for step in range(600)
    ] + [(None, 1, None)]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced = with_range_slice(
            make_df(spark, "key string, step bigint, value double", rows),
            ["key"],
            ["step"],
        )
    assert sliced.filter("key = 'hot'").select("_slice").distinct().count() > 4
    expected = [
        ("hot", step + 1, (step - 5) // 170 * 170 + 5 if step >= 5 else None)
        for step in range(600)
    ]
    filled = number_and_forward_fill(sliced, ["key"], ["step"], ["value"])
    assert collect_sorted_rows(filled, "key", "position", "value") == [
        (None, 1, None),
        *expected,
    ]


def test_time_weighted_mean_keeps_microsecond_precision_after_long_steps_and_extreme_values(
    spark,
):
    steps = [
        ("k", make_timestamp("09:00:00", "2020-01-01"), 1e200),
        ("k", make_timestamp("09:00:00"), 1234.567),
        ("k", make_timestamp("16:00:00"), 1234.568),
    ]
    intervals = [
        (1, "k", make_timestamp("15:00:00"), make_timestamp("15:00:00.000001")),
        (2, "k", make_timestamp("15:59:59.999999"), make_timestamp("16:00:00.000003")),
        (
            3,
            "k",
            make_timestamp("08:00:00", "2019-01-01"),
            make_timestamp("09:00:00", "2020-01-01"),
        ),
        (
            4,
            "k",
            make_timestamp("08:00:00", "2019-01-01"),
            make_timestamp("09:00:01", "2020-01-01"),
        ),
    ]
    means = with_time_weighted_mean(
        make_df(
            spark,
            "number bigint, key string, opened timestamp_ntz, closed timestamp_ntz",
            intervals,
        ),
        make_df(spark, "key string, time timestamp_ntz, value double", steps),
        ["key"],
        start="opened",
        end="closed",
        name="mean",
    )
    actual = dict(collect_sorted_rows(means, "number", "mean"))
    assert actual.pop(3) is None
    assert actual == pytest.approx({1: 1234.567, 2: 1234.56775, 4: 1e200}, rel=1e-14)


@pytest.mark.parametrize("decay", [0.01, 0.94])
def test_ewma_matches_recurrence_across_blocks(spark, decay):
    values = np.random.default_rng(8).exponential(size=16_000)
    expected = [values[0]]
    for value in values[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    df = make_df(
        spark,
        "key string, step bigint, value double",
        [("k", *pair) for pair in enumerate(values)],
    )
    smoothed = with_ewma(df, ["key"], order="step", value="value", decay=decay)
    np.testing.assert_allclose(
        [value for _, value in collect_sorted_rows(smoothed, "step", "smoothed")],
        expected,
        rtol=1e-11,
    )


def test_find_roots_handles_star_chain_and_cycles(spark):
    star = [(leaf, 0) for leaf in range(1, 200)] + [(0, 999)]
    chain = [(node, node + 1) for node in range(300, 333)] + [(333, None)]
    cycles = [(400, 400), (401, 402), (402, 401), (403, 402), (404, 403)]
    actual = collect_sorted_rows(
        find_roots(make_df(spark, "node bigint, parent bigint", star + chain + cycles))
    )
    assert actual[:200] == [(node, 0, min(node, 1)) for node in range(200)]
    assert actual[200:234] == [(node, 333, 333 - node) for node in range(300, 334)]
    assert actual[234:] == [(node, None, None) for node in range(400, 405)]


def test_connected_components_handles_random_path_clique_and_star(spark):
    path = random.Random(4).sample(range(-20, 40), 60)
    clique, leaves = range(100, 110), range(200, 260)
    redundant_edges = [(101, 100), (100, 100)]
    edges = [
        *zip(path, path[1:]),
        *combinations(clique, 2),
        *[(300, leaf) for leaf in leaves],
        *redundant_edges,
    ]
    expected = {
        **dict.fromkeys(path, -20),
        **dict.fromkeys(clique, 100),
        **dict.fromkeys([*leaves, 300], 200),
    }
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == sorted(expected.items())


@pytest.mark.parametrize("max_block_series", [2, 512])
def test_correlations_do_not_depend_on_block_size(spark, max_block_series):
    rng = np.random.default_rng(6)
    common_factor = rng.normal(size=30)
    series = {
        2**60 + n: 1e6 * (n % 2) + common_factor + rng.normal(size=30) * n / 10
        for n in range(14)
    }
    series |= {1: np.full(30, 0.1), 2: np.r_[np.full(12, 0.3), rng.normal(size=18)]}
    for values in series.values():
        values[rng.random(30) < 0.15] = np.nan
    series[3] = np.r_[common_factor[:12], np.full(18, np.nan)]

    expected = {}
    for a, b in combinations(sorted(series), 2):
        overlap_mask = ~np.isnan(series[a] + series[b])
        x = series[a][overlap_mask]
        y = series[b][overlap_mask]
        if (
            overlap_mask.sum() >= 8
            and np.ptp(x)
            and np.ptp(y)
            and np.corrcoef(x, y)[0, 1] >= -0.5
        ):
            expected[a, b, overlap_mask.sum()] = np.corrcoef(x, y)[0, 1]
    rows = [
        (key, time, value)
        for key, values in series.items()
        for time, value in enumerate(values)
        if value == value
    ]
    points = make_df(spark, "series bigint, time bigint, value double", rows)
    pairs = find_correlated_pairs(
        points, min_common=8, min_correlation=-0.5, max_block_series=max_block_series
    ).collect()
    assert len(pairs) == len(expected)
    assert {row[:3]: row[3] for row in pairs} == pytest.approx(expected, abs=1e-9)


def test_connecting_only_returns_sparse_edges_for_large_component(spark):
    rows = [
        (series, time, float(time**2 * series))
        for series in range(1, 201)
        for time in range(12)
    ]
    points = make_df(spark, "series bigint, time bigint, value double", rows)
    edges = find_correlated_pairs(
        points,
        min_common=10,
        min_correlation=0.8,
        connecting_only=True,
        max_block_series=120,
    )
    assert edges.count() < 2 * 200
    assert collect_sorted_rows(connected_components(edges)) == [
        (series, 1) for series in range(1, 201)
    ]


def test_sigma_clip_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    groups = {
        "large": np.r_[rng.normal(size=600), 1e12, -40, 9],
        "large and flat": np.full(300, 0.1),
        "small": np.r_[rng.normal(size=50), 30],
        "single": np.array([4.0]),
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    actual = sigma_clip(df, ["key"], "value", sigmas=3, slack=1e-6).collect()
    assert len(actual) == len(groups)
    for key, *stats in actual:
        inliers = clipped(groups[key])
        assert stats == pytest.approx(
            [len(groups[key]), len(inliers), inliers.mean(), inliers.std()], abs=1e-9
        )
