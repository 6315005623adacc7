"""Test estimates and sketches against exact results computed by brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from fillgauge import Tables
from fillgauge.estimates import queries
from fillgauge.estimates.sampling import stratified_sample
from fillgauge.market.queries import approx_busiest_listings, approx_spread_quantiles
from fillgauge.market.spreads import find_busiest_listings
from fillgauge.sources.schemas import MARKETDATA
from tests.support import (
    assert_same_rows,
    make_timestamp,
    clipped,
    run_sql,
    run_sql_to_pandas,
    make_input_df,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_clipped_slippage_norms_match_reference(spark, data_dir):
    groups = run_sql_to_pandas(
        "-- uses: scored_trades\nFROM scored_trades", data_dir
    ).groupby(["isin", "venue"])["slippage"]
    actual = queries.clipped_slippage_norms(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for isin, venue, *metrics in actual:
        scores = groups.get_group((isin, venue)).to_numpy()
        inliers = clipped(scores)
        assert metrics == pytest.approx(
            [len(scores), len(inliers), inliers.mean(), inliers.std()], abs=1e-9
        )


def test_venue_effects_match_closed_form_ridge_regression(spark, data_dir):
    sql = "-- uses: any_venue_scores\nFROM any_venue_scores WHERE best_ask > best_bid"
    trades = run_sql_to_pandas(sql, data_dir).dropna(subset=["venue", "slippage"])
    scores = trades["slippage"].clip(-1, 2)
    centred_scores = scores - scores.mean()
    design = pd.get_dummies(trades[["venue", "isin"]], dtype=float)
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centred_scores
    )
    effects = dict(zip(design.columns, coefficients))

    actual = queries.adjusted_venue_effects(spark, data_dir).collect()
    assert len(actual) == trades["venue"].nunique()
    for venue, *metrics in actual:
        venue_scores = centred_scores[trades["venue"] == venue]
        assert metrics == pytest.approx(
            [len(venue_scores), venue_scores.mean(), effects[f"venue_{venue}"]],
            abs=1e-6,
        )


def test_confidence_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir
):
    trades = run_sql_to_pandas(
        "-- uses: scored_trades\nFROM scored_trades WHERE best_ask > best_bid", data_dir
    )
    scores_by_venue = {
        venue: scores.clip(-1, 2)
        for venue, scores in trades.groupby("venue")["slippage"]
        if len(scores) >= 30
    }
    actual = queries.venue_slippage_intervals(spark, data_dir).toArrow()
    assert sorted(actual["venue"].to_pylist()) == sorted(scores_by_venue)
    for row in actual.to_pylist():
        scores = scores_by_venue[row["venue"]]
        mean = scores.mean()
        std_error = scores.std(ddof=0) / math.sqrt(len(scores))
        assert (row["num_scored"], row["mean_slippage"]) == pytest.approx(
            (len(scores), mean), abs=1e-12
        )
        assert row["ci_low"] == pytest.approx(
            mean - 1.96 * std_error, abs=std_error / 2
        )
        assert row["ci_high"] == pytest.approx(
            mean + 1.96 * std_error, abs=std_error / 2
        )
    assert_same_rows(queries.venue_slippage_intervals(spark, data_dir), actual)


def test_sample_has_exact_size_per_stratum_and_is_subset_of_input(spark, data_dir):
    sql = "-- uses: continuous_trades\nSELECT DISTINCT trade_id, isin, venue, tradetime, date FROM continuous_trades"
    candidates = run_sql_to_pandas(sql, data_dir).dropna()
    stratum_sizes = candidates.groupby(["venue", "date"]).size()
    sample = queries.trade_review_sample(spark, data_dir).toArrow().to_pandas()
    strata = sample.groupby(["venue", "date"])
    assert len(sample.drop_duplicates().merge(candidates)) == len(sample)
    assert strata.size().to_dict() == stratum_sizes.clip(upper=20).to_dict()
    assert strata["stratum_size"].max().to_dict() == stratum_sizes.to_dict()
    assert strata["weight"].sum().to_dict() == pytest.approx(stratum_sizes.to_dict())


def test_sample_depends_only_on_seed_and_is_uniform_over_trade_ids(spark, sample_dir):
    executions = Tables(spark, sample_dir).executions
    sample = stratified_sample(executions, seed=1).toArrow()
    assert_same_rows(stratified_sample(executions.repartition(7), seed=1), sample)
    sampled_ids = set(sample["trade_id"].to_pylist())
    assert sampled_ids != {
        row.trade_id for row in stratified_sample(executions, seed=2).collect()
    }

    sql = "-- uses: continuous_trades\nFROM continuous_trades"
    trades = run_sql_to_pandas(sql, sample_dir).dropna(subset=["venue", "date"])
    strata = trades.groupby(["venue", "date"])["trade_id"]
    percentile_ranks = ((strata.rank() - 0.5) / strata.transform("size"))[
        trades["trade_id"].isin(sampled_ids)
    ]
    assert np.histogram(percentile_ranks, bins=4, range=(0, 1))[0] / len(
        percentile_ranks
    ) == pytest.approx([0.25] * 4, abs=0.04)


def test_approx_execution_profile_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT venue, tradetime::DATE AS date, count(*), count(DISTINCT trade_id), count(DISTINCT order_id),
               count(DISTINCT isin)
        FROM executions WHERE venue IS NOT NULL AND tradetime IS NOT NULL GROUP BY ROLLUP (venue, date)
    """
    exact = {
        row[:2]: row[2:] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }
    actual = queries.approx_execution_profile(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for venue, day, num_rows, *estimates in actual:
        assert num_rows == exact[venue, day][0]
        assert estimates == pytest.approx(exact[venue, day][1:], rel=0.05, abs=2)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_spread_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """-- uses: sound_quotes
        SELECT primary_mic, date, list(spread_bps ORDER BY spread_bps) FROM sound_quotes GROUP BY ALL
    """
    exact = {
        (venue, day): spreads
        for venue, day, spreads in run_sql_to_pandas(sql, data_dir).itertuples(
            index=False
        )
    }
    actual = approx_spread_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for venue, day, num_quotes, *estimates in actual:
        spreads = exact[venue, day]
        assert num_quotes == len(spreads) and estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((p - 0.005) * num_quotes), 1)
            max_rank = min(math.ceil((p + 0.005) * num_quotes) + 1, num_quotes)
            assert spreads[min_rank - 1] <= estimate <= spreads[max_rank - 1]


def assert_heavy_hitters(actual, exact_counts):
    daily_totals = exact_counts.groupby("date")["quotes"].transform("sum")
    estimates = {(row.date, row.listing_id): row for row in actual}
    assert len(estimates) == len(actual)
    for (day, listing, num_quotes), daily_total in zip(
        exact_counts.itertuples(index=False), daily_totals
    ):
        row = estimates.pop((day, listing), None)
        if row is None:
            assert num_quotes < 0.01 * daily_total
        else:
            assert num_quotes >= 0.005 * daily_total and row.day_quotes == daily_total
            assert abs(row.approx_quotes - num_quotes) <= math.ceil(0.002 * daily_total)
    assert not estimates


def test_busiest_listings(spark, data_dir):
    sql = """
        SELECT event_timestamp::DATE AS date, listing_id, count(*) AS quotes
        FROM marketdata WHERE listing_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
    """
    assert_heavy_hitters(
        approx_busiest_listings(spark, data_dir).collect(),
        run_sql_to_pandas(sql, data_dir),
    )


def test_busiest_listings_when_cardinality_exceeds_sketch_capacity(spark):
    listings = np.random.default_rng(1).permutation(
        np.r_[np.arange(10, 38_010), [1] * 21_100, [2] * 600, [3] * 299]
    )
    marketdata = make_input_df(
        spark,
        MARKETDATA,
        [(listing, "XA", make_timestamp("09:00:00")) for listing in listings.tolist()],
    )
    exact_counts = pd.DataFrame(
        {"date": make_timestamp("09:00:00").date(), "listing_id": listings}
    ).value_counts()
    assert_heavy_hitters(
        find_busiest_listings(marketdata).collect(),
        exact_counts.reset_index(name="quotes"),
    )
