"""Test the models on held-out days and validate their rows and labels against reference SQL."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from fillgauge import Tables
from fillgauge.catalog import get_all_queries
from fillgauge.models import (
    expected_slippage,
    liquidity,
    mid_moves,
    queries,
    regimes,
    spread_forecast,
)
from fillgauge.models.queries import HELD_OUT_FROM
from fillgauge.models.unusual_fills import rank_unusual_fills
from fillgauge.plans.scoring import clip_scores, score_trades
from fillgauge.sources import schemas
from fillgauge.sources.figures import read_metrics
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_timestamp,
    run_sql,
    make_input_df,
    collect_sorted_rows,
)
from tests.worked_example import OPEN, REFDATA

MODELS = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ == queries.__name__
]


def test_expected_slippage_covers_every_held_out_trade(spark, awkward_dir):
    predictions = queries.expected_slippage_model(spark, awkward_dir)
    assert_matches_definition(
        predictions.drop("predicted"), "held_out_trades", awkward_dir
    )
    assert all(-1 <= row.predicted <= 2 for row in predictions.collect())


def test_expected_slippage_outperforms_mean_baseline(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    trades = score_trades(*tables.report_inputs)
    result = expected_slippage.backtest(
        trades, tables.parent_orders, HELD_OUT_FROM, str(tmp_path)
    )
    predictions = result.predictions.toPandas()
    assert result.quality["mean_squared_error"] == pytest.approx(
        ((predictions["actual"] - predictions["predicted"]) ** 2).mean()
    )
    assert (
        result.quality["mean_squared_error"]
        <= 0.9 * result.quality["baseline_mean_squared_error"]
    )
    assert read_metrics(spark, str(tmp_path / "quality")) == result.quality


def test_expected_slippage_does_not_leak_held_out_prices(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    is_held_out = to_date("tradetime") >= HELD_OUT_FROM
    repriced_executions = tables.executions.withColumn(
        "price", col("price") * when(is_held_out, 1.001).otherwise(1)
    )

    def run_backtest(executions):
        trades = score_trades(executions, tables.marketdata, tables.refdata)
        return expected_slippage.backtest(
            trades, tables.parent_orders, HELD_OUT_FROM, str(tmp_path)
        )

    original_result = run_backtest(tables.executions)
    repriced_result = run_backtest(repriced_executions)
    assert original_result.quality != repriced_result.quality
    assert_same_rows(
        original_result.predictions.drop("actual"),
        repriced_result.predictions.drop("actual"),
    )


def test_mid_move_prediction_has_no_lookahead(spark, sample_dir, tmp_path):
    def predict(marketdata):
        return mid_moves.backtest(
            marketdata, HELD_OUT_FROM, str(tmp_path)
        ).predictions.filter("listing_id < 0")

    history = Tables(spark, sample_dir).marketdata
    day = HELD_OUT_FROM.isoformat()
    initial_quotes = [
        (make_timestamp("09:00:00.1", day), OPEN, 10.0, 11.0, 300, 100),
        (make_timestamp("09:00:00.2", day), OPEN, 10.5, 11.5, 100, 200),
    ]
    final_quotes = {
        -1: (make_timestamp("09:00:00.3", day), OPEN, 12.0, 13.0, 90, 1),
        -2: (make_timestamp("09:00:00.9", day), OPEN, 8.0, 9.0, 1, 90),
    }
    quotes = [
        (listing, "XA", *quote)
        for listing, final_quote in final_quotes.items()
        for quote in (*initial_quotes, final_quote)
    ]
    predictions = predict(
        history.union(make_input_df(spark, schemas.MARKETDATA, quotes))
    )
    down_move, up_move = collect_sorted_rows(
        predictions, "event_timestamp", "went_up", "up_probability"
    )[2:]
    assert (down_move[1], up_move[1]) == (False, True) and down_move[2] == up_move[2]


def test_mid_move_examples_and_labels(spark, awkward_dir):
    predictions = queries.next_mid_move_model(spark, awkward_dir)
    assert_matches_definition(
        predictions.drop("up_probability"), "held_out_moves", awkward_dir
    )
    assert all(0 <= row.up_probability <= 1 for row in predictions.collect())


def test_mid_move_model_outperforms_random_baseline(spark, sample_dir, tmp_path):
    result = mid_moves.backtest(
        Tables(spark, sample_dir).marketdata, HELD_OUT_FROM, str(tmp_path)
    )
    predictions = result.predictions.toPandas()
    num_up = predictions["went_up"].sum()
    num_down = (~predictions["went_up"]).sum()
    auc = (
        predictions["up_probability"].rank()[predictions["went_up"]].sum()
        - num_up * (num_up + 1) / 2
    ) / (num_up * num_down)
    assert auc >= 0.62
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_spread_forecast_covers_every_held_out_bar(spark, awkward_dir):
    predictions = queries.intraday_spread_forecast(spark, awkward_dir)
    assert_matches_definition(
        predictions.drop("predicted_bps"), "held_out_spreads", awkward_dir
    )
    assert all(0 <= row.predicted_bps < np.inf for row in predictions.collect())


def test_spread_forecast_outperforms_median_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    marketdata = Tables(spark, sample_dir).marketdata
    result = spread_forecast.backtest(marketdata, HELD_OUT_FROM, str(tmp_path))
    assert (
        result.quality["mean_absolute_error"]
        <= 0.6 * result.quality["baseline_mean_absolute_error"]
    )

    held_out_quotes = marketdata.filter(to_date("event_timestamp") >= HELD_OUT_FROM)
    uncrossed_quotes = held_out_quotes.filter("best_bid_price <= best_ask_price")
    perturbed_quotes = marketdata.union(
        uncrossed_quotes.withColumn("best_ask_price", col("best_ask_price") * 2)
    )
    perturbed_result = spread_forecast.backtest(
        perturbed_quotes, HELD_OUT_FROM, str(tmp_path)
    )
    assert_same_rows(
        perturbed_result.predictions.drop("actual_bps"),
        result.predictions.drop("actual_bps"),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_tiers_are_compact_clusters_ordered_by_spread(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.liquidity_tiers(spark, data_dir)
    assert_matches_definition(result.drop("tier"), "listing_liquidity", data_dir)

    listings = result.toPandas()
    features = np.c_[
        np.log(listings["num_quotes"]), np.log1p(listings["median_spread_bps"])
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = listings["tier"].to_numpy() - 1
    centroids = np.array([features[labels == tier].mean(axis=0) for tier in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert listings.groupby("tier")["median_spread_bps"].mean().is_monotonic_increasing


def test_tiers_do_not_depend_on_row_order(spark, sample_dir):
    marketdata = Tables(spark, sample_dir).marketdata
    assert_same_rows(
        liquidity.assign_liquidity_tiers(marketdata.repartition(5)),
        liquidity.assign_liquidity_tiers(marketdata),
    )


def test_fewer_distinct_listings_give_fewer_tiers(spark):
    quotes = [
        (listing, "XA", make_timestamp("09:00:00"), OPEN, 10.0, ask)
        for listing, ask in enumerate([10.5, 10.1, 10.5])
    ] * 10
    tiers = liquidity.assign_liquidity_tiers(
        make_input_df(spark, schemas.MARKETDATA, quotes)
    )
    assert collect_sorted_rows(tiers, "listing_id", "tier") == [(0, 2), (1, 1), (2, 2)]


def test_regimes_detect_injected_stress(spark):
    rng, quotes, trades, stressed_starts = np.random.default_rng(2), [], [], set()
    for bar in range(60):
        start = make_timestamp("00:00:00") + timedelta(minutes=30 * bar)
        is_stressed = bar % 5 == 0
        stressed_starts |= {start} if is_stressed else set()
        for (listing, isin, _, _, venue), base_half_spread in zip(
            REFDATA, (0.01, 0.1, 1.0)
        ):
            for minute in range(10):
                time = start + timedelta(minutes=minute)
                mid = 100 + rng.normal() * (0.5 if is_stressed else 0.05)
                half_spread = (
                    base_half_spread * rng.uniform(0.8, 1.2) * (3 if is_stressed else 1)
                )
                size = int(rng.uniform(0.8, 1.2) * (100 if is_stressed else 500))
                quotes.append(
                    (
                        listing,
                        venue,
                        time,
                        OPEN,
                        mid - half_spread,
                        mid + half_spread,
                        size,
                        size,
                    )
                )
                trades.append(
                    (
                        len(trades),
                        isin,
                        venue,
                        time,
                        OPEN,
                        1,
                        mid + half_spread if is_stressed else mid,
                    )
                )
    marketdata = make_input_df(spark, schemas.MARKETDATA, quotes)
    refdata = make_input_df(spark, schemas.REFDATA, REFDATA)

    bars = regimes.build_regime_bars(marketdata, refdata)
    assert all(
        (row.regime == "stressed") == (row.bar_start in stressed_starts)
        for row in bars.collect()
    )
    scored_trades = score_trades(
        make_input_df(spark, schemas.EXECUTIONS, trades), marketdata, refdata
    )
    summary = regimes.slippage_by_regime(scored_trades, bars).collect()
    assert len(summary) == 6
    for row in summary:
        expected = (12, 120, 0.0) if row.regime == "stressed" else (48, 480, 0.5)
        assert (row.num_bars, row.num_scored, row.mean_slippage) == pytest.approx(
            expected
        )


def test_intraday_seasonality_is_not_classified_as_stress(spark):
    rng, quotes = np.random.default_rng(4), []
    for minute in range(0, 5 * 24 * 60, 6):
        time, mid = (
            make_timestamp("00:00:00") + timedelta(minutes=minute),
            100 + rng.normal() * 0.05,
        )
        half_spread, size = (0.3, 100) if time.hour in (9, 21, 22) else (0.1, 500)
        half_spread *= rng.uniform(0.8, 1.2)
        quotes += [
            (
                listing,
                venue,
                time,
                OPEN,
                mid - half_spread,
                mid + half_spread,
                size,
                size,
            )
            for listing, *_, venue in REFDATA
        ]
    bars = regimes.build_regime_bars(
        make_input_df(spark, schemas.MARKETDATA, quotes),
        make_input_df(spark, schemas.REFDATA, REFDATA),
    )
    assert set(collect_sorted_rows(bars, "regime")) == {("calm",)}


def test_stressed_bars_are_concentrated_in_week_with_stress_periods(
    spark, large_sample_dir
):
    tables = Tables(spark, large_sample_dir)
    three_week_quotes = tables.marketdata.union(
        spark.read.parquet(f"{large_sample_dir}/marketdata_week3.parquet")
    )
    calm_bars, mixed_bars = (
        regimes.build_regime_bars(quotes, tables.refdata).toPandas()
        for quotes in (tables.marketdata, three_week_quotes)
    )
    stress_rates = (
        (mixed_bars["regime"] == "stressed")
        .groupby(mixed_bars["bar_start"] >= "2024-03-11")
        .mean()
    )
    assert (
        (calm_bars["regime"] == "stressed").mean() < 0.002
        and stress_rates[False] < 0.002
        and 0.05 < stress_rates[True] < 0.25
    )


def test_premium_is_returned_uncapped(spark):
    trades = [
        (1, "AAA", "XA", make_timestamp("09:00:00"), "OFF_BOOK", 1, 1e9),
        (2, "AAA", "XA", make_timestamp("09:00:00"), OPEN, 1, np.inf),
    ]
    quotes = [(1, "XA", make_timestamp("09:00:00"), OPEN, 0.5, 1.5)]
    tables = (
        (schemas.EXECUTIONS, trades),
        (schemas.MARKETDATA, quotes),
        (schemas.REFDATA, REFDATA),
    )
    ranked = rank_unusual_fills(
        *[make_input_df(spark, schema, rows) for schema, rows in tables]
    )
    assert collect_sorted_rows(ranked, "premium_bps") == [(1e13 - 1e4,), (np.inf,)]


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = np.random.default_rng(3)
    times = [make_timestamp("09:00:00") + timedelta(seconds=7 * i) for i in range(2000)]
    quotes = [(1, "XA", time, OPEN, 99.95, 100.05) for time in times]
    trades = [
        (
            trade_id,
            "AAA",
            "XA",
            time,
            OPEN,
            int(rng.integers(80, 120)),
            rng.uniform(99.95, 100.05),
        )
        for trade_id, time in enumerate(times)
    ]
    anomalies = {
        "price": ("XA", times[5], OPEN, 100, 1000.0),
        "size": ("XA", times[6], OPEN, 1_000_000, 100.0),
        "timing": ("XA", make_timestamp("03:00:00"), OPEN, 100, 100.0),
        "venue": ("XOFF", times[7], OPEN, 100, 100.0),
        "missing_value": ("XA", times[8], OPEN, 100, None),
    }
    auction_trades = [
        (
            2000 + i,
            "AAA",
            "XA",
            make_timestamp("17:35:00"),
            "CLOSING_AUCTION",
            50_000,
            100.0,
        )
        for i in range(200)
    ]
    trades += auction_trades + [(-1, "AAA", *anomaly) for anomaly in anomalies.values()]
    tables = (
        (schemas.EXECUTIONS, trades),
        (schemas.MARKETDATA, quotes),
        (schemas.REFDATA, REFDATA),
    )
    ranked = rank_unusual_fills(
        *[make_input_df(spark, schema, rows) for schema, rows in tables]
    )
    top_rows = collect_sorted_rows(
        ranked.filter("rank_in_day <= 5"), "main_reason", "tradetime", "trade_id"
    )
    assert top_rows == sorted(
        (reason, anomaly[1], -1) for reason, anomaly in anomalies.items()
    )


def test_price_outliers_rank_near_the_top_of_their_day(spark, large_sample_dir):
    ranked = (
        queries.unusual_execution_scores(spark, large_sample_dir)
        .toPandas()
        .dropna(subset="date")
    )
    relative_rank = ranked["rank_in_day"] / ranked.groupby("date")["score"].transform(
        "size"
    )
    is_outlier = (
        np.abs(
            np.log10(
                ranked["price"] / ranked.groupby("isin")["price"].transform("median")
                + 1e-9
            )
        )
        > 0.7
    )
    assert is_outlier.sum() >= 20 and (relative_rank[is_outlier] <= 0.03).mean() >= 0.9


def test_every_execution_is_ranked_within_its_day(spark, awkward_dir):
    ranked = queries.unusual_execution_scores(spark, awkward_dir)
    sql = "SELECT trade_id, tradetime FROM executions"
    assert_same_rows(ranked.select("trade_id", "tradetime"), run_sql(sql, awkward_dir))
    for _, daily_rows in (
        ranked.toPandas().sort_values("rank_in_day").groupby("date", dropna=False)
    ):
        assert list(daily_rows["rank_in_day"]) == list(range(1, len(daily_rows) + 1))
        assert (
            daily_rows["score"].is_monotonic_decreasing
            and np.isfinite(daily_rows["score"]).all()
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_regimes_account_for_every_scored_trade(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    summary = queries.liquidity_regimes(spark, data_dir).toPandas()
    assert (
        summary["num_scored"].sum()
        == clip_scores(score_trades(*Tables(spark, data_dir).report_inputs)).count()
    )
    assert {"calm"} <= set(summary["regime"]) <= {"calm", "stressed", "unquoted"}
    assert summary["mean_slippage"].dropna().between(-1, 2).all()


def test_third_week_adds_trades_and_stressed_regime_with_wider_spreads(
    spark, large_sample_dir
):
    tables = Tables(spark, large_sample_dir)
    summary = queries.three_week_liquidity_regimes(spark, large_sample_dir).toPandas()
    periods = (tables.executions, tables.marketdata), (
        tables.executions_week3,
        tables.marketdata_week3,
    )
    scored_counts = [
        clip_scores(score_trades(*period, tables.refdata)).count() for period in periods
    ]
    assert min(scored_counts) > 0 and summary["num_scored"].sum() == sum(scored_counts)
    spreads = summary.pivot(
        index="venue", columns="regime", values="typical_spread_bps"
    ).dropna(subset="stressed")
    assert len(spreads) >= 4 and (spreads["stressed"] > spreads["calm"]).all()


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert get_all_queries()[name](spark, empty_dir).count() == 0
