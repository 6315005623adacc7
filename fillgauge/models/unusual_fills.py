"""Anomaly scores for fills, based on a fitted model of normal fills.

The model is a small Bayesian network. A fill's venue depends on its instrument, and its phase on the venue.
Its half-hour slot, relative size and completeness (a usable price and size) depend on venue and phase, and
its price on venue, phase and size. Each component is fitted with an aggregation. A fill's score is the sum
of the components' surprisals in nats, and the largest is reported as the main reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    median,
    struct,
    var_pop,
    when,
)

from fillgauge.functions.numbers import clip, is_finite_positive, nan_to_null
from fillgauge.functions.times import MINUTE, calendar_date, intraday_bucket_index
from fillgauge.functions.trading import SELL, change_bps, mid_price
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.operators.running import number_and_forward_fill, with_range_slice
from fillgauge.plans.scoring import ISIN_KEY, build_per_second_book, with_book
from fillgauge.plans.trades import TRADE_IDENTITY, with_date_and_side
from fillgauge.scratch import materialize

# Categorical components fitted from frequency counts: reason -> (conditioning columns, outcome column).
_CONDITIONAL_FEATURES = {
    "venue": (["isin"], "venue"),
    "phase": (["venue"], "phase"),
    "timing": (["venue", "phase"], "slot"),
    "missing_value": (["venue", "phase"], "is_complete"),
}
# Degrees of freedom of the Student's t distributions for size and price; prices have heavier tails.
_SIZE_TAILS, _PRICE_TAILS = 20, 4
# Cap on the premium when scoring, so that an infinite price still gets a finite score.
_MAX_PREMIUM_BPS = 1e7
# Premiums are clipped to this limit when fitting, so that a few mistyped prices do not dominate the scale.
_FITTED_PREMIUM_BPS = 100.0
# Added to the fitted variances, so that tiny deviations are not flagged on venues with near-identical fills.
_BASE_SIZE_VARIANCE = 0.25**2
_BASE_COST_VARIANCE = 5.0**2
# Further decimal places depend on summation order and must not affect the ranking.
_SCORE_DECIMALS = 6


def _build_fill_features(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Build features per execution, including its premium over that second's mid, falling back to the daily median mid."""
    has_valid_prices = is_finite_positive("best_bid") & is_finite_positive("best_ask")
    book = build_per_second_book(marketdata, refdata, ISIN_KEY).filter(has_valid_prices)
    mids = book.select("isin", "time", mid_price().alias("mid"))
    daily_mids = mids.groupBy("isin", calendar_date("time").alias("date")).agg(
        median("mid").alias("day_mid")
    )
    trades = lookup_join(
        with_book(with_date_and_side(executions), mids, ISIN_KEY),
        daily_mids,
        ["isin", "date"],
    )
    above_mid_bps = nan_to_null(change_bps("price", coalesce("mid", "day_mid")))
    premium = when(col("side") == SELL, -above_mid_bps).otherwise(above_mid_bps)
    return trades.select(
        *TRADE_IDENTITY,
        "date",
        "phase",
        "quantity",
        "price",
        premium.alias("premium_bps"),
        col("mid").isNotNull().alias("is_quoted"),
        log(F.abs("quantity")).alias("log_size"),
        intraday_bucket_index("tradetime", 30 * MINUTE).alias("slot"),
        coalesce(
            is_finite_positive("price") & (col("quantity") != 0), lit(False)
        ).alias("is_complete"),
    )


def _join_fitted_stats(
    fills: DataFrame, stats: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join fitted statistics to the fills.

    ``stats`` is materialized first so that its size is known and it can be broadcast if small,
    which avoids shuffling the fills on low-cardinality keys.
    """
    return lookup_join(
        fills, broadcast_if_small(materialize(stats, "fitted")), join_keys
    )


def _with_rarity(
    fills: DataFrame, group_cols: list[str], outcome: str, output_col: str
) -> DataFrame:
    """Compute the surprisal of each ``outcome`` value relative to the most frequent one in its group, in nats."""
    counts = fills.groupBy(*group_cols, outcome).agg(count("*").alias("fills"))
    surprisal = log(F.max("fills").over(Window.partitionBy(*group_cols)) / col("fills"))
    return counts.select(*group_cols, outcome, surprisal.alias(output_col))


def _with_price_and_size_surprisal(fills: DataFrame) -> DataFrame:
    """Add the surprisal of the size relative to the instrument's mean, and of the price conditional on that size."""
    mean_log_sizes = fills.groupBy("isin").agg(avg("log_size").alias("usual_size"))
    cost = clip("premium_bps", -_FITTED_PREMIUM_BPS, _FITTED_PREMIUM_BPS)
    relative_size = col("log_size") - col("usual_size")
    features = _join_fitted_stats(fills, mean_log_sizes, ["isin"]).withColumns(
        {"size": relative_size, "cost": cost}
    )

    size_variance = var_pop("size") + _BASE_SIZE_VARIANCE
    market_keys = ["venue", "phase", "is_quoted"]
    market_stats = features.groupBy(*market_keys).agg(
        avg("size").alias("mean_size"),
        avg("cost").alias("mean_cost"),
        size_variance.alias("size_variance"),
        (var_pop("cost") + _BASE_COST_VARIANCE).alias("cost_variance"),
        (covar_pop("size", "cost") / size_variance).alias("cost_per_size"),
    )
    size_residual = col("size") - col("mean_size")
    expected_cost = col("mean_cost") + coalesce(
        col("cost_per_size") * size_residual, lit(0.0)
    )
    premium = clip("premium_bps", -_MAX_PREMIUM_BPS, _MAX_PREMIUM_BPS)
    return _join_fitted_stats(features, market_stats, market_keys).withColumns(
        {
            "size_surprise": _student_t_surprisal(
                size_residual, col("size_variance"), _SIZE_TAILS
            ),
            "price_surprise": _student_t_surprisal(
                premium - expected_cost, col("cost_variance"), _PRICE_TAILS
            ),
        }
    )


def _student_t_surprisal(
    residual: Column, variance: Column, degrees_of_freedom: int
) -> Column:
    """Return the Student's t surprisal of ``residual`` relative to a zero residual, in nats, or 0 for null inputs."""
    return coalesce(
        (degrees_of_freedom + 1)
        / 2
        * log1p(residual**2 / variance / degrees_of_freedom),
        lit(0.0),
    )


def rank_unusual_fills(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Return every execution with its ``score``, ``main_reason`` and ``rank_in_day``, ranking the most anomalous first."""
    fills = materialize(_build_fill_features(executions, marketdata, refdata), "fills")
    enriched = _with_price_and_size_surprisal(fills)
    for reason, (keys, outcome) in _CONDITIONAL_FEATURES.items():
        enriched = _join_fitted_stats(
            enriched,
            _with_rarity(fills, keys, outcome, f"{reason}_surprise"),
            [*keys, outcome],
        )

    surprisals = {
        reason: col(f"{reason}_surprise")
        for reason in ("price", "size", *_CONDITIONAL_FEATURES)
    }
    reason_structs = [
        struct(nats.alias("nats"), lit(reason).alias("reason"))
        for reason, nats in surprisals.items()
    ]
    scored = enriched.select(
        *TRADE_IDENTITY,
        "date",
        "phase",
        "quantity",
        "price",
        "premium_bps",
        F.round(sum(surprisals.values()), _SCORE_DECIMALS).alias("score"),
        greatest(*reason_structs)["reason"].alias("main_reason"),
    )
    order_by = ["ordinariness", *TRADE_IDENTITY, "phase", "quantity", "price"]
    sliced = with_range_slice(
        scored.withColumn("ordinariness", -col("score")), ["date"], order_by
    )
    return number_and_forward_fill(sliced, ["date"], order_by).select(
        *scored.columns, col("position").alias("rank_in_day")
    )
