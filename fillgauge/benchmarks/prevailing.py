"""Benchmarks against prevailing quotes at exact timestamps, avoiding the look-ahead bias caused by rounding."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, signum, struct, when

from fillgauge.functions.times import MINUTE, SECOND
from fillgauge.functions.trading import change_bps, finite_slippage, mid_price
from fillgauge.operators.asof import asof_join, lookup_asof
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.surroundings import aggregate_nearby_events
from fillgauge.plans.quotes import (
    filter_by_market_state,
    build_quote_timeline,
    get_quoted_keys,
    filter_valid_quotes,
    get_venue_quotes,
)
from fillgauge.plans.scoring import ISIN_VENUE_KEY
from fillgauge.plans.trades import TRADE_IDENTITY, filter_by_phase, filter_priced_trades

# A quote is considered stale after this long without an update.
MAX_QUOTE_AGE = MINUTE

_TRADE_TIME_KEYS = ["tradetime", *ISIN_VENUE_KEY]


def compute_prevailing_slippage(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    max_age: timedelta = MAX_QUOTE_AGE,
) -> DataFrame:
    """Return one row per continuous trade with its slippage against the last valid quote at or before it."""
    trades = filter_by_phase(executions)
    timeline = build_quote_timeline(
        marketdata, refdata, trades, reach=(max_age, timedelta(0))
    )
    trades_with_quote = asof_join(
        trades,
        timeline,
        ISIN_VENUE_KEY,
        at="tradetime",
        event_time="quote_time",
        max_age=max_age,
    )
    return trades_with_quote.select(
        *TRADE_IDENTITY,
        "quote_time",
        "best_bid",
        "best_ask",
        finite_slippage().alias("slippage"),
    )


def compute_markouts(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    horizons: Sequence[int] = (1, 5, 60, 300),
) -> DataFrame:
    """Compute the move from each trade's price to the mid at each horizon (in seconds), in basis points.

    Positive values favour the trader. The markout is null if the quote was already stale at trade time.
    """
    trades = filter_priced_trades(executions)
    lookup_keys = (
        trades.select(*_TRADE_TIME_KEYS)
        .distinct()
        .withColumn("horizon", explode(lit(list(horizons))))
    )
    markout_time = col("tradetime") + col("horizon") * lit(SECOND)
    timeline = build_quote_timeline(
        marketdata, refdata, trades, reach=(MAX_QUOTE_AGE, max(horizons) * SECOND)
    )
    mids = (
        lookup_asof(
            lookup_keys,
            timeline,
            ISIN_VENUE_KEY,
            at=markout_time,
            event_time="quote_time",
        )
        .filter(col("quote_time") >= col("tradetime") - lit(MAX_QUOTE_AGE))
        .groupBy(*_TRADE_TIME_KEYS)
        .agg(
            *[
                F.max(when(col("horizon") == horizon, mid_price())).alias(
                    f"mid_{horizon}"
                )
                for horizon in horizons
            ]
        )
    )

    def build_markout_column(horizon: int) -> Column:
        return (signum("quantity") * change_bps(f"mid_{horizon}", "price")).alias(
            f"markout_{horizon}s"
        )

    return lookup_join(trades, mids, _TRADE_TIME_KEYS).select(
        *TRADE_IDENTITY, *map(build_markout_column, horizons)
    )


def compute_quote_ranges(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    radius: timedelta = 5 * SECOND,
) -> DataFrame:
    """Compute the count and price range of valid quotes within ``radius`` of each trade."""
    trades = filter_priced_trades(executions)
    quotes = get_venue_quotes(
        filter_valid_quotes(marketdata), refdata
    ).withColumnsRenamed({"best_bid": "low", "best_ask": "high"})
    quote_stats = aggregate_nearby_events(
        trades,
        quotes,
        ISIN_VENUE_KEY,
        at="tradetime",
        event_time="event_timestamp",
        radius=radius,
    )
    return lookup_join(trades, quote_stats, _TRADE_TIME_KEYS).select(
        *TRADE_IDENTITY,
        col("num_before").alias("quotes_before"),
        col("num_after").alias("quotes_after"),
        col("lowest").alias("lowest_bid"),
        col("highest").alias("highest_ask"),
        (~col("price").between(col("lowest"), col("highest"))).alias("outside_range"),
    )


def trade_throughs(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    max_age: timedelta = SECOND,
) -> DataFrame:
    """Find trades executed while another venue quoted a better price for the instrument, with the missed amount."""
    trades = filter_priced_trades(executions)
    quoting_venues = get_quoted_keys(
        filter_by_market_state(marketdata), refdata, ISIN_VENUE_KEY
    ).withColumnRenamed("venue", "rival")
    lookup_keys = lookup_join(
        trades.select(*_TRADE_TIME_KEYS).distinct(), quoting_venues, ["isin"], "inner"
    )
    timeline = build_quote_timeline(
        marketdata, refdata, trades, reach=(max_age, timedelta(0)), on=["isin"]
    )
    other_venue_quotes = lookup_asof(
        lookup_keys.filter(col("rival") != col("venue")),
        timeline.withColumnRenamed("venue", "rival"),
        ["isin", "rival"],
        at="tradetime",
        event_time="quote_time",
        max_age=max_age,
    )
    # Cost is the amount the trader would pay per share, so it is negative for sells.
    best_quotes = (
        filter_not_null(other_venue_quotes, "quote_time")
        .groupBy(*_TRADE_TIME_KEYS)
        .agg(
            F.min(struct(col("best_ask").alias("cost"), "rival")).alias("for_buyer"),
            F.min(struct((-col("best_bid")).alias("cost"), "rival")).alias(
                "for_seller"
            ),
        )
    )
    side_quote = when(col("quantity") > 0, col("for_buyer")).otherwise(
        col("for_seller")
    )
    better_price = F.abs(side_quote["cost"])
    return (
        lookup_join(trades, best_quotes, _TRADE_TIME_KEYS, "inner")
        .filter(signum("quantity") * col("price") > side_quote["cost"])
        .select(
            *TRADE_IDENTITY,
            "price",
            side_quote["rival"].alias("better_venue"),
            better_price.alias("better_price"),
            (col("quantity") * (col("price") - better_price)).alias("missed_amount"),
        )
    )
