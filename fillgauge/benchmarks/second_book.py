"""Additional metrics from the per-second book: off-primary slippage, price impact and liquidity classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, signum, when

from fillgauge.functions.numbers import is_finite, is_finite_positive, weighted_mean
from fillgauge.functions.times import MICROSECOND
from fillgauge.functions.trading import change_bps, mid_price
from fillgauge.operators.asof import asof_join
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.nearby import apply_sliced_window, with_time_slice
from fillgauge.plans.quotes import filter_by_market_state, get_quoted_keys
from fillgauge.plans.scoring import (
    ISIN_KEY,
    ISIN_VENUE_KEY,
    score_trades,
    shifted_mids,
    build_traded_book,
    with_book,
)
from fillgauge.plans.trades import (
    TRADE_IDENTITY,
    filter_by_phase,
    filter_priced_trades,
    with_date_and_side,
)

# Prices within this tolerance count as at the mid, where the quote rule cannot identify the aggressor.
AT_MID_TOLERANCE = 1e-9

_SESSION_KEYS = [*ISIN_VENUE_KEY, "date"]


def compute_off_primary_slippage(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Score trades against quotes from all other venues when their own venue never quotes the instrument."""
    quoted_keys = get_quoted_keys(
        filter_by_market_state(marketdata), refdata, ISIN_VENUE_KEY
    )
    unquoted_trades = lookup_join(
        filter_not_null(executions, *ISIN_VENUE_KEY),
        quoted_keys,
        ISIN_VENUE_KEY,
        "left_anti",
    )
    scored_trades = score_trades(unquoted_trades, marketdata, refdata, ISIN_KEY)
    return scored_trades.select(*TRADE_IDENTITY, "best_bid", "best_ask", "slippage")


def spread_decomposition(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Decompose the effective spread into one-second price impact and realised spread."""
    trades = with_date_and_side(filter_priced_trades(executions))
    offsets = {"mid": 0, "next_mid": 1}
    mids = shifted_mids(
        build_traded_book(trades, marketdata, refdata, offsets=offsets.values()),
        offsets,
    )
    valid_mids = mids.filter(is_finite_positive("mid") & is_finite_positive("next_mid"))
    trades = with_book(trades, valid_mids, how="inner")

    def compute_round_trip_bps(price_col: str) -> Column:
        return weighted_mean(
            2 * signum("quantity") * change_bps(price_col, "mid"), F.abs("quantity")
        )

    spread_stats = trades.groupBy(*_SESSION_KEYS).agg(
        count("*").alias("num_trades"),
        compute_round_trip_bps("price").alias("effective_bps"),
        compute_round_trip_bps("next_mid").alias("impact_bps"),
    )
    return spread_stats.withColumn(
        "realised_bps", col("effective_bps") - col("impact_bps")
    )


def _compute_tick_test_levels(trades: DataFrame) -> DataFrame:
    """Return the tick test's change points, each with the timestamp's highest price and its tick direction.

    A later trade at a different price is compared with ``level``. A trade at the same price is compared with
    the last different price: a lower price at that timestamp if one exists, otherwise the previous level.
    """
    levels = trades.groupBy("tradetime", *_SESSION_KEYS).agg(
        F.max("price").alias("level"), F.min("price").alias("lowest")
    )
    levels_with_previous = apply_sliced_window(
        with_time_slice(levels, "tradetime"),
        _SESSION_KEYS,
        ["tradetime"],
        lambda window: {"previous": lag("level").over(window)},
        before=1,
    )
    reference_price = when(col("lowest") < col("level"), col("lowest")).otherwise(
        col("previous")
    )
    return levels_with_previous.filter(
        ~reference_price.eqNullSafe(col("level"))
    ).select(
        *_SESSION_KEYS,
        (col("tradetime") + lit(MICROSECOND)).alias("known_from"),
        "level",
        signum(col("level") - reference_price).alias("tick_to_level"),
    )


def compute_liquidity_split(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Count liquidity-taking and liquidity-providing fills per venue and day (Lee and Ready, 1991).

    Trades above the mid are buyer-initiated, and trades below it are seller-initiated. At the mid, or when
    no mid is available, fall back to the tick test against the day's last different price.
    """
    trades = with_date_and_side(
        filter_not_null(filter_by_phase(executions), *ISIN_VENUE_KEY, "tradetime")
    )
    trades = trades.filter((col("quantity") != 0) & is_finite("price"))
    trades_with_ticks = asof_join(
        trades,
        _compute_tick_test_levels(trades),
        _SESSION_KEYS,
        at="tradetime",
        event_time="known_from",
    )

    price = col("price")
    mid_deviation = col("price") - mid_price()
    direction = (
        when(
            is_finite(mid_deviation) & (F.abs(mid_deviation) > AT_MID_TOLERANCE),
            signum(mid_deviation),
        )
        .when(price != col("level"), signum(price - col("level")))
        .otherwise(col("tick_to_level"))
    )
    return (
        with_book(trades_with_ticks, build_traded_book(trades, marketdata, refdata))
        .withColumn("took", direction == signum("quantity"))
        .groupBy("venue", "date")
        .agg(
            count_if("took").alias("num_taking"),
            count_if(~col("took")).alias("num_providing"),
            count_if(col("took").isNull()).alias("num_unknown"),
        )
    )
