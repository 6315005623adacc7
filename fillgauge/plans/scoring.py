"""Compute one slippage score per trade for use in scorecards, audits and models.

Unlike the report, these tables do not duplicate trades across listings, and each score is either
finite or null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from fillgauge.functions.numbers import clip
from fillgauge.functions.times import SECOND, round_time
from fillgauge.functions.trading import finite_slippage, mid_price
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.plans.book import best_bid_offer, best_prices
from fillgauge.plans.checks import require_same_time_type
from fillgauge.plans.quotes import filter_by_market_state, with_instrument, with_second
from fillgauge.plans.trades import filter_by_phase, with_date_and_side

# Join keys for matching a trade to its instrument's quotes on the same venue or across all venues.
ISIN_VENUE_KEY = ("isin", "venue")
ISIN_KEY = ("isin",)

# One spread beyond either side of the quote. Scores outside this range usually indicate a bad price.
CLIPPED_RANGE = (-1.0, 2.0)

# Tolerance for floating-point error when comparing scores.
SCORE_TOLERANCE = 1e-6


def _book_quotes(
    marketdata: DataFrame, refdata: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    return filter_not_null(
        with_instrument(with_second(filter_by_market_state(marketdata)), refdata),
        *series_key
    )


def build_per_second_book(
    marketdata: DataFrame,
    refdata: DataFrame,
    series_key: Sequence[str] = ISIN_VENUE_KEY,
) -> DataFrame:
    """Aggregate continuous quotes to the best bid and ask per series and second."""
    return best_bid_offer(_book_quotes(marketdata, refdata, series_key), series_key)


def build_traded_book(
    trades: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    series_key: Sequence[str] = ISIN_VENUE_KEY,
    offsets: Iterable[int] = (0,),
) -> DataFrame:
    """Return the rows of :func:`build_per_second_book` at the given ``offsets``, in seconds, after a trade's second.

    Trade seconds are unioned with the quotes before aggregating, so unmatched seconds (the majority) are
    dropped right after the aggregation and are not shuffled again.
    """
    offset = explode(lit(list(offsets))).alias("offset")
    trade_seconds = filter_not_null(trades, "tradetime", *series_key).select(
        *series_key, round_time("tradetime").alias("time"), offset
    )
    probe_seconds = trade_seconds.withColumn(
        "time", col("time") + col("offset") * lit(SECOND)
    )
    quotes = _book_quotes(marketdata, refdata, series_key).select(
        *series_key, "time", "best_bid_price", "best_ask_price"
    )
    has_probe_and_quote = count("offset").between(1, count("*") - 1)
    buckets = (
        union_by_name(quotes, probe_seconds)
        .groupBy(*series_key, "time")
        .agg(*best_prices(), has_probe_and_quote.alias("has_both"))
    )
    return buckets.filter("has_both").drop("has_both")


def with_book(
    trades: DataFrame,
    book: DataFrame,
    series_key: Sequence[str] = ISIN_VENUE_KEY,
    how: str = "left",
) -> DataFrame:
    """Add ``time``, the trade time rounded to the nearest second, and join ``book`` on it and ``series_key``."""
    return lookup_join(
        trades.withColumn("time", round_time("tradetime")),
        book,
        ["time", *series_key],
        how,
    )


def score_trades(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    series_key: Sequence[str] = ISIN_VENUE_KEY,
) -> DataFrame:
    """Return one row per continuous trade with ``date``, ``side``, ``time``, bid, ask and ``slippage``."""
    require_same_time_type(executions, marketdata)
    trades = with_date_and_side(filter_by_phase(executions))
    book = build_traded_book(trades, marketdata, refdata, series_key)
    return with_book(trades, book, series_key).withColumn("slippage", finite_slippage())


def filter_scored_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null score. The extra bid check lets Spark rewrite the book join as an inner join."""
    return filter_not_null(trades, "best_bid", "slippage")


def clip_scores(trades: DataFrame) -> DataFrame:
    """Keep scored trades with a positive spread and clip ``slippage`` to ``CLIPPED_RANGE``."""
    positive_spread_trades = filter_scored_trades(trades).filter(
        col("best_ask") > col("best_bid")
    )
    return positive_spread_trades.withColumn(
        "slippage", clip("slippage", *CLIPPED_RANGE)
    )


def shifted_mids(book: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Return one column per named offset with the mid exactly that many seconds later, per instrument, venue and second.

    Book rows are exploded by offset and shifted back in time, so a single join covers all offsets.
    """
    exploded = book.select(
        *ISIN_VENUE_KEY,
        "time",
        mid_price().alias("mid"),
        explode(lit(list(offsets.values()))).alias("offset")
    )
    return exploded.groupBy(
        *ISIN_VENUE_KEY, (col("time") - col("offset") * lit(SECOND)).alias("time")
    ).agg(
        *[
            F.max(when(col("offset") == offset, col("mid"))).alias(name)
            for name, offset in offsets.items()
        ]
    )
