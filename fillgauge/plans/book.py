"""One-second top of book: best bid and ask per second, and the quote context around each trade.

A *series key* is the set of columns that identifies an instrument's book, normally
``isin_venue``. A *bucket* is one second of one series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lead, lit, when

from fillgauge.functions.numbers import nan_to_null
from fillgauge.functions.times import HOUR, SECOND
from fillgauge.functions.trading import mid_price
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import union_by_name
from fillgauge.operators.nearby import (
    WindowColumns,
    apply_sliced_window,
    with_time_slice,
)

DEFAULT_SERIES_KEY = ("isin_venue",)

# Column suffixes: "minus one second" and "plus one second".
PREVIOUS, NEXT = "_min_1s", "_1s"
NEIGHBOUR_COLUMNS = [
    price + suffix for price in ("best_bid", "best_ask") for suffix in (PREVIOUS, NEXT)
]
MID_COLUMNS = ["mid_price" + suffix for suffix in ("", PREVIOUS, NEXT)]
CONTEXT_COLUMNS = ["best_bid", "best_ask", *NEIGHBOUR_COLUMNS, *MID_COLUMNS]


def best_prices() -> list[Column]:
    """Return aggregate expressions for the highest bid and lowest ask. They are computed independently and may cross."""
    return [
        F.max(nan_to_null("best_bid_price")).alias("best_bid"),
        F.min(nan_to_null("best_ask_price")).alias("best_ask"),
    ]


def best_bid_offer(
    quotes: DataFrame, series_key: Sequence[str] = DEFAULT_SERIES_KEY
) -> DataFrame:
    """Return the best bid and ask per bucket. A series has at most 86,400 buckets a day, regardless of quote volume."""
    return quotes.groupBy(*series_key, "time").agg(*best_prices())


def _expand_to_adjacent_seconds(
    trades: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    exploded = filter_not_null(trades, "tradetime").select(
        *series_key, "time", explode(lit([-1, 0, 1])).alias("offset")
    )
    return exploded.withColumn("time", col("time") + col("offset") * lit(SECOND))


def _count_own_trades() -> Column:
    return count_if(col("offset") == 0).alias("num_trades")


def build_probe_seconds(
    trades: DataFrame, series_key: Sequence[str] = DEFAULT_SERIES_KEY
) -> DataFrame:
    """Return each bucket within one second of a trade in its series; ``num_trades`` counts the trades in that bucket."""
    return (
        _expand_to_adjacent_seconds(filter_not_null(trades, *series_key), series_key)
        .groupBy(*series_key, "time")
        .agg(_count_own_trades())
    )


def buckets_near_trades(
    trades: DataFrame, quotes: DataFrame, series_key: Sequence[str] = DEFAULT_SERIES_KEY
) -> DataFrame:
    """Return the quoted buckets within one second of a trade, with their best prices and ``num_trades``.

    Trades and quotes are unioned and aggregated instead of joined. Partial aggregation reduces each task's
    input to one row per bucket, so a burst within a single second does not cause skew.
    """
    prices = quotes.select(
        *series_key,
        "time",
        "best_bid_price",
        "best_ask_price",
        lit(True).alias("is_quote"),
    )
    combined = union_by_name(prices, _expand_to_adjacent_seconds(trades, series_key))
    is_quoted_near_trade = (count("is_quote") > 0) & (count("offset") > 0)
    buckets = combined.groupBy(*series_key, "time").agg(
        *best_prices(), _count_own_trades(), is_quoted_near_trade.alias("is_kept")
    )
    return buckets.filter("is_kept").drop("is_kept")


def apply_adjacent_bucket_window(
    buckets: DataFrame, series_key: Sequence[str], build_columns: WindowColumns
) -> DataFrame:
    """Add window columns that read the previous and next bucket of a series, across hour and day boundaries."""
    return apply_sliced_window(
        with_time_slice(buckets, "time", HOUR),
        series_key,
        ["time"],
        build_columns,
        before=1,
        after=1,
    )


def with_neighbours(
    buckets: DataFrame,
    series_key: Sequence[str] = DEFAULT_SERIES_KEY,
    exact: bool = False,
) -> DataFrame:
    """Add the bid and ask of the previous and the next bucket.

    By default these are the adjacent rows, regardless of the time gap. With ``exact``, a neighbour that is
    not exactly one second away yields nulls.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        def get_neighbour_price(price_col: str, offset: int) -> Column:
            value = lead(price_col, offset).over(window)
            if not exact:
                return value
            return when(
                lead("time", offset).over(window) == col("time") + lit(offset * SECOND),
                value,
            )

        return {
            price_col + suffix: get_neighbour_price(price_col, offset)
            for price_col in ("best_bid", "best_ask")
            for suffix, offset in ((PREVIOUS, -1), (NEXT, 1))
        }

    return apply_adjacent_bucket_window(buckets, series_key, build_neighbour_columns)


def with_mids(buckets: DataFrame) -> DataFrame:
    """Add the mid prices of the current, previous and next bucket."""
    return buckets.withColumns(
        {
            f"mid_price{suffix}": mid_price(f"best_bid{suffix}", f"best_ask{suffix}")
            for suffix in ("", PREVIOUS, NEXT)
        }
    )


def build_quote_context(
    trades: DataFrame,
    quotes: DataFrame,
    series_key: Sequence[str] = DEFAULT_SERIES_KEY,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Return the current, previous and next bid, ask and mid for every quoted second around a trade.

    Buckets far from any trade are dropped before neighbours are chosen. Unless ``exact_neighbours``
    is set, a row can therefore depend on which other trades are in the batch.
    """
    buckets = buckets_near_trades(trades, quotes, series_key)
    return with_mids(with_neighbours(buckets, series_key, exact_neighbours)).select(
        *series_key, "time", *CONTEXT_COLUMNS
    )
