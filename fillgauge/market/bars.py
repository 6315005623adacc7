"""Resample irregularly spaced quotes to fixed time intervals.

Quotes are aggregated into bars before any window function runs. This bounds window partition size
regardless of skew: a listing has at most 288 five-minute bars per day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    log,
    sequence,
)

from fillgauge.functions.times import (
    MINUTE,
    calendar_date,
    ceil_time,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from fillgauge.functions.trading import mid_price
from fillgauge.plans.quotes import (
    get_latest_quotes,
    quote_sort_key,
    unpack_quote_sort_key,
    filter_valid_quotes,
)


def build_minute_bars(marketdata: DataFrame) -> DataFrame:
    """Aggregate valid quotes into OHLC mid prices, mean spread and quote count per listing and minute."""
    _, open_bid, open_ask = unpack_quote_sort_key(F.min(quote_sort_key()))
    _, close_bid, close_ask = unpack_quote_sort_key(F.max(quote_sort_key()))
    return (
        filter_valid_quotes(marketdata)
        .groupBy(
            "listing_id", floor_time("event_timestamp", MINUTE).alias("minute_start")
        )
        .agg(
            mid_price(open_bid, open_ask).alias("open_mid"),
            F.max(mid_price()).alias("high_mid"),
            F.min(mid_price()).alias("low_mid"),
            mid_price(close_bid, close_ask).alias("close_mid"),
            avg(col("best_ask") - col("best_bid")).alias("mean_spread"),
            count("*").alias("num_quotes"),
        )
    )


def resample_quotes(marketdata: DataFrame, step: timedelta = 5 * MINUTE) -> DataFrame:
    """Forward-fill valid quotes to every multiple of ``step`` between a listing's first and last quote of the day."""
    first_point = time_bucket_index(ceil_time("event_timestamp", step), step).alias(
        "first_point"
    )
    latest_quotes = get_latest_quotes(
        filter_valid_quotes(marketdata),
        ["listing_id", first_point, calendar_date("event_timestamp").alias("date")],
    )
    next_point = lead("first_point").over(
        Window.partitionBy("listing_id", "date").orderBy("first_point")
    )
    return (
        latest_quotes.withColumn(
            "last_point",
            coalesce(next_point - 1, time_bucket_index("quote_time", step)),
        )
        .filter(col("first_point") <= col("last_point"))
        .withColumn("point", explode(sequence("first_point", "last_point")))
        .select(
            "listing_id",
            time_bucket_start("point", step).alias("grid_time"),
            "quote_time",
            "best_bid",
            "best_ask",
        )
    )


def compute_bar_returns(
    marketdata: DataFrame, bar_width: timedelta, within: Sequence[str]
) -> DataFrame:
    """Compute close-to-close log returns for each listing's non-empty bars, partitioned by ``within``.

    ``within`` may contain ``listing_id`` and ``date``. The first bar in each partition has a null ``bar_return``.
    """
    bar_start = floor_time("event_timestamp", bar_width).alias("bar_start")
    closes = get_latest_quotes(
        filter_valid_quotes(marketdata), [bar_start, "listing_id"]
    ).select(
        "listing_id",
        "bar_start",
        calendar_date("bar_start").alias("date"),
        mid_price().alias("close"),
    )
    previous_close = lag("close").over(Window.partitionBy(*within).orderBy("bar_start"))
    return closes.withColumn("bar_return", log(col("close") / previous_close)).drop(
        "close"
    )
