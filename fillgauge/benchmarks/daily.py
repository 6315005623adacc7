"""Daily benchmarks for fills: VWAP and the last continuous-trading mid price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fillgauge.functions.times import calendar_date
from fillgauge.functions.trading import (
    SELL,
    average_price,
    change_bps,
    mid_price,
    volume,
)
from fillgauge.operators.joins import salted_lookup_join
from fillgauge.plans.quotes import (
    get_latest_quotes,
    filter_valid_quotes,
    get_venue_quotes,
)
from fillgauge.plans.trades import filter_priced_trades, with_date_and_side
from fillgauge.scratch import materialize
from fillgauge.sources.schemas import CLOSING_AUCTION


def compute_vwap_benchmark(executions: DataFrame) -> DataFrame:
    """Compare each venue's average buy and sell prices with the instrument's daily VWAP. Positive values are costs."""
    side_stats = (
        with_date_and_side(filter_priced_trades(executions))
        .groupBy("isin", "date", "venue", "side")
        .agg(volume().alias("volume"), average_price().alias("average_price"))
    )
    day_window = Window.partitionBy("isin", "date")
    day_vwap = F.sum(col("volume") * col("average_price")).over(day_window) / F.sum(
        "volume"
    ).over(day_window)
    direction = when(col("side") == SELL, -1).otherwise(1)
    cost = direction * change_bps("average_price", "day_vwap")
    return side_stats.withColumn("day_vwap", day_vwap).withColumn("cost_bps", cost)


def closing_auction_deviation(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Compare each closing auction's price with the last valid same-day mid at or before its first fill.

    There is one auction per instrument, venue and day. A salted join distributes quotes across fixed-size tasks,
    each of which pre-aggregates to its latest quotes. A high-volume day is split across many tasks to avoid skew.
    """
    auction_keys = ["isin", "venue", "date"]
    grouped_fills = with_date_and_side(
        filter_priced_trades(executions, CLOSING_AUCTION)
    ).groupBy(*auction_keys)
    auctions = materialize(
        grouped_fills.agg(
            volume().alias("volume"),
            average_price().alias("auction_price"),
            F.min("tradetime").alias("start"),
        ),
        "auctions",
    )
    quotes = get_venue_quotes(filter_valid_quotes(marketdata), refdata).withColumn(
        "date", calendar_date("event_timestamp")
    )
    pre_auction_quotes = salted_lookup_join(quotes, auctions, auction_keys).filter(
        col("event_timestamp") <= col("start")
    )
    last_mids = get_latest_quotes(pre_auction_quotes, auction_keys).select(
        *auction_keys, mid_price().alias("last_mid")
    )
    auctions_with_mid = auctions.drop("start").join(last_mids, auction_keys, "left")
    return auctions_with_mid.withColumn(
        "deviation_bps", change_bps("auction_price", "last_mid")
    )
