"""Sensitivity of trade-to-quote matching to clock skew and timestamp rounding."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    inline_outer,
    lit,
    row_number,
    when,
)

from fillgauge.benchmarks.prevailing import MAX_QUOTE_AGE
from fillgauge.functions.numbers import sum_or_zero
from fillgauge.functions.times import MILLISECOND, round_time
from fillgauge.functions.trading import finite_slippage
from fillgauge.operators.asof import asof_join, lookup_asof
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import hint_hash_join_if_small, lookup_join
from fillgauge.operators.percentiles import exact_percentiles
from fillgauge.plans.book import best_bid_offer
from fillgauge.plans.quotes import (
    filter_by_market_state,
    build_quote_timeline,
    get_venue_quotes,
)
from fillgauge.plans.scoring import ISIN_VENUE_KEY, clip_scores, score_trades
from fillgauge.plans.trades import filter_by_phase, filter_priced_trades
from fillgauge.scratch import materialize

OFFSETS_MS = range(-1000, 1001, 250)
BUCKET_WIDTHS_MS = (100, 1000, 5000, 60000)


def clock_offset_scan(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    offsets_ms: Sequence[int] = OFFSETS_MS,
) -> DataFrame:
    """Count the trades priced inside the prevailing spread for each venue and trade clock offset.

    ``is_best`` flags the offset with the highest count. A nonzero best offset suggests clock skew between the feeds.
    """
    trade_counts = (
        filter_priced_trades(executions)
        .groupBy("tradetime", *ISIN_VENUE_KEY, "price")
        .agg(count("*").alias("trades"))
    )
    lookup_range = (
        MAX_QUOTE_AGE - min(offsets_ms) * MILLISECOND,
        max(offsets_ms) * MILLISECOND,
    )
    trades_with_quotes = lookup_asof(
        trade_counts.withColumn("offset_ms", explode(lit(list(offsets_ms)))),
        build_quote_timeline(
            marketdata, refdata, filter_priced_trades(executions), lookup_range
        ),
        ISIN_VENUE_KEY,
        at=col("tradetime") + col("offset_ms") * lit(MILLISECOND),
        event_time="quote_time",
        max_age=MAX_QUOTE_AGE,
    )

    def count_trades_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("trades")))

    counts = trades_with_quotes.groupBy("venue", "offset_ms").agg(
        count_trades_where(col("quote_time").isNotNull()).alias("num_matched"),
        count_trades_where(
            col("price").between(col("best_bid"), col("best_ask"))
        ).alias("num_inside"),
    )
    rank_window = Window.partitionBy("venue").orderBy(
        desc("num_inside"), F.abs("offset_ms"), "offset_ms"
    )
    return counts.withColumn("is_best", row_number().over(rank_window) == 1)


def compute_look_ahead_bias(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Compare rounded-second slippage with slippage against the latest prior quote, per venue and date.

    Only trades with a positive spread under both methods are included, and both scores are clipped.
    ``num_reversed`` counts the trades that show price improvement under exactly one method.
    """
    rounded_scores = clip_scores(score_trades(executions, marketdata, refdata)).select(
        *ISIN_VENUE_KEY,
        "tradetime",
        "date",
        "quantity",
        "price",
        col("slippage").alias("rounded")
    )
    rounded_scores = materialize(rounded_scores, "scores")
    trades_with_quotes = asof_join(
        rounded_scores,
        build_quote_timeline(
            marketdata, refdata, rounded_scores, reach=(MAX_QUOTE_AGE, timedelta(0))
        ),
        ISIN_VENUE_KEY,
        at="tradetime",
        event_time="quote_time",
        max_age=MAX_QUOTE_AGE,
    )
    paired_scores = clip_scores(
        trades_with_quotes.withColumn("slippage", finite_slippage())
    )
    return paired_scores.groupBy("venue", "date").agg(
        count("*").alias("num_compared"),
        count_if((col("rounded") > 0) != (col("slippage") > 0)).alias("num_reversed"),
        avg("rounded").alias("mean_rounded"),
        avg("slippage").alias("mean_prevailing"),
        avg(col("rounded") - col("slippage")).alias("bias"),
    )


def _with_nearby_trade_times(
    quotes: DataFrame, trades: DataFrame, widths_ms: Sequence[int]
) -> DataFrame:
    """Keep quotes near trades of the same instrument and venue, adding the rounded trade times as ``_traded``.

    The join uses spans, the buckets of the largest width. A narrower bucket can straddle two spans, so a trade
    near a boundary is assigned to both. Array size is bounded by the buckets per span, regardless of trade count.
    """
    widths = [width * MILLISECOND for width in sorted(set(widths_ms))]
    max_width = widths[-1]
    margin = max(widths[:-1], default=timedelta(0))
    join_keys = ["_span", *ISIN_VENUE_KEY]

    rounded_times = array(*[round_time("tradetime", width) for width in widths])
    spans = array(
        *[
            round_time(col("tradetime") + lit(step * margin), max_width)
            for step in (-1, 0, 1)
        ]
    )
    trade_times_by_span = (
        filter_not_null(trades, "tradetime", *ISIN_VENUE_KEY)
        .withColumn("_times", rounded_times)
        .withColumn("_span", explode_outer(array_distinct(spans)))
        .groupBy(*join_keys)
        .agg(array_distinct(flatten(collect_set("_times"))).alias("_traded"))
    )
    quotes_with_span = filter_not_null(quotes, "event_timestamp").withColumn(
        "_span", round_time("event_timestamp", max_width)
    )
    return lookup_join(
        quotes_with_span,
        hint_hash_join_if_small(trade_times_by_span),
        join_keys,
        "inner",
    )


def bucket_width_sensitivity(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    widths_ms: Sequence[int] = BUCKET_WIDTHS_MS,
) -> DataFrame:
    """Compute match counts, crossed-book counts and median slippage per venue and time bucket width.

    All widths share one scan of the market data. Buckets can outnumber quotes, so only buckets that
    contain a trade are aggregated.
    """

    def explode_time_buckets(df: DataFrame, time_col: str) -> DataFrame:
        rounded_times = array(
            *[round_time(time_col, width * MILLISECOND) for width in widths_ms]
        )
        bucketed = filter_not_null(df, time_col).withColumn(
            "buckets", arrays_zip(lit(list(widths_ms)), rounded_times)
        )
        # inline_outer stops Spark from inferring a non-empty filter, which would evaluate the rounding twice.
        return bucketed.select(
            *df.columns, inline_outer("buckets").alias("width_ms", "time")
        )

    nearby_quotes = _with_nearby_trade_times(
        get_venue_quotes(filter_by_market_state(marketdata), refdata),
        filter_by_phase(executions),
        widths_ms,
    )
    quotes = explode_time_buckets(nearby_quotes, "event_timestamp").filter(
        array_contains("_traded", col("time"))
    )
    book = filter_not_null(
        best_bid_offer(quotes, ["width_ms", *ISIN_VENUE_KEY]), "best_bid", "best_ask"
    )
    trades = explode_time_buckets(filter_by_phase(executions), "tradetime")
    matched = lookup_join(
        trades, book, ["time", "width_ms", *ISIN_VENUE_KEY], "inner"
    ).select(
        "width_ms",
        "venue",
        (col("best_bid") > col("best_ask")).alias("crossed"),
        finite_slippage().alias("slippage"),
    )
    return exact_percentiles(
        materialize(matched, "scores"),
        ["width_ms", "venue"],
        "slippage",
        {"median_slippage": 0.5},
        {
            "num_matched": lit(True),
            "num_crossed": col("crossed"),
            "num_scored": col("slippage").isNotNull(),
        },
    )
