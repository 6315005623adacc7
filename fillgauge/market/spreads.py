"""Quoted spread and quote activity metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from fillgauge.functions.numbers import weighted_mean
from fillgauge.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    MINUTE,
    calendar_date,
    micros_between,
)
from fillgauge.functions.trading import spread_bps
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.nearby import apply_sliced_window, with_time_slice
from fillgauge.plans.quotes import is_valid_quote, filter_valid_quotes

SPREAD_QUANTILES = {"p50_bps": 0.5, "p90_bps": 0.9, "p99_bps": 0.99}


def time_weighted_spread(
    marketdata: DataFrame, max_life: timedelta = MINUTE
) -> DataFrame:
    """Compute each listing's daily mean spread, weighting each valid quote by its duration.

    Duration is the time until the listing's next quote, valid or not, capped at ``max_life``.
    """
    prices = struct(
        col("best_bid_price").alias("bid"),
        (-col("best_ask_price")).alias("negated_ask"),
    )
    best_quote = F.max(when(is_valid_quote(), prices))
    spreads = (
        filter_not_null(marketdata, "listing_id", "event_timestamp")
        .groupBy("event_timestamp", "listing_id")
        .agg(spread_bps(best_quote["bid"], -best_quote["negated_ask"]).alias("spread"))
    )
    with_next_time = apply_sliced_window(
        with_time_slice(spreads, "event_timestamp"),
        ["listing_id"],
        ["event_timestamp"],
        lambda window: {"replaced_at": lead("event_timestamp").over(window)},
        after=1,
    )
    return (
        filter_not_null(with_next_time, "spread")
        .withColumn(
            "micros",
            least(
                micros_between("event_timestamp", "replaced_at"),
                lit(max_life // MICROSECOND),
            ),
        )
        .groupBy("listing_id", calendar_date("event_timestamp").alias("date"))
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("quoted_seconds"),
            weighted_mean("spread", "micros").alias("spread_bps"),
        )
    )


def estimate_spread_quantiles(marketdata: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate spread quantiles per venue and day, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        spread_bps(), list(SPREAD_QUANTILES.values()), accuracy
    )
    return (
        filter_valid_quotes(marketdata)
        .groupBy("primary_mic", calendar_date("event_timestamp").alias("date"))
        .agg(
            count("*").alias("num_quotes"),
            *[quantiles[i].alias(name) for i, name in enumerate(SPREAD_QUANTILES)]
        )
    )


def find_busiest_listings(marketdata: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find listings with at least ``min_share`` of a day's quotes, using a fixed-size heavy-hitters sketch per day.

    The count error is below 3.5 / ``max_items_tracked`` of the day's quotes, which is under a tenth of
    ``min_share``. A threshold of 0.75 * ``min_share`` therefore gives no false negatives
    and excludes all listings below half of ``min_share``.
    """
    max_items_tracked = round(40 / min_share)
    k = round(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("listing_id"), lit(k), lit(max_items_tracked)
    )
    daily_counts = (
        filter_not_null(marketdata, "listing_id", "event_timestamp")
        .groupBy(calendar_date("event_timestamp").alias("date"))
        .agg(count("*").alias("day_quotes"), top_k.alias("top"))
    )
    listings = daily_counts.select(
        "date", inline("top").alias("listing_id", "approx_quotes"), "day_quotes"
    )
    return listings.filter(col("approx_quotes") >= 0.75 * min_share * col("day_quotes"))
