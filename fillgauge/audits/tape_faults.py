"""Quote feed audits: invalid quotes, price spikes and venue outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    when,
)

from fillgauge.functions.numbers import is_finite_positive, sum_or_zero
from fillgauge.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    calendar_date,
    micros_between,
    time_bucket_index,
)
from fillgauge.functions.trading import mid_price
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.nearby import apply_sliced_window, with_time_slice
from fillgauge.plans.checks import count_row_occurrences
from fillgauge.plans.quotes import filter_by_market_state, filter_valid_quotes

FAULT_TYPES = ["missing_side", "bad_price", "locked", "crossed"]


def count_daily_faults(marketdata: DataFrame) -> DataFrame:
    """Count continuous quotes, exact duplicates and faults per listing and day. Only a quote's first fault counts."""
    bid = col("best_bid_price")
    ask = col("best_ask_price")
    num_copies = col("num_copies")
    fault = (
        when(bid.isNull() | ask.isNull(), "missing_side")
        .when(~(is_finite_positive(bid) & is_finite_positive(ask)), "bad_price")
        .when(bid == ask, "locked")
        .when(bid > ask, "crossed")
    )
    return (
        count_row_occurrences(filter_by_market_state(marketdata))
        .withColumn("fault", fault)
        .groupBy("listing_id", calendar_date("event_timestamp").alias("date"))
        .agg(
            F.sum(num_copies).alias("num_quotes"),
            F.sum(num_copies - 1).alias("num_repeats"),
            *[
                sum_or_zero(when(col("fault") == name, num_copies)).alias(f"num_{name}")
                for name in FAULT_TYPES
            ],
        )
    )


def find_venue_outages(
    marketdata: DataFrame, executions: DataFrame, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find intraday gaps in each venue's quote feed and count the venue's trades during each gap.

    A gap longer than ``gap_threshold`` cannot fit inside a time bucket of that width, so quotes are first
    aggregated to the first and last timestamp per bucket. Trades are then equi-joined to gaps on the bucket.
    """
    buckets = (
        filter_not_null(marketdata, "primary_mic", "event_timestamp")
        .withColumns(
            {
                "date": calendar_date("event_timestamp"),
                "cell": time_bucket_index("event_timestamp", gap_threshold),
            }
        )
        .groupBy("primary_mic", "date", "cell")
        .agg(
            F.min("event_timestamp").alias("first_quote"),
            F.max("event_timestamp").alias("gap_start"),
        )
    )
    next_quote_time = lead("first_quote").over(
        Window.partitionBy("primary_mic", "date").orderBy("cell")
    )
    gaps = buckets.select(
        "primary_mic", "gap_start", next_quote_time.alias("gap_end")
    ).filter(col("gap_end") > col("gap_start") + lit(gap_threshold))

    gap_buckets = sequence(
        time_bucket_index("gap_start", gap_threshold),
        time_bucket_index("gap_end", gap_threshold),
    )
    trades = executions.select(
        col("venue").alias("primary_mic"),
        "tradetime",
        time_bucket_index("tradetime", gap_threshold).alias("cell"),
    )
    trade_counts = (
        lookup_join(
            trades,
            gaps.withColumn("cell", explode(gap_buckets)),
            ["cell", "primary_mic"],
            "inner",
        )
        .filter(
            (col("gap_start") < col("tradetime")) & (col("tradetime") < col("gap_end"))
        )
        .groupBy("primary_mic", "gap_start")
        .agg(count("*").alias("num_trades"))
    )
    gaps_with_duration = gaps.withColumn(
        "gap_seconds", micros_between("gap_start", "gap_end") / MICROS_PER_SECOND
    )
    return lookup_join(
        gaps_with_duration, trade_counts, ["primary_mic", "gap_start"]
    ).fillna({"num_trades": 0})


def spikes(
    marketdata: DataFrame,
    threshold: float = 0.03,
    history: int = 10,
    min_history: int = 3,
) -> DataFrame:
    """Find valid quotes whose mid deviates from the rolling median by more than ``threshold``.

    The median covers the previous ``history`` distinct quotes for the same listing and day, including spikes.
    """
    quotes = (
        filter_valid_quotes(marketdata)
        .select("listing_id", "event_timestamp", "best_bid", "best_ask")
        .distinct()
        .withColumn("date", calendar_date("event_timestamp"))
    )

    def collect_recent_mids(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": collect_list(mid_price()).over(window.rowsBetween(-history, -1))
        }

    quotes_with_history = apply_sliced_window(
        with_time_slice(quotes, "event_timestamp"),
        ["listing_id", "date"],
        ["event_timestamp", "best_bid", desc("best_ask")],
        collect_recent_mids,
        before=history,
    )
    return (
        quotes_with_history.withColumn(
            "reference_mid", when(F.size("recent") >= min_history, _median("recent"))
        )
        .withColumn("deviation", mid_price() / col("reference_mid") - 1)
        .filter(F.abs("deviation") > threshold)
        .drop("date", "recent")
        .withColumnsRenamed(
            {"best_bid": "best_bid_price", "best_ask": "best_ask_price"}
        )
    )


def _median(array_col: str) -> Column:
    sorted_values = sort_array(array_col)
    size = F.size(array_col)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
