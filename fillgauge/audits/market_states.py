"""Market states (continuous trading, auctions, halts) derived from quotes, and trades with a mismatched phase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillgauge.functions.times import calendar_date
from fillgauge.operators.asof import asof_join
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.runs import collapse_runs, merge_by_slice
from fillgauge.plans.quotes import get_venue_quotes
from fillgauge.plans.trades import TRADE_IDENTITY
from fillgauge.sources.schemas import CONTINUOUS_TRADING


def _filter_quotes_with_state(quotes: DataFrame) -> DataFrame:
    return filter_not_null(quotes, "listing_id", "event_timestamp", "market_state")


def _resolve_market_state() -> Column:
    """Resolve conflicting states at the same timestamp by taking the minimum in code point order."""
    return F.min("market_state").alias("market_state")


def state_spells(marketdata: DataFrame) -> DataFrame:
    """Return contiguous state periods per listing. ``end_time`` is the next period's start, possibly days later."""
    states = merge_by_slice(
        _filter_quotes_with_state(marketdata),
        ["listing_id"],
        "event_timestamp",
        [],
        _resolve_market_state(),
    )
    runs = collapse_runs(
        states.withColumn("weight", lit(1)),
        ["listing_id"],
        "event_timestamp",
        ["market_state"],
    )
    return runs.select(
        "listing_id",
        col("first_time").alias("start_time"),
        "market_state",
        "last_time",
        col("next_time").alias("end_time"),
        col("weight").alias("num_instants"),
    )


def find_phase_mismatches(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Find trades booked as continuous while the prevailing same-day quote had another state, and vice versa."""
    quotes = _filter_quotes_with_state(get_venue_quotes(marketdata, refdata))
    states = quotes.groupBy("event_timestamp", "isin", "venue").agg(
        _resolve_market_state()
    )
    trades = filter_not_null(executions, "isin", "venue", "tradetime", "phase").select(
        *TRADE_IDENTITY, "phase"
    )
    trades_with_state = asof_join(
        trades.withColumn("date", calendar_date("tradetime")),
        states.withColumn("date", calendar_date("event_timestamp")),
        ["isin", "venue", "date"],
        at="tradetime",
        event_time="event_timestamp",
    )
    is_mismatch = (col("phase") == CONTINUOUS_TRADING) != (
        col("market_state") == CONTINUOUS_TRADING
    )
    quote_time = col("event_timestamp").alias("quote_time")
    return trades_with_state.filter(is_mismatch).select(
        *trades.columns, "market_state", quote_time
    )
