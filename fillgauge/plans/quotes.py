"""Filter quotes and enrich them with instrument data, rounded timestamps and join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from fillgauge.functions import ColumnOrName
from fillgauge.functions.numbers import is_finite_positive, nan_to_null
from fillgauge.functions.times import MINUTE, round_time, time_bucket_index
from fillgauge.functions.trading import instrument_venue_key
from fillgauge.operators.columns import map_floating_columns, filter_not_null
from fillgauge.operators.joins import broadcast_if_small, lookup_join, prefilter_by_keys
from fillgauge.sources.schemas import CONTINUOUS_TRADING, MARKETDATA

PRICE_COLUMN_RENAMES = {"best_bid_price": "best_bid", "best_ask_price": "best_ask"}


def filter_by_market_state(
    marketdata: DataFrame, market_state: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Filter quotes by market state. The match is case- and whitespace-sensitive."""
    return marketdata.filter(col("market_state") == market_state)


def is_valid_quote() -> Column:
    """Return a predicate for continuous-trading quotes with finite prices and 0 < bid <= ask."""
    bid = col("best_bid_price")
    ask = col("best_ask_price")
    return (
        (col("market_state") == CONTINUOUS_TRADING)
        & (bid > 0)
        & (bid <= ask)
        & is_finite_positive(ask)
    )


def filter_valid_quotes(marketdata: DataFrame) -> DataFrame:
    """Keep valid quotes with a listing id and timestamp, renaming the prices to ``best_bid`` and ``best_ask``."""
    return (
        filter_not_null(marketdata, "listing_id", "event_timestamp")
        .filter(is_valid_quote())
        .withColumnsRenamed(PRICE_COLUMN_RENAMES)
    )


def quote_sort_key() -> Column:
    """Return a struct that orders quotes by timestamp. On ties, the higher bid, then the lower ask, sorts last."""
    return struct(
        "event_timestamp", "best_bid", (-col("best_ask")).alias("negated_ask")
    )


def unpack_quote_sort_key(sort_key: Column) -> list[Column]:
    """Unpack a :func:`quote_sort_key` into ``quote_time``, ``best_bid`` and ``best_ask``."""
    return [
        sort_key["event_timestamp"].alias("quote_time"),
        sort_key["best_bid"].alias("best_bid"),
        (-sort_key["negated_ask"]).alias("best_ask"),
    ]


def get_latest_quotes(
    quotes: DataFrame, group_keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Reduce valid quotes to the latest per group, using partial aggregation before the shuffle."""
    return quotes.groupBy(*group_keys).agg(
        *unpack_quote_sort_key(F.max(quote_sort_key()))
    )


def with_instrument(quotes: DataFrame, refdata: DataFrame) -> DataFrame:
    """Join quotes to each distinct ``isin`` of their listing and copy the quote's ``primary_mic`` to ``venue``.

    Quotes with unknown listings are dropped. The lookup is deduplicated, so duplicate listing rows do not fan out.
    """
    instruments = (
        filter_not_null(refdata, "isin")
        .select(col("id").alias("listing_id"), "isin")
        .distinct()
    )
    matched = lookup_join(
        quotes.drop("isin"), broadcast_if_small(instruments), ["listing_id"], "inner"
    )
    return matched.withColumn("venue", col("primary_mic"))


def get_venue_quotes(quotes: DataFrame, refdata: DataFrame) -> DataFrame:
    """Keep quotes with a known instrument and venue, adding ``isin``, ``venue`` and ``isin_venue``."""
    return with_instrument(filter_not_null(quotes, "primary_mic"), refdata).withColumn(
        "isin_venue", instrument_venue_key()
    )


def with_second(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null timestamp and add ``time``, the timestamp rounded to the nearest second."""
    return filter_not_null(quotes, "event_timestamp").withColumn(
        "time", round_time("event_timestamp")
    )


def get_keyed_quotes(
    marketdata: DataFrame, refdata: DataFrame, market_state: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Return quotes in ``market_state`` with non-null keys for joining to trades: instrument, venue and second."""
    return with_second(
        get_venue_quotes(filter_by_market_state(marketdata, market_state), refdata)
    )


def get_quoted_keys(
    quotes: DataFrame, refdata: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct ``key_columns`` values with at least one quote, even if its timestamp is null.

    Quotes are deduplicated by listing and venue first, so the lookup join processes one row for each.
    """
    listings = quotes.select("listing_id", "primary_mic").distinct()
    return get_venue_quotes(listings, refdata).select(*key_columns).distinct()


def _prefilter_near_trades(
    quotes: DataFrame,
    trades: DataFrame,
    on: Sequence[str],
    lookback: timedelta,
    lookahead: timedelta,
) -> DataFrame:
    """Before any shuffle, drop most quotes outside the time window of every trade with the same ``on`` keys."""
    start_minute, end_minute = (
        time_bucket_index(col("tradetime") + lit(offset), MINUTE)
        for offset in (-lookback, lookahead)
    )
    trade_minutes = trades.select(
        *on, explode(sequence(start_minute, end_minute)).alias("minute")
    )
    bucketed_quotes = prefilter_by_keys(quotes, trades, on).withColumn(
        "minute", time_bucket_index("event_timestamp", MINUTE)
    )
    return prefilter_by_keys(
        bucketed_quotes, trade_minutes, trade_minutes.columns
    ).drop("minute")


def build_quote_timeline(
    marketdata: DataFrame,
    refdata: DataFrame,
    probes: DataFrame,
    reach: tuple[timedelta, timedelta] | None = None,
    on: Sequence[str] = ("isin", "venue"),
) -> DataFrame:
    """Return the prevailing valid quote for each ``isin``, ``venue`` and event timestamp.

    Quotes may be pruned if they match no row of ``probes`` on the ``on`` columns or, when ``reach`` is
    given as (lookback, lookahead), fall outside that window around every ``tradetime``.
    """
    quotes = get_venue_quotes(filter_valid_quotes(marketdata), refdata)
    candidates = (
        _prefilter_near_trades(quotes, probes, on, *reach)
        if reach
        else prefilter_by_keys(quotes, probes, on)
    )
    return get_latest_quotes(candidates, ["event_timestamp", "isin", "venue"]).drop(
        "event_timestamp"
    )


def listing_details(refdata: DataFrame) -> DataFrame:
    """Select the listing columns joined to quotes by ``id``. Omits ``primary_mic``, which quotes already have."""
    return refdata.select("isin", "id", "currency", "primary_ticker")


def with_listing_details(quotes: DataFrame, refdata: DataFrame) -> DataFrame:
    """Left join listing details by listing id. Duplicate ids fan out, and unmatched quotes get nulls."""
    details = broadcast_if_small(listing_details(refdata))
    return quotes.join(details, col("listing_id").eqNullSafe(col("id")), "left")


def prepare_quotes(
    marketdata: DataFrame, refdata: DataFrame, market_state: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Enrich all quotes in ``market_state`` with rounded time, listing details and join key, null where unknown."""
    quotes = map_floating_columns(
        filter_by_market_state(marketdata, market_state).select(*MARKETDATA.required),
        nan_to_null,
    )
    enriched = with_listing_details(
        quotes.withColumn("time", round_time("event_timestamp")), refdata
    )
    return enriched.withColumn(
        "isin_venue", instrument_venue_key("isin", "primary_mic")
    )
