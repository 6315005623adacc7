"""Build the execution-quality report by joining trades to per-second quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fillgauge.functions.numbers import null_positive_infinity
from fillgauge.functions.trading import report_slippage
from fillgauge.operators.columns import column_named, map_floating_columns
from fillgauge.operators.joins import lookup_join, prefilter_by_keys
from fillgauge.plans.book import (
    DEFAULT_SERIES_KEY,
    CONTEXT_COLUMNS,
    build_quote_context,
)
from fillgauge.plans.checks import require_no_column_conflicts, require_same_time_type
from fillgauge.plans.quotes import (
    filter_by_market_state,
    get_keyed_quotes,
    get_quoted_keys,
)
from fillgauge.plans.trades import LISTING_COLUMNS, get_keyed_trades, with_listing
from fillgauge.sources.schemas import CONTINUOUS_TRADING

METRIC_COLUMNS = [*CONTEXT_COLUMNS, "slippage"]
ADDED_COLUMNS = [
    "date",
    "side",
    *LISTING_COLUMNS,
    "time",
    "isin_venue",
    *METRIC_COLUMNS,
]
REPORT_ORDER = ["isin_venue", "tradetime", "trade_id"]


def execution_quality_report(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    *,
    phase: str = CONTINUOUS_TRADING,
    market_state: str = CONTINUOUS_TRADING,
    exact_neighbours: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join each trade to the bid, ask and mid at and around its second, and compute slippage.

    Returns one row per trade and listing of its instrument, with all execution columns. Trades whose
    instrument is never quoted on their venue are dropped. Trades with no quote in the same second are
    kept with null metrics, as quotes are not forward-filled. NaN and +Infinity are replaced with null.
    Raises an error if ``executions`` already contains a column that the report adds.

    Args:
        phase: the trading phase of the trades to report.
        market_state: the market state of the quotes to compare them with.
        exact_neighbours: take the ``_min_1s`` and ``_1s`` prices from exactly one second away,
            rather than from the nearest quoted second within one second of any trade.
        keys: optional precomputed output of :func:`get_quoted_keys` for ``marketdata``.
    """
    require_same_time_type(executions, marketdata)
    require_no_column_conflicts(executions, ADDED_COLUMNS)
    trades = get_keyed_trades(executions, phase)
    if keys is None:
        keys = get_quoted_keys(
            filter_by_market_state(marketdata, market_state),
            refdata,
            DEFAULT_SERIES_KEY,
        )
    quotes = prefilter_by_keys(
        get_keyed_quotes(marketdata, refdata, market_state), trades, DEFAULT_SERIES_KEY
    )
    context = build_quote_context(trades, quotes, DEFAULT_SERIES_KEY, exact_neighbours)
    # Join the quoted keys last, so Spark knows their size and can avoid shuffling the trades again.
    matched_trades = lookup_join(
        with_quote_context(trades, context, DEFAULT_SERIES_KEY),
        keys,
        DEFAULT_SERIES_KEY,
        "inner",
    )
    output_columns = [*executions.columns, *ADDED_COLUMNS]
    return map_floating_columns(
        with_listing(matched_trades, refdata).select(
            *map(column_named, output_columns)
        ),
        null_positive_infinity,
    )


def with_quote_context(
    trades: DataFrame, context: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Join trades to the quote context on ``time`` and ``series_key``, and compute ``slippage``."""
    return lookup_join(trades, context, ["time", *series_key]).withColumn(
        "slippage", report_slippage()
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by instrument and venue, then trade time, then trade id."""
    return report.orderBy(*REPORT_ORDER)
