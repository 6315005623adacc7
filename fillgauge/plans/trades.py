"""Filter trades and enrich them with date, side, listing data and join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fillgauge.functions.numbers import is_finite_positive, nan_to_null
from fillgauge.functions.times import calendar_date, round_time
from fillgauge.functions.trading import instrument_venue_key, trade_side
from fillgauge.operators.columns import map_floating_columns, filter_not_null
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.plans.checks import require_no_column_conflicts, require_unique_trades
from fillgauge.sources.schemas import CONTINUOUS_TRADING

TRADE_IDENTITY = ["trade_id", "isin", "venue", "tradetime"]
LISTING_COLUMNS = ["primary_ticker", "primary_mic"]


def filter_by_phase(
    executions: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Filter executions by trading phase. The match is case- and whitespace-sensitive."""
    return executions.filter(col("phase") == phase)


def filter_valid_fills(executions: DataFrame) -> DataFrame:
    """Keep executions with a non-null trade time, a non-zero quantity and a finite, positive price."""
    return filter_not_null(executions, "tradetime").filter(
        (col("quantity") != 0) & is_finite_positive("price")
    )


def filter_priced_trades(
    executions: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Keep valid fills in ``phase`` with a non-null instrument and venue."""
    return filter_not_null(
        filter_valid_fills(filter_by_phase(executions, phase)), "isin", "venue"
    )


def with_date_and_side(trades: DataFrame) -> DataFrame:
    """Add ``date``, derived from the unrounded trade time, and ``side``."""
    return trades.withColumns(
        {"date": calendar_date("tradetime"), "side": trade_side()}
    )


def get_keyed_trades(
    executions: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Return trades in ``phase`` with date, side and the quote join keys ``time`` and ``isin_venue``."""
    trades = with_date_and_side(filter_by_phase(executions, phase))
    return trades.withColumns(
        {"time": round_time("tradetime"), "isin_venue": instrument_venue_key()}
    )


def listing_lookup(refdata: DataFrame) -> DataFrame:
    """Select the listing columns joined to trades by ``isin``."""
    return refdata.select("isin", *LISTING_COLUMNS)


def with_listing(trades: DataFrame, refdata: DataFrame) -> DataFrame:
    """Left join listings on ``isin``, giving one row per trade and listing. Unmatched trades get nulls."""
    require_no_column_conflicts(trades, LISTING_COLUMNS)
    return lookup_join(trades, broadcast_if_small(listing_lookup(refdata)), ["isin"])


def prepare_trades(
    executions: DataFrame, refdata: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Enrich trades in ``phase`` with date, side and listing data. Raises eagerly on duplicate trades."""
    require_no_column_conflicts(executions, ["date", "side", *LISTING_COLUMNS])
    trades = filter_by_phase(executions, phase)
    require_unique_trades(trades)
    return with_listing(
        with_date_and_side(map_floating_columns(trades, nan_to_null)), refdata
    )
