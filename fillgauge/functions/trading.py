"""Column expressions for execution quality: trade side, join key, mid price, spread and slippage."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, try_divide, when

from fillgauge.functions import ColumnOrName, as_column
from fillgauge.functions.numbers import finite_or_null, nan_to_null, weighted_mean

BUY = 1
SELL = 2
BASIS_POINTS = 10_000


def trade_side(quantity: ColumnOrName = "quantity") -> Column:
    """Return ``SELL`` for a negative quantity and ``BUY`` otherwise, including for zero or null."""
    return when(as_column(quantity) < 0, SELL).otherwise(BUY)


def instrument_venue_key(
    isin: ColumnOrName = "isin", venue: ColumnOrName = "venue"
) -> Column:
    """Build the join key for trades and quotes, such as ``QM0015943735_QZAL``; null if either part is null."""
    return concat(isin, lit("_"), venue)


def mid_price(bid: ColumnOrName = "best_bid", ask: ColumnOrName = "best_ask") -> Column:
    """Return the midpoint of the bid and ask, or null if it is NaN."""
    return nan_to_null((as_column(bid) + as_column(ask)) / 2)


def spread_bps(
    bid: ColumnOrName = "best_bid", ask: ColumnOrName = "best_ask"
) -> Column:
    """Return the quoted spread in basis points of the mid price."""
    bid, ask = as_column(bid), as_column(ask)
    return try_divide(2 * BASIS_POINTS * (ask - bid), ask + bid)


def change_bps(price: ColumnOrName, benchmark: ColumnOrName) -> Column:
    """Return the relative change from ``benchmark`` to ``price`` in basis points."""
    price = as_column(price)
    benchmark = as_column(benchmark)
    return try_divide(BASIS_POINTS * (price - benchmark), benchmark)


def _price_improvement(side: Column) -> Column:
    price = col("price")
    return when(side == SELL, price - col("best_bid")).otherwise(
        col("best_ask") - price
    )


def report_slippage() -> Column:
    """Compute the report's slippage score: price improvement as a fraction of the quoted spread.

    Higher is better: 0 for a buy at the ask or a sell at the bid, 0.5 at the mid and 1 at the opposite
    quote. With a zero spread, a price worse than the quote gives -Infinity and any other gives null.
    """
    improvement = _price_improvement(col("side"))
    spread = col("best_ask") - col("best_bid")
    return when((spread == 0) & (improvement < 0), -inf).otherwise(
        try_divide(improvement, spread)
    )


def finite_slippage() -> Column:
    """Compute the slippage score from a signed ``quantity``, with non-finite values set to null for safe averaging."""
    return finite_or_null(
        try_divide(_price_improvement(trade_side()), col("best_ask") - col("best_bid"))
    )


def volume() -> Column:
    """Aggregate: return the total shares traded across buys and sells."""
    return F.sum(F.abs("quantity"))


def turnover() -> Column:
    """Aggregate: return the total notional traded across buys and sells."""
    return F.sum(F.abs("quantity") * col("price"))


def average_price() -> Column:
    """Aggregate: return the volume-weighted average price (VWAP)."""
    return weighted_mean("price", F.abs("quantity"))
