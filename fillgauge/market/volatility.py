"""Volatility from five-minute mid-price returns, excluding overnight returns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from fillgauge.functions.times import MINUTE
from fillgauge.market.bars import compute_bar_returns
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.smoothing import with_ewma

BAR_WIDTH = 5 * MINUTE


def _compute_intraday_returns(marketdata: DataFrame, bar_width: timedelta) -> DataFrame:
    returns = filter_not_null(
        compute_bar_returns(marketdata, bar_width, within=["listing_id", "date"]),
        "bar_return",
    )
    return returns.withColumn("squared", col("bar_return") * col("bar_return"))


def compute_realised_volatility(
    marketdata: DataFrame, bar_width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute realised volatility (not annualised) and the maximum absolute return per listing and day."""
    return (
        _compute_intraday_returns(marketdata, bar_width)
        .groupBy("listing_id", "date")
        .agg(
            count("*").alias("num_returns"),
            sqrt(F.sum("squared")).alias("volatility"),
            F.max(F.abs("bar_return")).alias("largest_move"),
        )
    )


def compute_ewma_volatility(
    marketdata: DataFrame, decay: float = 0.94, bar_width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute the square root of the EWMA of squared returns per listing and bar, without resetting between days."""
    smoothed = with_ewma(
        _compute_intraday_returns(marketdata, bar_width),
        ["listing_id"],
        order="bar_start",
        value="squared",
        decay=decay,
    )
    return smoothed.select(
        "listing_id", "bar_start", "bar_return", sqrt("smoothed").alias("volatility")
    )
