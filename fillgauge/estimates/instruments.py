"""Baseline slippage and price impact per instrument and venue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, signum, sqrt

from fillgauge.functions.numbers import is_finite_positive
from fillgauge.functions.trading import change_bps
from fillgauge.operators.clipping import sigma_clip
from fillgauge.plans.scoring import (
    ISIN_VENUE_KEY,
    SCORE_TOLERANCE,
    filter_scored_trades,
    shifted_mids,
    build_traded_book,
    with_book,
)
from fillgauge.plans.trades import filter_by_phase
from fillgauge.scratch import materialize


def compute_slippage_norms(trades: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the slippage mean and standard deviation of scored ``trades`` after iterative sigma clipping."""
    scores = materialize(
        filter_scored_trades(trades).select(*ISIN_VENUE_KEY, "slippage"), "scores"
    )
    stats = sigma_clip(
        scores, ISIN_VENUE_KEY, "slippage", sigmas=sigmas, slack=SCORE_TOLERANCE
    )
    return stats.withColumnsRenamed(
        {"num_rows": "num_scored", "mean": "mean_slippage", "deviation": "sd_slippage"}
    )


def fit_price_impact(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    min_trades: int = 10,
) -> DataFrame:
    """Fit a least-squares regression of the mid-price change on the square root of trade size.

    The change is measured from one second before the trade to one second after, in basis points signed by trade side.
    """
    trades = filter_by_phase(executions).filter(col("quantity") != 0)
    offsets = {"before": -1, "after": 1}
    mids = shifted_mids(
        build_traded_book(trades, marketdata, refdata, offsets=offsets.values()),
        offsets,
    )
    valid_mids = mids.filter(is_finite_positive("before") & is_finite_positive("after"))
    trades = with_book(trades, valid_mids, how="inner")
    sqrt_size = sqrt(F.abs("quantity"))
    impact_bps = signum("quantity") * change_bps("after", "before")
    fits = trades.groupBy(*ISIN_VENUE_KEY).agg(
        count("*").alias("num_trades"),
        regr_slope(impact_bps, sqrt_size).alias("slope"),
        regr_intercept(impact_bps, sqrt_size).alias("intercept"),
        (F.min(sqrt_size) < F.max(sqrt_size)).alias("sizes_vary"),
    )
    return fits.filter((col("num_trades") >= min_trades) & col("sizes_vary")).drop(
        "sizes_vary"
    )
