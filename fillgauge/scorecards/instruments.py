"""Slippage distributions and trends by instrument and venue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lag, lit, unix_date

from fillgauge.operators.joins import lookup_join
from fillgauge.operators.percentiles import exact_percentiles
from fillgauge.plans.scoring import (
    ISIN_VENUE_KEY,
    SCORE_TOLERANCE,
    filter_scored_trades,
)
from fillgauge.plans.trades import TRADE_IDENTITY
from fillgauge.scratch import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_slippage_percentiles(trades: DataFrame) -> DataFrame:
    """Compute the exact ``PERCENTILES`` of slippage per instrument and venue."""
    scores = materialize(
        filter_scored_trades(trades).select(*ISIN_VENUE_KEY, "slippage"), "scores"
    )
    return exact_percentiles(
        scores, ISIN_VENUE_KEY, "slippage", PERCENTILES, {"num_scored": lit(True)}
    )


def find_slippage_outliers(
    trades: DataFrame, iqr_multiplier: float = 1.5, min_trades: int = 20
) -> DataFrame:
    """Find trades with slippage more than ``iqr_multiplier`` IQRs outside the quartiles for their instrument and venue."""
    scores = materialize(
        filter_scored_trades(trades).select(*TRADE_IDENTITY, "slippage"), "scores"
    )
    quartiles = exact_percentiles(
        scores,
        ISIN_VENUE_KEY,
        "slippage",
        {"q1": 0.25, "q3": 0.75},
        {"size": lit(True)},
    )
    scores_with_quartiles = lookup_join(
        scores,
        quartiles.filter(col("size") >= min_trades).drop("size"),
        ISIN_VENUE_KEY,
        "inner",
    )
    q1 = col("q1")
    q3 = col("q3")
    slippage = col("slippage")
    return scores_with_quartiles.filter(
        greatest(q1 - slippage, slippage - q3)
        > iqr_multiplier * (q3 - q1) + SCORE_TOLERANCE
    )


def compute_rolling_trend(trades: DataFrame) -> DataFrame:
    """Compute daily mean slippage, the rolling mean over seven calendar days, and the change from the previous traded day."""
    daily_stats = (
        filter_scored_trades(trades)
        .groupBy(*ISIN_VENUE_KEY, "date")
        .agg(
            count("*").alias("num_scored"),
            avg("slippage").alias("mean_slippage"),
            F.sum("slippage").alias("total"),
        )
        .withColumn("day_number", unix_date("date"))
    )
    date_window = Window.partitionBy(*ISIN_VENUE_KEY).orderBy("day_number")
    rolling_window = date_window.rangeBetween(-6, 0)
    return daily_stats.withColumns(
        {
            "week_mean": F.sum("total").over(rolling_window)
            / F.sum("num_scored").over(rolling_window),
            "day_change": col("mean_slippage") - lag("mean_slippage").over(date_window),
        }
    ).drop("total", "day_number")
