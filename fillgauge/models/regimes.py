"""Detection of calm and stressed liquidity regimes per instrument, and slippage by regime.

Each bar's log spread, depth and volatility are converted to excesses over the baseline for its instrument
and time of day. A two-component Student's t mixture is then fitted to the excesses: calm bars are centred
on zero, and stressed bars on a shift that is estimated along with the mixture weight. The shift must at
least double the spread, so data without stress yields almost no stressed bars instead of being split
in half. Bars with few quotes are noisier, so they need a larger excess to be classified as stressed.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    median,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from fillgauge.functions.numbers import finite_or_null, sum_or_zero, weighted_mean
from fillgauge.functions.times import (
    MINUTE,
    calendar_date,
    floor_time,
    intraday_bucket_index,
)
from fillgauge.functions.trading import BASIS_POINTS, mid_price, spread_bps
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.plans.quotes import filter_valid_quotes, get_venue_quotes
from fillgauge.plans.scoring import ISIN_VENUE_KEY, clip_scores
from fillgauge.scratch import materialize

CALM = "calm"
STRESSED = "stressed"
UNQUOTED = "unquoted"

_BAR_KEY = [*ISIN_VENUE_KEY, "bar_start"]
# Bounds on each feature's log shift under stress: spread must widen, depth cannot rise and volatility cannot fall.
_SHIFT_RANGES = {
    "spread_bps": (math.log(2), math.inf),
    "depth": (-math.inf, 0.0),
    "volatility_bps": (0.0, math.inf),
}
_EXCESS_COLUMNS = [f"excess_{name}" for name in _SHIFT_RANGES]
# With fewer dates for a time slot, intraday seasonality cannot be distinguished from a stress period.
_MIN_PATTERN_DATES = 3
_DEGREES_OF_FREEDOM = 5
_MIN_DISPERSION = 0.1
_MAX_STEPS, _TOLERANCE = 20, 0.01


def _approx_median(value: Column) -> Column:
    """Approximate the median to about two decimal places, using a quantile sketch built per task."""
    return percentile_approx(F.round(value, 2), 0.5)


def _build_bars(
    marketdata: DataFrame, refdata: DataFrame, width: timedelta
) -> DataFrame:
    """Aggregate valid quotes into bars. Spread and depth use geometric means to limit the impact of a bad tick."""
    depth = col("best_bid_size").cast("double") + col("best_ask_size")
    quotes = get_venue_quotes(filter_valid_quotes(marketdata), refdata)
    return quotes.groupBy(
        *ISIN_VENUE_KEY, floor_time("event_timestamp", width).alias("bar_start")
    ).agg(
        count("*").alias("num_quotes"),
        expm1(avg(log1p(spread_bps()))).alias("spread_bps"),
        expm1(avg(log1p(depth))).alias("depth"),
        (BASIS_POINTS * stddev_samp(log(mid_price()))).alias("volatility_bps"),
    )


def _with_excesses(bars: DataFrame, width: timedelta) -> DataFrame:
    """Add the log features with the instrument's median and the intraday seasonality removed.

    An instrument has at most a few dozen bars a day, so the window partitions stay small.
    """
    log_features = {
        excess: finite_or_null(log1p(name))
        for excess, name in zip(_EXCESS_COLUMNS, _SHIFT_RANGES)
    }
    instrument_window = Window.partitionBy(*ISIN_VENUE_KEY)

    def centre(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: col(name) - median(name).over(instrument_window)
                for name in _EXCESS_COLUMNS
            }
        )

    centred = materialize(
        centre(
            bars.withColumns(
                {**log_features, "slot": intraday_bucket_index("bar_start", width)}
            )
        ),
        "bars",
    )
    slot_stats = centred.groupBy("slot").agg(
        struct(
            *[_approx_median(col(name)).alias(name) for name in _EXCESS_COLUMNS]
        ).alias("usual"),
        approx_count_distinct(calendar_date("bar_start")).alias("dates"),
    )
    seasonality = materialize(
        slot_stats.filter(col("dates") >= _MIN_PATTERN_DATES).drop("dates"), "pattern"
    )
    residuals = {
        name: col(name) - coalesce(col("usual")[name], lit(0.0))
        for name in _EXCESS_COLUMNS
    }
    return centre(
        lookup_join(centred, broadcast_if_small(seasonality), ["slot"])
        .withColumns(residuals)
        .drop("usual")
    )


def _with_dispersion(bars: DataFrame) -> DataFrame:
    """Add a robust scale estimate for each excess, computed over bars with a similar quote count."""
    binned = bars.withColumn("size_class", floor(log2("num_quotes")))
    scales = [
        greatest(1.5 * _approx_median(F.abs(name)), lit(_MIN_DISPERSION)).alias(name)
        for name in _EXCESS_COLUMNS
    ]
    scales_by_bin = materialize(
        binned.groupBy("size_class").agg(struct(*scales).alias("scatter")), "scatter"
    )
    return lookup_join(binned, broadcast_if_small(scales_by_bin), ["size_class"])


@dataclass(frozen=True)
class _Stress:
    """Parameters of the stressed component: its mixture weight (``share``) and the shift of each feature."""

    share: float
    shifts: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a bar is stressed. Null features do not affect the log odds."""

        def surprisal(name: str, location: float) -> Column:
            scaled_residual = (col(name) - location) / col("scatter")[name]
            return (
                (_DEGREES_OF_FREEDOM + 1)
                / 2
                * log1p(scaled_residual**2 / _DEGREES_OF_FREEDOM)
            )

        log_ratios = (
            surprisal(name, 0) - surprisal(name, shift)
            for name, shift in zip(_EXCESS_COLUMNS, self.shifts)
        )
        log_odds = sum(
            coalesce(log_ratio, lit(0.0)) for log_ratio in log_ratios
        ) + math.log(self.share / (1 - self.share))
        return 1 / (1 + exp(-log_odds))

    def refitted(self, bars: DataFrame) -> "_Stress":
        """Return the parameters after one expectation-maximisation step. Runs one aggregation and collects five values."""
        means = [weighted_mean(name, "stress") for name in _EXCESS_COLUMNS]
        weighted = bars.withColumn("stress", self.probability())
        total_weight, num_bars, *shifts = weighted.agg(
            sum_or_zero("stress"), count("*"), *means
        ).first()
        clipped_shifts = (
            min(max(shift or 0.0, low), high)
            for shift, (low, high) in zip(shifts, _SHIFT_RANGES.values())
        )
        return _Stress((total_weight + 0.1) / (num_bars + 1), tuple(clipped_shifts))


def _fit_stress_model(bars: DataFrame) -> _Stress:
    model = _Stress(share=0.05, shifts=(1.0, -0.5, 0.5))
    for _ in range(_MAX_STEPS):
        previous, model = model, model.refitted(bars)
        if (
            max(
                abs(math.log(model.share / previous.share)),
                math.dist(model.shifts, previous.shifts),
            )
            < _TOLERANCE
        ):
            break
    return model


def build_regime_bars(
    marketdata: DataFrame, refdata: DataFrame, width: timedelta = 30 * MINUTE
) -> DataFrame:
    """Build bars per instrument and venue from valid quotes, with ``stress_probability`` and ``regime``."""
    bars = _build_bars(marketdata, refdata, width)
    features = _with_dispersion(materialize(_with_excesses(bars, width), "bars"))
    scored = features.select(
        *bars.columns,
        _fit_stress_model(features).probability().alias("stress_probability"),
    )
    return scored.withColumn(
        "regime", when(col("stress_probability") > 0.5, STRESSED).otherwise(CALM)
    )


def slippage_by_regime(
    trades: DataFrame, bars: DataFrame, width: timedelta = 30 * MINUTE
) -> DataFrame:
    """Aggregate market conditions and clipped slippage by venue and regime, using bars from :func:`build_regime_bars`.

    Every trade scored against a book with a positive spread is counted once. If its bar has no valid quote,
    e.g. when it was scored against one-sided quotes or the next bar's first quote, its regime is ``unquoted``.
    """
    trade_stats = (
        clip_scores(trades)
        .groupBy(*ISIN_VENUE_KEY, floor_time("tradetime", width).alias("bar_start"))
        .agg(
            count("*").alias("trades"),
            F.sum("slippage").alias("total"),
            count_if(col("slippage") > 0).alias("improved"),
        )
    )
    return (
        bars.join(trade_stats, _BAR_KEY, "full")
        .groupBy("venue", coalesce("regime", lit(UNQUOTED)).alias("regime"))
        .agg(
            count("num_quotes").alias("num_bars"),
            *[
                expm1(avg(log1p(name))).alias(f"typical_{name}")
                for name in _SHIFT_RANGES
            ],
            sum_or_zero("trades").alias("num_scored"),
            (F.sum("total") / F.sum("trades")).alias("mean_slippage"),
            (F.sum("improved") / F.sum("trades")).alias("improved_share"),
        )
    )
