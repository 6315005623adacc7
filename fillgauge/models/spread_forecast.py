"""Half-hourly spread forecast: a per-listing level multiplied by a shared intraday seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    percentile_approx,
)

from fillgauge.functions.times import MINUTE, floor_time, intraday_bucket_index
from fillgauge.functions.trading import spread_bps
from fillgauge.models.holdout import BacktestResult, report, split_by_date
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.plans.quotes import filter_valid_quotes
from fillgauge.scratch import materialize

BAR_WIDTH = 30 * MINUTE

# Pseudo-count that shrinks the seasonal effect towards zero for time slots with few bars.
_PRIOR_BARS = 3


def build_spread_bars(marketdata: DataFrame) -> DataFrame:
    """Compute the unweighted mean spread, ``actual_bps``, per listing and half-hour with valid quotes."""
    bars = filter_valid_quotes(marketdata).groupBy(
        "listing_id", floor_time("event_timestamp", BAR_WIDTH).alias("bar_start")
    )
    return bars.agg(avg(spread_bps()).alias("actual_bps"))


def forecast(history: DataFrame, target_bars: DataFrame) -> DataFrame:
    """Add ``predicted_bps`` for each ``listing_id`` and ``bar_start`` in ``target_bars``, fitting only on ``history``.

    On a log scale, the seasonality is each half-hour's mean deviation from the listing mean, and a
    listing's level is the median of its seasonally adjusted bars. Listings without history fall back
    to the global mean. A listing has at most 48 bars a day, so its history fits in one task.
    """
    slot = intraday_bucket_index("bar_start", BAR_WIDTH)
    log_spreads = history.withColumns({"slot": slot, "log_spread": log1p("actual_bps")})
    seasonality = (
        log_spreads.withColumn(
            "excess",
            col("log_spread")
            - avg("log_spread").over(Window.partitionBy("listing_id")),
        )
        .groupBy("slot")
        .agg((F.sum("excess") / (count("*") + _PRIOR_BARS)).alias("pattern"))
    )
    seasonality = broadcast_if_small(materialize(seasonality, "pattern"))
    levels = (
        lookup_join(log_spreads, seasonality, ["slot"])
        .groupBy("listing_id")
        .agg(median(col("log_spread") - col("pattern")).alias("level"))
    )
    joined = lookup_join(
        lookup_join(target_bars.withColumn("slot", slot), seasonality, ["slot"]),
        levels,
        ["listing_id"],
    )
    level = coalesce("level", log_spreads.agg(avg("log_spread")).scalar(), lit(0.0))
    predicted = greatest(expm1(level + coalesce("pattern", lit(0.0))), lit(0.0))
    return joined.select(*target_bars.columns, predicted.alias("predicted_bps"))


def backtest(
    marketdata: DataFrame, held_out_from: date, model_dir: str
) -> BacktestResult:
    """Forecast the held-out bars and compare the mean absolute error with a training-median baseline."""
    history, held_out = split_by_date(
        materialize(build_spread_bars(marketdata), "bars"), "bar_start", held_out_from
    )
    predictions = materialize(forecast(history, held_out), "forecast")
    metrics = predictions.withColumn(
        "baseline", history.agg(percentile_approx("actual_bps", 0.5)).scalar()
    ).agg(
        count("*").alias("num_held_out"),
        avg(F.abs(col("actual_bps") - col("predicted_bps"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("actual_bps") - col("baseline"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return report(predictions, metrics.first().asDict(), model_dir)
