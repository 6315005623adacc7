"""Queries that train and evaluate the models on a directory of input tables.

Models and their holdout metrics are saved to ``output_dir``, or to a scratch directory if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fillgauge.models import (
    expected_slippage,
    liquidity,
    mid_moves,
    regimes,
    spread_forecast,
    unusual_fills,
)
from fillgauge.operators.joins import union_by_name
from fillgauge.plans.scoring import score_trades
from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.tables import Tables

# Default start of the holdout period; models train on earlier dates.
HELD_OUT_FROM = date(2024, 3, 7)


def expected_slippage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Return held-out trades with the slippage predicted from their venue, strategy, size and spread."""
    tables = Tables(spark, data_dir)
    model_dir = output_dir or create_scratch_folder(spark, "model")
    trades = score_trades(*tables.report_inputs)
    return expected_slippage.backtest(
        trades, tables.parent_orders, held_out_from, model_dir
    ).predictions


def next_mid_move_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Return held-out quotes with the predicted probability that the mid next moves up, and the actual outcome."""
    marketdata = Tables(spark, data_dir).marketdata
    return mid_moves.backtest(
        marketdata, held_out_from, output_dir or create_scratch_folder(spark, "model")
    ).predictions


def intraday_spread_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Return the forecast and actual spread per listing and half-hour bar in the holdout period."""
    marketdata = Tables(spark, data_dir).marketdata
    return spread_forecast.backtest(
        marketdata, held_out_from, output_dir or create_scratch_folder(spark, "model")
    ).predictions


def liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listings to four liquidity tiers so that execution quality can be compared across similar instruments."""
    return liquidity.assign_liquidity_tiers(Tables(spark, data_dir).marketdata)


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's market conditions and slippage in the fitted calm and stressed regimes."""
    tables = Tables(spark, data_dir)
    bars = regimes.build_regime_bars(tables.marketdata, tables.refdata)
    return regimes.slippage_by_regime(score_trades(*tables.report_inputs), bars)


def three_week_liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liquidity regimes including week 3, to show the cost of its stress periods on each venue."""
    tables = Tables(spark, data_dir)
    executions = union_by_name(tables.executions, tables.executions_week3)
    marketdata = union_by_name(tables.marketdata, tables.marketdata_week3)
    bars = regimes.build_regime_bars(marketdata, tables.refdata)
    return regimes.slippage_by_regime(
        score_trades(executions, marketdata, tables.refdata), bars
    )


def unusual_execution_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's executions by a combined anomaly score for price, size, timing and venue."""
    return unusual_fills.rank_unusual_fills(*Tables(spark, data_dir).report_inputs)
