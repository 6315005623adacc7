"""Execution quality by venue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    call_function,
    col,
    count,
    lit,
    when,
)

from fillgauge.functions.numbers import fraction_where, weighted_mean
from fillgauge.functions.times import MINUTE, intraday_bucket_index
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.percentiles import exact_percentiles
from fillgauge.operators.ranking import count_smaller, top_n_per_group
from fillgauge.plans.scoring import filter_scored_trades
from fillgauge.scratch import materialize


def _share_of_venue(count_column: str) -> Column:
    return col(count_column) / F.sum(count_column).over(Window.partitionBy("venue"))


def _improved_share() -> Column:
    return fraction_where(col("slippage") > 0).alias("improved_share")


def build_daily_scorecard(trades: DataFrame) -> DataFrame:
    """Compute mean and size-weighted slippage and the price improvement rate per venue, day and side."""
    return trades.groupBy("venue", "date", "side").agg(
        count("*").alias("num_trades"),
        count("slippage").alias("num_scored"),
        avg("slippage").alias("mean_slippage"),
        weighted_mean("slippage", F.abs("quantity")).alias("weighted_slippage"),
        _improved_share(),
    )


def compute_spread_band_shares(trades: DataFrame) -> DataFrame:
    """Compute the share of each venue's trades priced outside, at or inside the quoted spread."""
    slippage = col("slippage")
    band = (
        when(slippage.isNull(), "unscored")
        .when(col("best_ask") < col("best_bid"), "crossed")
        .when(slippage < 0, "worse_than_quote")
        .when(slippage == 0, "at_quote")
        .when(slippage < 1, "inside_spread")
        .when(slippage == 1, "at_own_side")
        .otherwise("beyond_own_side")
    )
    band_counts = trades.groupBy("venue", band.alias("band")).agg(
        count("*").alias("num_trades")
    )
    return band_counts.withColumn("share", _share_of_venue("num_trades"))


def worst_trades(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the lowest-scoring trades per venue and day. Crossed books are excluded because they invert the score."""
    uncrossed_trades = filter_scored_trades(trades).filter(
        col("best_ask") > col("best_bid")
    )
    order_by = ["slippage", "tradetime", asc_nulls_last("trade_id"), "isin"]
    worst_trades = top_n_per_group(uncrossed_trades, ["venue", "date"], order_by, limit)
    return worst_trades.select(
        "venue", "date", "place", "trade_id", "isin", "tradetime", "slippage"
    )


def build_intraday_profile(trades: DataFrame) -> DataFrame:
    """Compute trading activity and median slippage per venue and 30-minute bucket, across all dates."""
    bucketed_trades = filter_scored_trades(trades).select(
        "venue",
        intraday_bucket_index("tradetime", 30 * MINUTE).alias("slot"),
        "slippage",
    )
    medians = exact_percentiles(
        materialize(bucketed_trades, "scores"),
        ["venue", "slot"],
        "slippage",
        {"median_slippage": 0.5},
        counts={"num_scored": lit(True)},
    )
    share = _share_of_venue("num_scored").alias("share")
    return medians.select("venue", "slot", "num_scored", share, "median_slippage")


def summarize_by_size_decile(trades: DataFrame) -> DataFrame:
    """Aggregate slippage by venue and per-instrument trade size decile. Equal sizes share a decile."""
    sized_trades = (
        filter_scored_trades(trades)
        .filter(col("quantity") != 0)
        .withColumn("size", F.abs("quantity"))
    )
    sized_trades = materialize(
        sized_trades.select("isin", "venue", "size", "slippage"), "scores"
    )
    decile = (
        1 + call_function("div", 10 * col("num_smaller"), col("group_size"))
    ).cast("int")
    decile_lookup = count_smaller(sized_trades, ["isin"], "size").select(
        "isin", "size", decile.alias("decile")
    )
    return (
        lookup_join(sized_trades, decile_lookup, ["size", "isin"])
        .groupBy("venue", "decile")
        .agg(
            count("*").alias("num_scored"),
            avg("slippage").alias("mean_slippage"),
            _improved_share(),
        )
    )
