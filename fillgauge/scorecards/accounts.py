"""Execution quality and venue usage by account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, grouping_id, lit

from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.ranking import top_n_per_group
from fillgauge.plans.scoring import filter_scored_trades

# Aggregation levels of the account/strategy cube, indexed by Spark's grouping id.
ROLLUP_LEVELS = ["account_strategy", "account", "strategy", "total"]


def slippage_rollup(trades: DataFrame, parent_orders: DataFrame) -> DataFrame:
    """Compute mean slippage per account and strategy with subtotals. ``level`` distinguishes subtotals from null keys."""
    order_lookup = parent_orders.select("order_id", "account_id", "strategy")
    per_account_strategy = (
        lookup_join(filter_scored_trades(trades), order_lookup, ["order_id"])
        .groupBy("account_id", "strategy")
        .agg(count("*").alias("trades"), F.sum("slippage").alias("total"))
    )
    cube = per_account_strategy.cube("account_id", "strategy").agg(
        get(lit(ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
        F.sum("trades").alias("num_scored"),
        (F.sum("total") / F.sum("trades")).alias("mean_slippage"),
    )
    return cube.select("level", "account_id", "strategy", "num_scored", "mean_slippage")


def top_venues(
    executions: DataFrame, parent_orders: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each account's top venues by fill count, with their share of the account's total fills."""
    per_order = (
        filter_not_null(executions, "order_id", "venue")
        .groupBy("order_id", "venue")
        .agg(count("*").alias("fills"))
    )
    accounts = filter_not_null(parent_orders, "account_id").select(
        "order_id", "account_id"
    )
    per_venue = (
        per_order.join(accounts, "order_id")
        .groupBy("account_id", "venue")
        .agg(F.sum("fills").alias("num_fills"), count("*").alias("num_orders"))
        .withColumn(
            "fill_share",
            col("num_fills")
            / F.sum("num_fills").over(Window.partitionBy("account_id")),
        )
    )
    ranked = top_n_per_group(
        per_venue, ["account_id"], [desc("num_fills"), "venue"], limit
    )
    return ranked.select(
        "account_id", "place", "venue", "num_fills", "num_orders", "fill_share"
    )
