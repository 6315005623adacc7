"""Order-level benchmarks: arrival price shortfall and interval TWAP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, when

from fillgauge.functions.times import calendar_date
from fillgauge.functions.trading import average_price, change_bps, mid_price, volume
from fillgauge.operators.asof import asof_join
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.graphs import find_roots
from fillgauge.operators.joins import lookup_join
from fillgauge.operators.time_weighted import with_time_weighted_mean
from fillgauge.plans.quotes import build_quote_timeline
from fillgauge.plans.scoring import ISIN_VENUE_KEY
from fillgauge.plans.trades import filter_valid_fills
from fillgauge.scratch import materialize


def aggregate_fills_by_order(executions: DataFrame) -> DataFrame:
    """Compute each order's fill count, filled quantity, average price and last fill time across all phases."""
    return (
        filter_not_null(filter_valid_fills(executions), "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("num_fills"),
            volume().alias("filled_quantity"),
            average_price().alias("average_price"),
            F.max("tradetime").alias("last_fill_time"),
        )
    )


def compute_shortfall(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    parent_orders: DataFrame,
) -> DataFrame:
    """Compute each order's fill rate and shortfall in basis points against the latest same-day mid at arrival."""
    orders_with_quote = asof_join(
        parent_orders.filter(col("order_quantity") != 0).withColumn(
            "date", calendar_date("arrival_time")
        ),
        build_quote_timeline(marketdata, refdata, parent_orders).withColumn(
            "date", calendar_date("quote_time")
        ),
        [*ISIN_VENUE_KEY, "date"],
        at="arrival_time",
        event_time="quote_time",
    )
    orders_with_fills = orders_with_quote.join(
        aggregate_fills_by_order(executions), "order_id", "left"
    ).fillna({"filled_quantity": 0})
    return orders_with_fills.select(
        "order_id",
        mid_price().alias("arrival_mid"),
        "filled_quantity",
        (col("filled_quantity") / F.abs("order_quantity")).alias("fill_rate"),
        "average_price",
        (signum("order_quantity") * change_bps("average_price", mid_price())).alias(
            "shortfall_bps"
        ),
    )


def compute_twap_benchmark(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    parent_orders: DataFrame,
) -> DataFrame:
    """Compare each order's average price with the time-weighted mid from its arrival to its last fill."""
    orders_with_fills = (
        parent_orders.join(aggregate_fills_by_order(executions), "order_id")
        .filter(col("last_fill_time") > col("arrival_time"))
        .select(
            "order_id",
            *ISIN_VENUE_KEY,
            "arrival_time",
            "last_fill_time",
            "order_quantity",
            "average_price"
        )
    )
    mids = build_quote_timeline(marketdata, refdata, parent_orders).select(
        *ISIN_VENUE_KEY, col("quote_time").alias("time"), mid_price().alias("value")
    )
    orders_with_twap = with_time_weighted_mean(
        materialize(orders_with_fills, "orders"),
        mids,
        ISIN_VENUE_KEY,
        start="arrival_time",
        end="last_fill_time",
        name="twap",
    )
    cost = when(col("order_quantity") < 0, -1).otherwise(1) * change_bps(
        "average_price", "twap"
    )
    return orders_with_twap.select(
        "order_id", "average_price", "twap", cost.alias("cost_bps")
    )


def find_root_orders(parent_orders: DataFrame) -> DataFrame:
    """Resolve each order to the root of its replacement chain, or null if the chain leads into a cycle."""
    edges = parent_orders.select(
        col("order_id").alias("node"), col("replaces_order_id").alias("parent")
    )
    arrival_times = parent_orders.select(
        col("order_id").alias("root"), col("arrival_time").alias("root_arrival_time")
    )
    return lookup_join(find_roots(edges), arrival_times, ["root"]).select(
        col("node").alias("order_id"),
        col("root").alias("root_order_id"),
        "root_arrival_time",
        "depth",
    )


def compute_chain_shortfall(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    parent_orders: DataFrame,
) -> DataFrame:
    """Apply :func:`compute_shortfall` to each root order, including the fills of all its replacements.

    Replacing an order resets its arrival price, which would otherwise hide the delay cost.
    """
    root_mapping = find_root_orders(parent_orders)
    root_orders = parent_orders.join(
        root_mapping.filter(col("depth") == 0), "order_id", "left_semi"
    )
    chain_fills = lookup_join(
        executions, root_mapping, ["order_id"], "inner"
    ).withColumn("order_id", col("root_order_id"))
    return compute_shortfall(
        chain_fills, marketdata, refdata, root_orders
    ).withColumnRenamed("order_id", "root_order_id")
