"""Reconciliation of fills against their parent orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, signum, struct

from fillgauge.functions.trading import volume
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.plans.trades import filter_valid_fills


def find_fill_breaks(executions: DataFrame, parent_orders: DataFrame) -> DataFrame:
    """Return one row per order id that is unknown, overfilled, or has an early, wrong-instrument or wrong-side fill."""
    order_struct = struct("isin", "arrival_time", "order_quantity")
    orders = parent_orders.select("order_id", order_struct.alias("order"))
    fills = lookup_join(
        filter_not_null(filter_valid_fills(executions), "order_id"),
        orders,
        ["order_id"],
    )

    order_quantity = col("order.order_quantity")
    break_metrics = {
        "num_without_order": count_if(col("order").isNull()),
        "num_other_instrument": count_if(col("isin") != col("order.isin")),
        "num_other_side": count_if(signum("quantity") * signum(order_quantity) < 0),
        "num_before_arrival": count_if(col("tradetime") < col("order.arrival_time")),
        "excess_quantity": greatest(volume() - F.max(F.abs(order_quantity)), lit(0)),
    }
    order_metrics = fills.groupBy("order_id").agg(
        count("*").alias("num_fills"),
        *[metric.alias(name) for name, metric in break_metrics.items()]
    )
    return order_metrics.filter(greatest(*break_metrics) > 0)
