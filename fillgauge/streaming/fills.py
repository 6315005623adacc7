"""Streaming tables built from venue execution reports and booked fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from fillgauge.benchmarks.orders import aggregate_fills_by_order
from fillgauge.functions.numbers import nan_to_null, sum_or_zero
from fillgauge.functions.times import calendar_date
from fillgauge.loads.feed import REPORTED_COLUMNS
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import broadcast_if_small
from fillgauge.sources.schemas import CONTINUOUS_TRADING
from fillgauge.sources.stored import KeyedTable, AtomicParquetTable
from fillgauge.streaming.pruning import covering_ranges, overlaps
from fillgauge.streaming.runtime import (
    StreamingTable,
    StreamOutput,
    start_upsert_stream,
)


def pass_on_distinct_messages(feed: DataFrame, output: StreamOutput) -> StreamingTable:
    """Deduplicate venue messages, ignoring ``received_at``, and append each once however late it is resent.

    Uses an aggregation rather than ``dropDuplicates``, which would shuffle every duplicate of a message
    to one task. A message is new if it has only appeared in the current batch.
    """
    messages = feed.select("trade_id", *REPORTED_COLUMNS).withColumn(
        "price", nan_to_null("price")
    )
    grouped = messages.withColumn("batch_time", current_timestamp()).groupBy(
        *messages.columns
    )
    new_df = (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_upsert_stream(
        new_df,
        AtomicParquetTable(feed.sparkSession, f"{output.folder}/messages"),
        output,
    )


def maintain_venue_day_counts(
    executions: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Maintain trade counts, continuous trade counts, and shares bought and sold per venue and day."""
    quantity = col("quantity")
    counts = (
        filter_not_null(executions, "venue", "tradetime")
        .groupBy("venue", calendar_date("tradetime").alias("date"))
        .agg(
            count("trade_id").alias("num_trades"),
            count_if(col("phase") == CONTINUOUS_TRADING).alias("num_continuous"),
            sum_or_zero(when(quantity > 0, quantity)).alias("bought"),
            sum_or_zero(when(quantity < 0, -quantity)).alias("sold"),
        )
    )
    table = KeyedTable(
        executions.sparkSession, f"{output.folder}/venue_day_counts", ["venue", "date"]
    )
    return start_upsert_stream(counts, table, output)


def maintain_order_progress(
    executions: DataFrame, parent_orders: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Maintain the filled quantity, fill price and status of each order.

    Each batch scans only the id ranges of ``parent_orders`` that contain its orders, and shuffles only
    those orders. The scan is cheap if the files are sorted by order id.
    """
    filled = col("filled_quantity")
    ordered = F.abs("order_quantity")
    status = (
        when(filled < ordered, "partial")
        .when(filled == ordered, "filled")
        .when(filled > ordered, "overfilled")
    )

    def with_status(updates: DataFrame) -> DataFrame:
        pruned_orders = parent_orders.filter(
            overlaps(covering_ranges(updates, "order_id"), "order_id")
        )
        orders = pruned_orders.join(
            broadcast_if_small(updates.select("order_id")), "order_id", "left_semi"
        )
        joined = updates.join(
            orders.select("order_id", "order_quantity"), "order_id", "left"
        )
        return joined.withColumn("status", status.otherwise("unknown")).drop(
            "order_quantity"
        )

    table = KeyedTable(
        executions.sparkSession, f"{output.folder}/order_progress", ["order_id"]
    )
    return start_upsert_stream(
        aggregate_fills_by_order(executions), table, output, with_status
    )
