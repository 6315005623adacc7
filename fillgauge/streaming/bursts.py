"""Sessionization of trades into bursts per instrument and venue, updated as late fills arrive.

Spark's session windows either drop late rows or rewrite every session in every batch. The stored table
holds the state instead, and each micro-batch recomputes only the bursts affected by its fills.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from fillgauge.functions.times import SECOND, calendar_date, time_bucket_index
from fillgauge.functions.trading import turnover, volume
from fillgauge.operators.joins import union_by_name
from fillgauge.plans.scoring import ISIN_VENUE_KEY
from fillgauge.plans.trades import filter_priced_trades
from fillgauge.scratch import cached
from fillgauge.sources.stored import DELETED_COLUMN, MAX_VERSIONS, KeyedTable
from fillgauge.streaming.pruning import (
    covering_ranges,
    minute_to_date,
    minute_number,
    overlaps,
)
from fillgauge.streaming.runtime import StreamingTable, StreamOutput, start

# Extending a burst gives it a new key, so a row never moves out of its end-date partition.
_BURST_KEY_COLUMNS = ["end_time", "start_time", *ISIN_VENUE_KEY]
_SUM_COLUMNS = ["num_trades", "net_quantity", "volume", "turnover"]


def _preaggregate_trades(trades: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate trades into ``max_gap``-wide buckets before sorting. Trades in a bucket always share a burst."""
    buckets = trades.groupBy(
        *ISIN_VENUE_KEY, time_bucket_index("tradetime", max_gap).alias("cell")
    )
    return buckets.agg(
        F.min("tradetime").alias("start_time"),
        F.max("tradetime").alias("end_time"),
        count("*").alias("num_trades"),
        F.sum("quantity").alias("net_quantity"),
        volume().alias("volume"),
        turnover().alias("turnover"),
    ).drop("cell")


def _pruning_columns() -> dict[str, Column]:
    """Return the date and minute columns used to prune reads of stored bursts."""
    minute_columns = {
        "first_minute": minute_number("start_time"),
        "last_minute": minute_number("end_time"),
    }
    return {"date": calendar_date("end_time"), **minute_columns}


def _read_nearby_bursts(
    partial_bursts: DataFrame, table: KeyedTable, max_gap: timedelta
) -> DataFrame:
    """Read stored bursts for the batch's instruments and venues that overlap its minutes, padded by ``max_gap``."""
    padded_start = col("start_time") - lit(max_gap)
    padded_end = col("end_time") + lit(max_gap)
    minute_ranges = covering_ranges(
        partial_bursts,
        explode(sequence(minute_number(padded_start), minute_number(padded_end))),
    )
    is_nearby = overlaps(minute_ranges, "first_minute", "last_minute")
    if minute_ranges:
        is_nearby &= col("date") >= minute_to_date(minute_ranges[0][0])
    return table.read(
        is_nearby, among=partial_bursts.select(*ISIN_VENUE_KEY).distinct()
    ).select(*partial_bursts.columns)


def _compute_burst_changes(
    partial_bursts: DataFrame, table: KeyedTable, max_gap: timedelta
) -> DataFrame:
    """Return upserts for bursts that contain new trades, and tombstones for the stored bursts they replace."""
    intervals = partial_bursts.withColumn("is_new", lit(True))
    if table.exists():
        intervals = union_by_name(
            intervals,
            _read_nearby_bursts(partial_bursts, table, max_gap).withColumn(
                "is_new", lit(False)
            ),
        )
    window = Window.partitionBy(*ISIN_VENUE_KEY).orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    affected_intervals = (
        intervals.withColumn(
            "opens", col("start_time") > max_previous_end + lit(max_gap)
        )
        .withColumn("burst", count_if("opens").over(window))
        .withColumn(
            "is_touched",
            F.max("is_new").over(Window.partitionBy(*ISIN_VENUE_KEY, "burst")),
        )
        .filter("is_touched")
    )
    merged_bursts = affected_intervals.groupBy(*ISIN_VENUE_KEY, "burst").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    replaced_bursts = affected_intervals.filter("not is_new").select(
        *partial_bursts.columns
    )
    return union_by_name(
        merged_bursts.drop("burst").withColumn(DELETED_COLUMN, lit(False)),
        replaced_bursts.withColumn(DELETED_COLUMN, lit(True)),
    )


def maintain_trade_bursts(
    executions: DataFrame, output: StreamOutput, max_gap: timedelta = 30 * SECOND
) -> StreamingTable:
    """Start a stream that maintains one row per burst of priced continuous-trading fills with no gap over ``max_gap``."""
    spark = executions.sparkSession
    table = KeyedTable(
        spark,
        f"{output.folder}/trade_bursts",
        _BURST_KEY_COLUMNS,
        partition_by=["date"],
        sort_by=["last_minute"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            with cached(_preaggregate_trades(batch_df, max_gap)) as partial_bursts:
                changes = _compute_burst_changes(
                    partial_bursts, table, max_gap
                ).withColumns(_pruning_columns())
                table.add(changes.hint("rebalance", "date"), batch_id)
        table.compact(MAX_VERSIONS)

    def read_bursts() -> DataFrame:
        bursts = table.read().withColumn(
            "average_price", col("turnover") / col("volume")
        )
        return bursts.drop("volume", "turnover", *_pruning_columns())

    trades = filter_priced_trades(executions).select(
        *ISIN_VENUE_KEY, "tradetime", "quantity", "price"
    )
    return StreamingTable(
        start(spark, trades.writeStream.foreachBatch(process_batch), output),
        read_bursts,
    )
