"""Streaming tables built from quotes. State size grows with listings and time, not with the number of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, window

from fillgauge.functions.trading import mid_price, spread_bps
from fillgauge.operators.joins import union_by_name
from fillgauge.plans.quotes import get_latest_quotes, filter_valid_quotes
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable
from fillgauge.streaming.pruning import covering_ranges, minute_number, overlaps
from fillgauge.streaming.runtime import (
    StreamingTable,
    StreamOutput,
    start_upsert_stream,
)


def maintain_latest_quotes(
    marketdata: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Maintain the latest valid quote per listing by event time, so a late quote never overwrites a newer one."""
    latest = get_latest_quotes(
        filter_valid_quotes(marketdata), ["listing_id"]
    ).withColumnRenamed("quote_time", "event_timestamp")
    table = KeyedTable(
        marketdata.sparkSession, f"{output.folder}/latest_quotes", ["listing_id"]
    )
    return start_upsert_stream(
        latest.withColumn("mid_price", mid_price()), table, output
    )


def maintain_wide_spread_alerts(
    marketdata: DataFrame,
    output: StreamOutput,
    threshold_bps: float = 30,
    min_quotes: int = 5,
) -> StreamingTable:
    """Maintain an alert for each listing and five-minute sliding window whose mean spread exceeds the threshold.

    An alert is deleted when late quotes bring the mean back within the threshold. Tombstones are written
    only for windows that have an existing alert.
    """
    windows = (
        filter_valid_quotes(marketdata)
        .groupBy(
            "listing_id",
            window("event_timestamp", "5 minutes", "1 minute").start.alias(
                "window_start"
            ),
        )
        .agg(count("*").alias("num_quotes"), avg(spread_bps()).alias("mean_spread_bps"))
    )
    keys = ["window_start", "listing_id"]
    table = KeyedTable(
        marketdata.sparkSession,
        f"{output.folder}/wide_spread_alerts",
        keys,
        sort_by=["minute"],
    )

    def build_alert_changes(updates: DataFrame) -> DataFrame:
        is_narrow = col("mean_spread_bps") <= threshold_bps
        flagged = updates.withColumns(
            {DELETED_COLUMN: is_narrow, "minute": minute_number("window_start")}
        )
        wide_df = flagged.filter(~col(DELETED_COLUMN))
        narrow_df = flagged.filter(DELETED_COLUMN)
        if not table.exists():
            return wide_df
        stale_df = table.read(
            overlaps(covering_ranges(narrow_df, "minute"), "minute"),
            among=narrow_df.select(*keys),
        )
        return union_by_name(wide_df, stale_df.withColumn(DELETED_COLUMN, lit(True)))

    stream = start_upsert_stream(
        windows.filter(col("num_quotes") >= min_quotes),
        table,
        output,
        build_alert_changes,
    )
    return StreamingTable(stream.query, lambda: stream.read().drop("minute"))
