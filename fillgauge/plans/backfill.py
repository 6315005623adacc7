"""Resumable, day-by-day backfill of the date-partitioned report table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillgauge.functions.times import calendar_date, date_literal, round_time
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import union_by_name
from fillgauge.plans.book import best_prices
from fillgauge.plans.quotes import PRICE_COLUMN_RENAMES, filter_by_market_state
from fillgauge.plans.report import execution_quality_report
from fillgauge.scratch import materialize, release
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable

log = logging.getLogger(__name__)


def daily_report_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the report table, partitioned by date. Writing a date overwrites only that date's rows."""
    return KeyedTable(
        spark, f"{output_dir}/daily_report", key=["date"], partition_by=["date"]
    )


def get_completed_dates(table: KeyedTable) -> set[date]:
    """Return the completed dates, including those whose report is empty."""
    if not table.exists():
        return set()
    return {
        row.date
        for row in table.read_with_deleted()
        .filter(DELETED_COLUMN)
        .select("date")
        .collect()
    }


def _filter_date_range(
    df: DataFrame, time_col: str, first_date: date | None, last_date: date | None
) -> DataFrame:
    df = filter_not_null(df, time_col)
    if first_date:
        df = df.filter(calendar_date(time_col) >= date_literal(first_date))
    return (
        df.filter(calendar_date(time_col) <= date_literal(last_date))
        if last_date
        else df
    )


def filter_by_dates(df: DataFrame, time_col: str, dates: list[date]) -> DataFrame:
    """Keep rows whose ``time_col`` is on one of the sorted ``dates``. The date range is pushed down to the Parquet scan."""
    return _filter_date_range(df, time_col, dates[0], dates[-1]).filter(
        calendar_date(time_col).isin(*map(date_literal, dates))
    )


def _downsample_to_seconds(marketdata: DataFrame) -> DataFrame:
    """Downsample to the best continuous-trading prices per listing, date and second. Daily reports are unaffected."""
    time_col = "event_timestamp"
    time_keys = [
        calendar_date(time_col).alias("date"),
        round_time(time_col).alias("second"),
    ]
    grouped = filter_by_market_state(marketdata).groupBy(
        "listing_id", "primary_mic", "market_state", *time_keys
    )
    downsampled = grouped.agg(F.min(time_col).alias(time_col), *best_prices()).drop(
        "second"
    )
    return downsampled.withColumnsRenamed(
        {alias: name for name, alias in PRICE_COLUMN_RENAMES.items()}
    )


def backfill_report(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    table: KeyedTable,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    redo: bool = False,
    dates_per_scan: int = 20,
) -> list[date]:
    """Write the report for each trading date in a range (all dates by default) and return the dates processed.

    Each date is computed only from its own trades and quotes. Completed dates are skipped unless
    ``redo`` is set, in which case they are overwritten.

    Up to ``dates_per_scan`` dates share one market data scan, but each is committed separately, so an
    interruption loses at most one. Each date is written with a tombstone, which deletes its previous rows
    even if the new report is empty and also marks the date as complete.
    """
    spark = executions.sparkSession
    trade_dates = _filter_date_range(
        executions, "tradetime", first_date, last_date
    ).select(calendar_date("tradetime").alias("date"))
    requested = {row.date for row in trade_dates.distinct().collect()}
    completed = {
        day
        for day in get_completed_dates(table)
        if (first_date or day) <= day <= (last_date or day)
    }
    pending = sorted(requested | completed if redo else requested - completed)

    if not pending and not table.exists():
        table.replace(
            execution_quality_report(executions, marketdata, refdata).limit(0)
        )
    for start in range(0, len(pending), dates_per_scan):
        batch_dates = pending[start : start + dates_per_scan]
        batch_quotes = materialize(
            _downsample_to_seconds(
                filter_by_dates(marketdata, "event_timestamp", batch_dates)
            ),
            "tape",
            ["date"],
        )
        for day in batch_dates:
            quotes = batch_quotes.filter(col("date") == date_literal(day))
            report = execution_quality_report(
                filter_by_dates(executions, "tradetime", [day]), quotes, refdata
            )
            tombstone = spark.range(1, numPartitions=1).select(
                date_literal(day).alias("date"), lit(True).alias(DELETED_COLUMN)
            )
            table.add(
                union_by_name(report.withColumn(DELETED_COLUMN, lit(False)), tombstone)
            )
            log.info("Stored the report of %s", day)
        release(batch_quotes)
    return pending
