"""Entry points that run each streaming job over the files currently available in an input directory.

Given the ``output_dir`` of an earlier run, a job resumes from its checkpoint and processes only new files.
Without one, it starts from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.schemas import (
    EXECUTION_FEED,
    EXECUTIONS,
    MARKETDATA,
    TableSchema,
)
from fillgauge.sources.tables import Tables, table_path
from fillgauge.streaming import book, bursts, fills, quotes, slippage
from fillgauge.streaming.runtime import StreamOutput, read_stream


def _stream(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    return read_stream(spark, table_path(data_dir, schema), schema)


def _resolve_output(spark: SparkSession, output_dir: str | None) -> StreamOutput:
    return StreamOutput(output_dir or create_scratch_folder(spark, "stream"))


def stream_second_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the best bid and ask per instrument, venue and second from the quote stream."""
    marketdata = _stream(spark, data_dir, MARKETDATA)
    refdata = Tables(spark, data_dir).refdata
    return book.maintain_second_book(
        marketdata, refdata, _resolve_output(spark, output_dir)
    ).finish()


def stream_latest_quote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid quote per listing. A late-arriving quote never overwrites a newer one."""
    marketdata = _stream(spark, data_dir, MARKETDATA)
    return quotes.maintain_latest_quotes(
        marketdata, _resolve_output(spark, output_dir)
    ).finish()


def stream_wide_spread_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for listings with a wide mean spread over a five-minute sliding window."""
    marketdata = _stream(spark, data_dir, MARKETDATA)
    return quotes.maintain_wide_spread_alerts(
        marketdata, _resolve_output(spark, output_dir)
    ).finish()


def stream_trade_slippage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trade slippage against the quote stream, recomputing it when late quotes arrive."""
    executions = _stream(spark, data_dir, EXECUTIONS)
    marketdata = _stream(spark, data_dir, MARKETDATA)
    refdata = Tables(spark, data_dir).refdata
    return slippage.maintain_trade_scores(
        executions, marketdata, refdata, _resolve_output(spark, output_dir)
    ).finish()


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate venue messages, regardless of how often or how late they are resent."""
    feed = _stream(spark, data_dir, EXECUTION_FEED)
    return fills.pass_on_distinct_messages(
        feed, _resolve_output(spark, output_dir)
    ).finish()


def stream_venue_day_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily trade counts and volumes per venue as fills are booked."""
    executions = _stream(spark, data_dir, EXECUTIONS)
    return fills.maintain_venue_day_counts(
        executions, _resolve_output(spark, output_dir)
    ).finish()


def stream_order_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the filled quantity, fill price and status of each order as its fills arrive."""
    executions = _stream(spark, data_dir, EXECUTIONS)
    orders = Tables(spark, data_dir).parent_orders
    return fills.maintain_order_progress(
        executions, orders, _resolve_output(spark, output_dir)
    ).finish()


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group streaming fills into trading bursts per instrument and venue."""
    executions = _stream(spark, data_dir, EXECUTIONS)
    return bursts.maintain_trade_bursts(
        executions, _resolve_output(spark, output_dir)
    ).finish()
