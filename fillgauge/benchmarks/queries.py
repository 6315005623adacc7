"""Entry points for running the benchmarks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.benchmarks import daily, orders, prevailing, second_book, timing
from fillgauge.sources.tables import Tables


def prevailing_quote_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade against the prevailing quote, avoiding the look-ahead bias of one-second rounding."""
    return prevailing.compute_prevailing_slippage(
        *Tables(spark, data_dir).report_inputs
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's mid-price markouts at 1, 5, 60 and 300 seconds."""
    return prevailing.compute_markouts(*Tables(spark, data_dir).report_inputs)


def quote_range_around_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes within five seconds of each trade and compare the trade price with their range."""
    return prevailing.compute_quote_ranges(*Tables(spark, data_dir).report_inputs)


def trade_throughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades executed while another venue quoted a better price for the same instrument."""
    return prevailing.trade_throughs(*Tables(spark, data_dir).report_inputs)


def off_primary_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trades on unquoted venues, which the report drops, against the instrument's quotes on other venues."""
    return second_book.compute_off_primary_slippage(
        *Tables(spark, data_dir).report_inputs
    )


def spread_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the effective spread into realised spread and one-second price impact."""
    return second_book.spread_decomposition(*Tables(spark, data_dir).report_inputs)


def liquidity_taking_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count liquidity-taking and liquidity-providing fills per venue and day."""
    return second_book.compute_liquidity_split(*Tables(spark, data_dir).report_inputs)


def daily_vwap_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each venue's average buy and sell prices with the instrument's daily VWAP."""
    return daily.compute_vwap_benchmark(Tables(spark, data_dir).executions)


def closing_auction_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing auction fills, which the report excludes, with the last continuous-trading mid."""
    return daily.closing_auction_deviation(*Tables(spark, data_dir).report_inputs)


def order_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's fill rate and shortfall against the arrival mid."""
    tables = Tables(spark, data_dir)
    return orders.compute_shortfall(*tables.report_inputs, tables.parent_orders)


def order_twap_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's average price with the time-weighted mid over its lifetime."""
    tables = Tables(spark, data_dir)
    return orders.compute_twap_benchmark(*tables.report_inputs, tables.parent_orders)


def order_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to the root of its replacement chain, so costs can be measured from the first arrival."""
    return orders.find_root_orders(Tables(spark, data_dir).parent_orders)


def order_chain_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and shortfall of each replacement chain, measured from the first arrival."""
    tables = Tables(spark, data_dir)
    return orders.compute_chain_shortfall(*tables.report_inputs, tables.parent_orders)


def look_ahead_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-venue bias from the report's one-second rounding, relative to the prevailing quote."""
    return timing.compute_look_ahead_bias(*Tables(spark, data_dir).report_inputs)


def clock_offset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade-to-quote clock skew as the offset that puts the most trades inside the spread."""
    return timing.clock_offset_scan(*Tables(spark, data_dir).report_inputs)


def bucket_width_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how match rate, crossed books and slippage change with bucket widths other than one second."""
    return timing.bucket_width_sensitivity(*Tables(spark, data_dir).report_inputs)
