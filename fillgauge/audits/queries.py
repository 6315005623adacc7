"""Entry points for running the data-quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.audits import inputs, market_states, matching, orders, tape_faults
from fillgauge.sources.tables import Tables


def trade_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all executions by outcome: scored, or the reason the report drops them or leaves them unscored."""
    return matching.count_match_outcomes(*Tables(spark, data_dir).report_inputs)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each instrument and venue pair as traded, quoted or both."""
    return matching.compute_key_coverage(*Tables(spark, data_dir).report_inputs)


def neighbour_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the report's previous- and next-second prices come from more than one second away."""
    return matching.count_neighbour_gaps(*Tables(spark, data_dir).report_inputs)


def refdata_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the reference data and measure the resulting join fan-out of trades and quotes."""
    return matching.compute_lookup_fanout(*Tables(spark, data_dir).report_inputs)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of the report's three inputs."""
    executions, marketdata, refdata = Tables(spark, data_dir).report_inputs
    return inputs.profile_columns(
        {"executions": executions, "marketdata": marketdata, "refdata": refdata}
    )


def misspelt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument, venue, phase and other codes that fail to match only due to case or leading/trailing spaces."""
    tables = Tables(spark, data_dir)
    table_names = [
        "executions",
        "marketdata",
        "refdata",
        "parent_orders",
        "trade_corrections",
    ]
    return inputs.find_malformed_codes(
        {name: getattr(tables, name) for name in table_names}
    )


def order_fill_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that do not reconcile with their fills, which makes their benchmarks unreliable."""
    tables = Tables(spark, data_dir)
    return orders.find_fill_breaks(tables.executions, tables.parent_orders)


def feed_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each venue's fill reporting latency, which determines how long a run must wait for late data."""
    return inputs.compute_feed_latency(Tables(spark, data_dir).execution_feed)


def quote_faults_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, one-sided, invalid-price, locked and crossed quotes per listing and day."""
    return tape_faults.count_daily_faults(Tables(spark, data_dir).marketdata)


def venue_quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes in each venue's quote feed and count the trades executed during them."""
    tables = Tables(spark, data_dir)
    return tape_faults.find_venue_outages(tables.marketdata, tables.executions)


def quote_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad ticks: quotes whose mid deviates by more than 3% from the listing's rolling median."""
    return tape_faults.spikes(Tables(spark, data_dir).marketdata)


def market_state_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's periods of continuous trading, auctions and halts."""
    return market_states.state_spells(Tables(spark, data_dir).marketdata)


def phase_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades booked as continuous while the market was in an auction or halt, and vice versa."""
    return market_states.find_phase_mismatches(*Tables(spark, data_dir).report_inputs)
