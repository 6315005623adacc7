"""Execution profiling and run statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from fillgauge.functions.numbers import sum_or_zero
from fillgauge.functions.times import calendar_date
from fillgauge.functions.trading import instrument_venue_key
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import union_by_name, with_totals
from fillgauge.plans.quotes import filter_by_market_state, get_quoted_keys
from fillgauge.plans.trades import filter_by_phase
from fillgauge.sources.schemas import CONTINUOUS_TRADING

SUMMARY_ORDER = ["venue", "date"]


def execution_totals(executions: DataFrame) -> DataFrame:
    """Return a single row with exact distinct counts of trade ids and venues."""
    return executions.agg(
        count_distinct("trade_id").alias("num_executions"),
        count_distinct("venue").alias("num_venues"),
    )


def venue_day_counts(executions: DataFrame) -> DataFrame:
    """Count non-null trade ids per venue and date. Includes duplicates, so the sum can exceed the distinct count."""
    grouped = filter_not_null(executions, "venue", "tradetime").groupBy(
        "venue", calendar_date("tradetime").alias("date")
    )
    return grouped.agg(count("trade_id").alias("num_trades"))


def profile_executions(executions: DataFrame) -> DataFrame:
    """Return trade counts grouped and sorted by venue and date, with table-level totals on every row."""
    return with_totals(
        venue_day_counts(executions), execution_totals(executions)
    ).orderBy(*SUMMARY_ORDER)


def count_phase_executions(
    executions: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Return a single row with the number of executions in ``phase``."""
    return filter_by_phase(executions, phase).agg(count("*").alias("num_continuous"))


def get_traded_keys(trades: DataFrame) -> DataFrame:
    """Return the distinct non-null ``isin_venue`` keys of ``trades``."""
    return (
        filter_not_null(trades, "isin", "venue")
        .select(instrument_venue_key().alias("isin_venue"))
        .distinct()
    )


def compute_run_counts(
    executions: DataFrame, phase: str = CONTINUOUS_TRADING
) -> DataFrame:
    """Count executions in a single pass by venue, date and, for trades in ``phase``, ``isin_venue``."""
    is_in_phase = col("phase") == phase
    key = when(is_in_phase, instrument_venue_key()).alias("isin_venue")
    grouped = executions.groupBy("venue", calendar_date("tradetime").alias("date"), key)
    return grouped.agg(
        count("trade_id").alias("num_trades"),
        count_if(is_in_phase).alias("num_continuous"),
    )


def summarize_run_counts(counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_run_counts` into sorted :func:`venue_day_counts`."""
    grouped = filter_not_null(counts, *SUMMARY_ORDER).groupBy(*SUMMARY_ORDER)
    return grouped.agg(F.sum("num_trades").alias("num_trades")).orderBy(*SUMMARY_ORDER)


def compute_statistics_from_counts(
    executions: DataFrame, counts: DataFrame, quoted_keys: DataFrame
) -> DataFrame:
    """Build the :func:`run_statistics` row from :func:`compute_run_counts` output and ``quoted_keys``."""
    by_key = union_by_name(
        counts, quoted_keys.withColumn("is_quoted", lit(True))
    ).groupBy("isin_venue")
    match_counts = by_key.agg(
        F.max("is_quoted").alias("is_quoted"), F.sum("num_continuous").alias("trades")
    ).agg(
        sum_or_zero("trades").alias("num_continuous"),
        count_if(col("is_quoted") & (col("trades") > 0)).alias("matched_keys"),
        count("is_quoted").alias("quoted_keys"),
    )
    stats = union_by_name(execution_totals(executions), match_counts)
    return stats.agg(*[F.max(name).alias(name) for name in stats.columns])


def run_statistics(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    phase: str = CONTINUOUS_TRADING,
) -> DataFrame:
    """Return a single row with counts of executions, venues, trades in ``phase``, and matched and quoted keys."""
    quoted_keys = get_quoted_keys(
        filter_by_market_state(marketdata), refdata, ["isin_venue"]
    )
    return compute_statistics_from_counts(
        executions, compute_run_counts(executions, phase), quoted_keys
    )
