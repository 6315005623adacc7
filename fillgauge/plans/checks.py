"""Data quality checks that fail a run, and diagnostic queries that list the violations."""

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fillgauge.errors import DuplicateTradesError, SchemaError
from fillgauge.functions.numbers import nan_to_null
from fillgauge.operators.columns import (
    column_named,
    map_floating_columns,
    filter_not_null,
)
from fillgauge.operators.joins import union_by_name
from fillgauge.sources.schemas import CONTINUOUS_TRADING

_MAX_ERROR_EXAMPLES = 5


def find_duplicate_ids(trades: DataFrame, *group_cols: str) -> DataFrame:
    """Return trade ids that are duplicated within a ``group_cols`` group. Multiple null ids count as duplicates."""
    return (
        trades.groupBy(*group_cols, "trade_id")
        .agg(count("*").alias("num_rows"))
        .filter(col("num_rows") > 1)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``num_copies``, treating NaN as null."""
    grouped = map_floating_columns(df, nan_to_null).groupBy(
        *map(column_named, df.columns)
    )
    return grouped.agg(count("*").alias("num_copies"))


def find_duplicate_rows(trades: DataFrame) -> DataFrame:
    """Rows that occur more than once with identical values."""
    return count_row_occurrences(trades).filter(col("num_copies") > 1)


def uniqueness_by_phase(df: DataFrame) -> DataFrame:
    """Return each phase's row count, its number of exact duplicates and whether all its rows are unique."""
    num_duplicates = F.sum(col("num_copies") - 1)
    by_phase = count_row_occurrences(filter_not_null(df, "phase")).groupBy("phase")
    return by_phase.agg(
        F.sum("num_copies").alias("num_rows"),
        num_duplicates.alias("num_repeats"),
        (num_duplicates == 0).alias("passes"),
    )


def find_duplicate_ids_by_source(executions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the duplicate ids that would fail a run of each phase, in both the booked trades and the raw feed."""

    def select_ids(source: str, df: DataFrame) -> DataFrame:
        return filter_not_null(df, "phase").select(
            lit(source).alias("source"), "phase", "trade_id"
        )

    duplicates = find_duplicate_ids(
        union_by_name(
            select_ids("executions", executions), select_ids("execution_feed", feed)
        ),
        "source",
        "phase",
    )
    return duplicates.withColumn(
        "blocks_default_run", col("phase") == CONTINUOUS_TRADING
    )


def require_unique_trades(trades: DataFrame) -> None:
    """Raise if a trade id or an entire row is duplicated. Duplicate rows share an id, so one pass detects both."""
    examples = [
        row.trade_id for row in find_duplicate_ids(trades).take(_MAX_ERROR_EXAMPLES)
    ]
    if examples:
        raise DuplicateTradesError(
            f"Trade ids occur more than once, among them {examples}"
        )


def require_same_time_type(executions: DataFrame, marketdata: DataFrame) -> None:
    """Raise if only one input is timezone-aware; Spark would silently interpret the other in the session time zone."""
    trade_type = dict(executions.dtypes)["tradetime"]
    quote_type = dict(marketdata.dtypes)["event_timestamp"]
    if trade_type != quote_type:
        raise SchemaError(
            f"Trade times are {trade_type} but quote times are {quote_type}"
        )


def time_coverage(executions: DataFrame, marketdata: DataFrame) -> DataFrame:
    """Return the earliest and latest timestamp and the null timestamp count, for trades and for quotes."""
    require_same_time_type(executions, marketdata)

    def compute_coverage(source: str, df: DataFrame, time_col: str) -> DataFrame:
        return df.agg(
            lit(source).alias("source"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            count_if(col(time_col).isNull()).alias("num_untimed"),
        )

    return union_by_name(
        compute_coverage("executions", executions, "tradetime"),
        compute_coverage("marketdata", marketdata, "event_timestamp"),
    )


def require_no_column_conflicts(
    executions: DataFrame, reserved_names: Container[str]
) -> None:
    """Raise if ``executions`` already has a column that the job would add."""
    conflicts = [name for name in executions.columns if name.lower() in reserved_names]
    if conflicts:
        raise SchemaError(
            f"Rename these execution columns, which the report adds itself: {', '.join(conflicts)}"
        )
