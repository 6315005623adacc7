"""Input data profiles to review before a run."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, upper, when

from fillgauge.functions.numbers import nan_to_null, sum_or_zero
from fillgauge.functions.times import MILLISECOND, MINUTE, calendar_date, micros_between
from fillgauge.loads.feed import parse_messages
from fillgauge.operators.columns import (
    column_named,
    map_floating_columns,
    filter_not_null,
)
from fillgauge.operators.joins import union_by_name
from fillgauge.operators.percentiles import exact_percentiles

# String columns that the jobs compare by exact match.
CODE_COLUMNS = [
    "isin",
    "venue",
    "primary_mic",
    "phase",
    "market_state",
    "strategy",
    "correction_type",
    "currency",
]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, missing count (null or NaN) and exact distinct count for each column of each table.

    Each column is aggregated separately. It is read from Parquet only once either way, and each shuffled
    row then holds a single value instead of a field for every column.
    """

    def profile_column(table_name: str, df: DataFrame, column_name: str) -> DataFrame:
        value_counts = df.groupBy(column_named(column_name).alias("value")).agg(
            count("*").alias("copies")
        )
        return value_counts.agg(
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            sum_or_zero("copies").alias("num_rows"),
            sum_or_zero(when(col("value").isNull(), col("copies"))).alias(
                "num_missing"
            ),
            count("value").alias("num_distinct"),
        )

    cleaned = {
        name: map_floating_columns(df, nan_to_null) for name, df in tables.items()
    }
    return union_by_name(
        *[
            profile_column(name, df, column)
            for name, df in cleaned.items()
            for column in df.columns
        ]
    )


def find_malformed_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find codes that fail to match only because of case or leading/trailing spaces, with affected row counts.

    ``num_clean_rows`` counts the rows that already use the normalized code in the same column. If it is
    positive, the code can safely be corrected at the source.
    """

    def unpivot_codes(table_name: str, df: DataFrame) -> DataFrame:
        columns = [name for name in CODE_COLUMNS if name in df.columns]
        return df.unpivot([], columns, "column_name", "code").withColumn(
            "table_name", lit(table_name)
        )

    code_counts = (
        filter_not_null(
            union_by_name(*[unpivot_codes(name, df) for name, df in tables.items()]),
            "code",
        )
        .groupBy("table_name", "column_name", "code")
        .agg(upper(trim("code")).alias("clean_code"), count("*").alias("num_rows"))
    )
    is_clean = col("code") == col("clean_code")
    code_window = Window.partitionBy("table_name", "column_name", "clean_code")
    num_clean_rows = F.sum(when(is_clean, col("num_rows")).otherwise(0)).over(
        code_window
    )
    return code_counts.withColumn("num_clean_rows", num_clean_rows).filter(~is_clean)


def compute_feed_latency(
    feed: DataFrame, late_threshold: timedelta = MINUTE
) -> DataFrame:
    """Compute total and late message counts and median, p99 and maximum latency per venue and day."""
    latencies = filter_not_null(parse_messages(feed), "tradetime").select(
        "venue",
        calendar_date("tradetime").alias("date"),
        (micros_between("tradetime", "received_at") / 1000).alias("delay_ms"),
    )
    return exact_percentiles(
        latencies,
        ["venue", "date"],
        "delay_ms",
        {"median_ms": 0.5, "p99_ms": 0.99, "max_ms": 1.0},
        counts={
            "num_messages": lit(True),
            "num_late": col("delay_ms") > late_threshold / MILLISECOND,
        },
    )
