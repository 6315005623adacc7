"""Approximate distinct counts for any period, merged from daily sketches to avoid rescanning the executions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from fillgauge.functions.numbers import sum_or_zero
from fillgauge.functions.times import calendar_date
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import union_by_name
from fillgauge.sources.stored import KeyedTable

SKETCH_COLUMNS = {"trades": "trade_id", "orders": "order_id", "instruments": "isin"}

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def get_summary_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the daily summary table under ``base_dir``. Writes upsert on venue and date."""
    return KeyedTable(spark, f"{base_dir}/daily_summaries", key=["venue", "date"])


def build_daily_summaries(executions: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of trade IDs, order IDs and instruments per venue and date."""
    sketches = [
        hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    ]
    grouped = filter_not_null(executions, "venue", "tradetime").groupBy(
        "venue", calendar_date("tradetime").alias("date")
    )
    return grouped.agg(count("*").alias("num_rows"), *sketches)


def estimate_profile(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per venue and date, per venue and overall. Filter ``summaries`` to select a period."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCH_COLUMNS
    ]
    num_rows = sum_or_zero("num_rows").alias("num_rows")
    grouping_sets = (["venue", "date"], ["venue"], [])
    return union_by_name(
        *[
            summaries.groupBy(*group_cols).agg(num_rows, *estimates)
            for group_cols in grouping_sets
        ]
    )
