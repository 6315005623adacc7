"""Reproducible stratified sampling of trades for manual best-execution review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from fillgauge.functions.times import calendar_date
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.ranking import top_n_per_group
from fillgauge.plans.trades import TRADE_IDENTITY, filter_by_phase

_STRATUM_COLUMNS = ["venue", "date"]


def stratified_sample(
    executions: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` distinct continuous trades per venue and date, with a sampling ``weight``.

    Selecting the trades with the lowest seeded hashes makes the result independent of row order and task retries.
    """
    candidates = (
        filter_not_null(filter_by_phase(executions), *TRADE_IDENTITY)
        .select(*TRADE_IDENTITY)
        .distinct()
    )
    candidates = candidates.withColumn("date", calendar_date("tradetime"))
    sampling_hash = xxhash64(lit(seed), *TRADE_IDENTITY)
    sampled = top_n_per_group(
        candidates, _STRATUM_COLUMNS, [sampling_hash, *TRADE_IDENTITY], rows_per_stratum
    )
    stratum_sizes = candidates.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(rows_per_stratum))
    return sampled.join(stratum_sizes, _STRATUM_COLUMNS).select(
        *candidates.columns, "stratum_size", weight.alias("weight")
    )
