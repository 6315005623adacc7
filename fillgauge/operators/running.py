"""Row numbering and forward filling over keys that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fillgauge.operators.joins import lookup_join
from fillgauge.operators.nearby import SLICE
from fillgauge.scratch import materialize


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size, for series that do not partition well by time.

    The range boundaries come from a sample, so the result is materialized to keep them stable downstream.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(SLICE, spark_partition_id()),
        "slices",
    )


def number_and_forward_fill(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, and forward-fill nulls in ``fill_cols``.

    Each slice is processed independently and then adjusted using a summary of the key's preceding slices.
    """
    sort_key = struct(*order)
    slice_summaries = sliced.groupBy(SLICE, *keys).agg(
        count("*").alias("_rows"),
        *[
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in fill_cols
        ],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_state = slice_summaries.select(
        SLICE,
        *keys,
        coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias("_rows_before"),
        *[
            last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in fill_cols
        ],
    )
    running_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = {
        name: coalesce(
            last(name, ignorenulls=True).over(running_window), f"_carried_{name}"
        )
        for name in fill_cols
    }
    return (
        lookup_join(sliced, prior_state, [SLICE, *keys])
        .withColumns(
            {
                "position": col("_rows_before") + row_number().over(running_window),
                **filled,
            }
        )
        .select(*sliced.columns, "position")
    )
