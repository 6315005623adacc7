"""Run-length encoding of long time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    struct,
    when,
)

from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.operators.nearby import SLICE, with_time_slice
from fillgauge.scratch import materialize
from fillgauge.session import rows_per_task, task_count

# Columns that must be updated when a run continues into later slices.
_RUN_EXTENT_COLUMNS = ["last_time", "next_time", "weight"]
_SIZING_SAMPLE_FRACTION = 0.01


def merge_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Aggregate by key, ``time_col`` and ``value_cols``, partitioned so that :func:`collapse_runs` need not reshuffle.

    ``agg_expr`` must be aliased to its input column's name and support partial aggregation, like sum or min.

    The partition count scales with the row count, estimated from a sample. Slices too large for one task
    are pre-aggregated map-side, so that large numbers of duplicates are never shuffled to a single task.
    """
    spark = df.sparkSession
    slice_keys = [SLICE, *keys]
    sliced, skew_threshold = with_time_slice(
        df, time_col
    ), _SIZING_SAMPLE_FRACTION * rows_per_task(spark)

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*slice_keys, time_col, *value_cols).agg(agg_expr)

    sample = sliced.select(*slice_keys).sample(_SIZING_SAMPLE_FRACTION, seed=0)
    slice_sizes = materialize(
        sample.groupBy(*slice_keys).agg(count("*").alias("_rows")), "slice-sizes"
    )
    sample_size, max_slice_size = (
        size or 0 for size in slice_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    if max_slice_size > skew_threshold:
        # Safe to broadcast: there are fewer skewed slices than tasks.
        skewed_slices = broadcast(slice_sizes.filter(col("_rows") > skew_threshold))
        skewed_rows, other_rows = (
            lookup_join(sliced, skewed_slices, slice_keys, how)
            for how in ("left_semi", "left_anti")
        )
        sliced = union_by_name(other_rows, aggregate(skewed_rows))
    return aggregate(
        sliced.repartition(
            task_count(spark, sample_size / _SIZING_SAMPLE_FRACTION), *slice_keys
        )
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` (null-safe) into one row, per non-null key.

    Rows are ordered by ``time_col`` and then ``value_cols``. They must be unique on those columns and have a
    ``weight``. The result has the keys, a 1-based ``run_number``, the values, ``first_time``,
    ``last_time``, ``next_time`` (the start of the next run) and the summed ``weight``.
    Prepare long series with :func:`merge_by_slice` to keep the tasks small.

    Runs are first computed within each time slice. Only a slice's first and last partial runs go through a
    window over the whole key, which finds the runs that span slices and how many runs precede each slice.
    """
    sliced = df if SLICE in df.columns else with_time_slice(df, time_col)
    partial_runs = materialize(
        _collapse_runs_within_slices(sliced, keys, time_col, value_cols), "runs"
    )
    joined = partial_runs.join(
        materialize(
            _summarize_slice_boundaries(partial_runs, keys, value_cols), "runs"
        ),
        [SLICE, *keys],
    )
    extent = when(col("_closes_slice"), col("_closing")).otherwise(
        struct(*_RUN_EXTENT_COLUMNS)
    )
    return joined.filter((col("_piece") > 1) | ~col("_carries_on")).select(
        *keys,
        (col("_runs_before") + col("_piece")).alias("run_number"),
        *value_cols,
        "first_time",
        *[extent[name].alias(name) for name in _RUN_EXTENT_COLUMNS],
    )


def _collapse_runs_within_slices(
    sliced: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the runs within each slice, numbered from 1. Each run is represented by its last row."""
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(time_col, *value_cols)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    value = struct(*value_cols)
    flagged = sliced.withColumns(
        {
            "_starts": ~value.eqNullSafe(lag(value).over(slice_window)),
            "_ends": ~value.eqNullSafe(lead(value).over(slice_window)),
            "next_time": lead(time_col).over(slice_window),
            "_total": F.sum("weight").over(running_window),
        }
    )
    is_run_start = col("_starts")
    running_total = col("_total")
    total_before_run = last(
        when(is_run_start, running_total - col("weight")), ignorenulls=True
    ).over(running_window)
    accumulated = flagged.withColumns(
        {
            "_piece": count_if(is_run_start).over(running_window),
            "_closes_slice": col("next_time").isNull(),
            "first_time": F.max(when(is_run_start, col(time_col))).over(running_window),
            "last_time": col(time_col),
            "weight": running_total - total_before_run,
        }
    )
    return accumulated.filter("_ends").select(
        SLICE,
        *keys,
        "_piece",
        "_closes_slice",
        *value_cols,
        "first_time",
        *_RUN_EXTENT_COLUMNS,
    )


def _summarize_slice_boundaries(
    partial_runs: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return, per slice, whether it continues an earlier run, its run number offset and the extent of its last run."""
    local_run_number = col("_piece")
    value = struct(*value_cols)
    key_window = Window.partitionBy(*keys).orderBy(SLICE, local_run_number)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    full_run_window = key_window.partitionBy(*keys, "_run").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    boundary_runs = partial_runs.filter(
        (local_run_number == 1) | col("_closes_slice")
    ).withColumns(
        {
            "_continues": when(
                local_run_number == 1, value.eqNullSafe(lag(value).over(key_window))
            ),
            "next_time": coalesce("next_time", lead("first_time").over(key_window)),
        }
    )
    num_new_runs = (
        when(local_run_number > 1, local_run_number - 1)
        .when(col("_continues"), 0)
        .otherwise(1)
    )
    numbered = boundary_runs.withColumns(
        {
            "_run": F.sum(num_new_runs).over(running_window),
            "_carries_on": last("_continues", ignorenulls=True).over(running_window),
        }
    )
    extent = struct(
        last("last_time").over(full_run_window).alias("last_time"),
        last("next_time").over(full_run_window).alias("next_time"),
        F.sum("weight").over(full_run_window).alias("weight"),
    )
    last_runs = numbered.withColumn("_closing", extent).filter("_closes_slice")
    return last_runs.select(
        SLICE,
        *keys,
        "_carries_on",
        (col("_run") - local_run_number).alias("_runs_before"),
        "_closing",
    )
