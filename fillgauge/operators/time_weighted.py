"""Time-weighted mean of a step function over many intervals, without a range join.

The area under the function is accumulated once per key, and an interval's area is the difference
between its endpoints. That difference can be tiny relative to the totals, so areas use exact decimals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from fillgauge.functions import ColumnOrName
from fillgauge.functions.times import micros_between
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.operators.nearby import SLICE, with_time_slice
from fillgauge.scratch import materialize

# Running totals: the area; the residual area from values beyond the decimal's range or precision; and the
# number of microseconds during which a value was defined.
_TOTAL_COLUMNS = ("area", "leftover_area", "covered")


def with_time_weighted_mean(
    intervals: DataFrame,
    steps: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the time-weighted mean of ``value`` from ``start`` to ``end``.

    ``steps`` must have one row per non-null key and time; each ``value`` applies from its ``time`` until the
    next step. Time before a key's first step is excluded, and the mean is null if no time remains.
    """
    endpoints = filter_not_null(
        intervals.select(*keys, explode(array(start, end)).alias("time")), *keys, "time"
    ).distinct()
    totals = _accumulate_across_slices(
        materialize(_accumulate_within_slices(endpoints, steps, keys), "areas"), keys
    )
    for endpoint in (start, end):
        endpoint_totals = totals.select(
            *keys,
            col("time").alias(endpoint),
            struct(*_TOTAL_COLUMNS).alias(f"_at_{endpoint}"),
        )
        intervals = lookup_join(intervals, endpoint_totals, [endpoint, *keys])

    def delta(total: str) -> Column:
        return (col(f"_at_{end}")[total] - col(f"_at_{start}")[total]).cast("double")

    mean = try_divide(delta("area") + delta("leftover_area"), delta("covered"))
    return intervals.withColumn(name, mean).drop(f"_at_{start}", f"_at_{end}")


def _step_contributions(step: Column, end_time: ColumnOrName) -> dict[str, Column]:
    """Return a step's contribution to each total up to ``end_time``, or 0 if the step is null."""
    micros = micros_between(step["time"], end_time)
    value = coalesce(
        step["value"].try_cast("decimal(20, 13)"), lit(0).cast("decimal(20, 13)")
    )
    amounts = (
        value * micros.cast("decimal(18, 0)"),
        (step["value"] - value) * micros,
        micros,
    )
    return {
        total: coalesce(amount, lit(0))
        for total, amount in zip(_TOTAL_COLUMNS, amounts)
    }


def _accumulate_within_slices(
    endpoints: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute running totals from each slice's first step, keeping interval endpoints and each slice's last row."""
    is_step = col("value").isNotNull()
    step = when(is_step, struct("time", "value"))
    slice_window = Window.partitionBy(SLICE, *keys).orderBy("time", "is_end")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    timeline = with_time_slice(union_by_name(steps, endpoints), "time").withColumn(
        "is_end", ~is_step
    )
    annotated = timeline.withColumns(
        {
            "previous_step": last(step, ignorenulls=True).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "first_step_time": F.min(when(is_step, col("time"))).over(running_window),
            "closes_slice": lead("time").over(slice_window).isNull(),
        }
    )
    contributions = _step_contributions(when(is_step, col("previous_step")), "time")
    return (
        annotated.withColumns(
            {
                total: F.sum(contributions[total]).over(running_window)
                for total in _TOTAL_COLUMNS
            }
        )
        .filter(col("is_end") | col("closes_slice"))
        .withColumn("step", coalesce(step, "previous_step"))
        .drop("previous_step", "value")
    )


def _accumulate_across_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running totals from each key's first step to every interval endpoint. The window reads one row per slice."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = df.filter("closes_slice").withColumn(
        "carried", last("step", ignorenulls=True).over(preceding_window)
    )
    carryover = _step_contributions(col("carried"), "first_step_time")
    prior_totals = {
        f"{total}_before": coalesce(
            F.sum(carryover[total] + col(total)).over(preceding_window), lit(0)
        )
        for total in _TOTAL_COLUMNS
    }
    slice_offsets = slices.withColumns(prior_totals).select(
        SLICE, *keys, "carried", *prior_totals
    )

    remainder = _step_contributions(coalesce("step", "carried"), "time")
    totals = {
        total: col(f"{total}_before")
        + (carryover[total] + col(total))
        + remainder[total]
        for total in _TOTAL_COLUMNS
    }
    return (
        df.filter("is_end")
        .join(slice_offsets, [SLICE, *keys])
        .withColumns(totals)
        .select(*keys, "time", *_TOTAL_COLUMNS)
    )
