"""As-of joins: match each probe row to the latest event with the same key at or before its timestamp.

Probes and events are unioned and sorted within time slices, so a hot key is spread over as many tasks
as it has slices and no candidate row pairs are generated. Each slice is first seeded with the latest
event from before its start.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from fillgauge.functions import ColumnOrName, as_column
from fillgauge.functions.times import time_bucket_index
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.operators.nearby import SLICE, with_time_slice
from fillgauge.session import slice_width


def lookup_asof(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: ColumnOrName,
    event_time: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add the columns of the latest matching event at or before ``at`` to each probe, or nulls if there is none.

    ``events`` must have one row per key and ``event_time``, with neither null. ``probes`` should
    have few rows per key and timestamp; otherwise use :func:`asof_join`.
    """
    width = slice_width(probes.sparkSession)
    value_cols = [name for name in events.columns if name not in keys]
    sliced_probes = with_time_slice(
        probes.withColumn("_at", as_column(at)), "_at", width
    )
    if max_age is not None and max_age <= width:
        seeded = _replicate_to_next_slice(events, event_time, width, max_age)
    else:
        sliced_events = with_time_slice(events, event_time, width)
        seeded = union_by_name(
            sliced_events,
            _get_latest_before_slice(
                sliced_events, sliced_probes, keys, event_time, value_cols
            ),
        )
    event_structs = seeded.select(
        *keys, SLICE, col(event_time).alias("_at"), struct(*value_cols).alias("_event")
    )

    is_probe = col("_event").isNull()
    window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy("_at", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_by_name(sliced_probes, event_structs).withColumn(
        "_latest", last("_event", ignorenulls=True).over(window)
    )
    latest = col("_latest")
    if max_age is not None:
        latest = when(latest[event_time] >= col("_at") - lit(max_age), latest)
    return filled.filter(is_probe).select(
        *probes.columns, *[latest[name].alias(name) for name in value_cols]
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    event_time: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Run :func:`lookup_asof` on the distinct keys and timestamps, then join back, so duplicates are looked up once."""
    probes = df.select(at, *keys).distinct()
    matches = lookup_asof(
        probes, events, keys, at=at, event_time=event_time, max_age=max_age
    )
    return lookup_join(df, matches, [at, *keys])


def _replicate_to_next_slice(
    events: DataFrame, event_time: str, width: timedelta, max_age: timedelta
) -> DataFrame:
    """Assign each event to its own slice and, if it is still valid then, the next. Avoids an extra pass over the events."""
    expiry = col(event_time) + lit(max_age)
    return events.withColumn(
        SLICE,
        explode(
            sequence(
                time_bucket_index(event_time, width), time_bucket_index(expiry, width)
            )
        ),
    )


def _get_latest_before_slice(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    event_time: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest event before each slice that contains a probe. The window processes one row per key and slice."""
    combined = union_by_name(
        events, probes.select(*keys, SLICE, lit(True).alias("_asked"))
    )
    latest_per_slice = combined.groupBy(SLICE, *keys).agg(
        F.max("_asked").alias("_asked"),
        *[max_by(name, event_time).alias(name) for name in value_cols],
    )
    latest_event = when(col(event_time).isNotNull(), struct(*value_cols))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = latest_per_slice.withColumn(
        "_standing", last(latest_event, ignorenulls=True).over(preceding_window)
    )
    return filled.filter(col("_asked") & col("_standing").isNotNull()).select(
        *keys, SLICE, "_standing.*"
    )
