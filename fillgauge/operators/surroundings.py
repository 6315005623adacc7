"""Count, minimum and maximum of the events in a fixed time window around each probe, without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fillgauge.functions.numbers import sum_or_zero
from fillgauge.operators.joins import union_by_name
from fillgauge.operators.nearby import SLICE, with_time_slice

_OPENING, _CENTRE, _CLOSING = -1, 0, 1


def aggregate_nearby_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    event_time: str,
    radius: timedelta
) -> DataFrame:
    """For each distinct key and ``at``, aggregate the events within ``radius`` (inclusive).

    ``events`` must have non-null keys and times, and the columns ``low`` and ``high``. The result has
    ``num_before`` (at or before the probe), ``num_after``, ``lowest`` and ``highest``.

    Time is divided into slices one radius wide. Each half of a probe's window is then a suffix of one slice
    plus a prefix of the next, and running aggregates in both directions give all prefixes and suffixes at
    once. The cost scales with the number of probes plus events, not with their product.
    """
    event_stats = events.groupBy(col(event_time).alias("_time"), *keys).agg(
        count("*").alias("count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    marker = col("_mark")
    markers = (
        probes.select(at, *keys)
        .distinct()
        .withColumn("_mark", explode(lit([_OPENING, _CENTRE, _CLOSING])))
        .withColumn("_time", col(at) + marker * lit(radius))
    )
    # On timestamp ties, opening markers sort before events and the other markers sort after them.
    timeline = with_time_slice(
        union_by_name(markers, event_stats), "_time", radius
    ).withColumn("_tie", coalesce(marker, lit(-0.5)))
    slice_window = Window.partitionBy(SLICE, *keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_aggregates = timeline.withColumns(
        {
            "head": when(
                marker != _OPENING,
                _running_aggregates(slice_window.orderBy("_time", "_tie")),
            ),
            "tail": when(
                marker != _CLOSING,
                _running_aggregates(slice_window.orderBy(desc("_time"), desc("_tie"))),
            ),
        }
    ).filter(marker.isNotNull())

    def count_between(start: int, end: int) -> Column:
        return sum_or_zero(
            when(marker == start, col("tail.count")).when(
                marker == end, col("head.count")
            )
        )

    return partial_aggregates.groupBy(at, *keys).agg(
        count_between(_OPENING, _CENTRE).alias("num_before"),
        count_between(_CENTRE, _CLOSING).alias("num_after"),
        F.min(least("head.low", "tail.low")).alias("lowest"),
        F.max(greatest("head.high", "tail.high")).alias("highest"),
    )


def _running_aggregates(window: WindowSpec) -> Column:
    return struct(
        F.sum("count").over(window).alias("count"),
        F.min("low").over(window).alias("low"),
        F.max("high").over(window).alias("high"),
    )
