"""Pushdown predicates that prune a stored table to the rows a micro-batch can affect.

They compare plain integer columns with literals, so Parquet can skip whole row groups and pages in
files sorted by such a column. They may match extra rows, but never exclude a required one.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, shiftright

from fillgauge.functions import ColumnOrName, as_column
from fillgauge.functions.times import (
    DAY,
    MINUTE,
    calendar_date,
    date_literal,
    time_bucket_index,
)

Ranges = list[tuple[int, int]]

_MAX_CELLS = 4096
_MAX_RANGES = 64


def covering_ranges(batch_df: DataFrame, column: ColumnOrName) -> Ranges:
    """Return a bounded list of closed ranges covering the non-null values of ``column``, split at the widest gaps."""
    values = batch_df.select(as_column(column).alias("value")).dropna()
    for shift in range(0, 64, 6):
        cells = (
            values.select(shiftright(col("value").cast("long"), shift))
            .distinct()
            .take(_MAX_CELLS + 1)
        )
        if len(cells) <= _MAX_CELLS:
            break
    cells = sorted(cell for (cell,) in cells)
    gaps = sorted(zip(cells, cells[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(
        [
            *cells[:1],
            *cells[-1:],
            *(bound for gap in gaps if gap[1] - gap[0] > 1 for bound in gap),
        ]
    )
    return [
        (low << shift, (high + 1 << shift) - 1)
        for low, high in zip(bounds[::2], bounds[1::2])
    ]


def overlaps(
    ranges: Ranges, start: ColumnOrName, end: ColumnOrName | None = None
) -> Column:
    """Return whether the interval ``[start, end]`` overlaps any of the ranges. ``end`` defaults to ``start``."""
    start, end = as_column(start), as_column(start if end is None else end)
    return reduce(
        or_, [(start <= high) & (end >= low) for low, high in ranges], lit(False)
    )


def minute_number(time_col: ColumnOrName) -> Column:
    """Return the number of minutes since 0001-01-01."""
    return time_bucket_index(time_col, MINUTE)


def minute_to_date(minute: int) -> Column:
    """Convert a :func:`minute_number` to a constant date expression."""
    return date_add(date_literal(date.min), minute // (DAY // MINUTE))


def with_date_and_minute(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``date`` partition column and ``minute`` sort column used by streaming tables."""
    return df.withColumns(
        {"date": calendar_date(time_col), "minute": minute_number(time_col)}
    )


def build_minute_filter(batch_df: DataFrame) -> Column:
    """Build a predicate that selects the date partitions and minutes covered by a batch.

    Both the batch and the filtered table need the columns added by :func:`with_date_and_minute`.
    """
    minute_ranges = covering_ranges(batch_df, "minute")
    date_ranges = [
        (minute_to_date(low), minute_to_date(high)) for low, high in minute_ranges
    ]
    return overlaps(date_ranges, "date") & overlaps(minute_ranges, "minute")
