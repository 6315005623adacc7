"""Window functions over a time series that is too long for one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead

from fillgauge.functions import ColumnOrName
from fillgauge.functions.times import time_bucket_index
from fillgauge.session import slice_width

SLICE = "_slice"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_time_slice(
    df: DataFrame, time_col: str, width: timedelta | None = None
) -> DataFrame:
    """Add each row's time slice index. ``width`` defaults to the session's slice width."""
    return df.withColumn(
        SLICE, time_bucket_index(time_col, width or slice_width(df.sparkSession))
    )


def apply_sliced_window(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    build_columns: WindowColumns,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``build_columns(Window.partitionBy(keys).orderBy(order))`` without processing a whole key in one task.

    The functions may look at most ``before`` rows back and ``after`` rows ahead. ``order`` must be unique
    within each key, and ``sliced`` needs a non-null slice column that is non-decreasing in that order.

    Interior rows are computed within their slice. Only the few rows near slice boundaries go through a
    window over the whole key, together with the boundary rows of the nearest non-empty slices.
    """
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)

    def crosses_boundary(preceding: int, following: int) -> Column:
        return (
            lag(SLICE, preceding).over(slice_window).isNull()
            | lead(SLICE, following).over(slice_window).isNull()
        )

    # Both branches reuse this shuffle.
    shuffled = sliced.repartition(SLICE, *keys)
    is_boundary = crosses_boundary(before, after)
    is_near_boundary = crosses_boundary(before + after, before + after)
    interior_rows = shuffled.withColumns(
        {"_at_end": is_boundary, **build_columns(slice_window)}
    ).filter(~col("_at_end"))
    boundary_rows = (
        shuffled.withColumns(
            {"_at_end": is_boundary, "_seen_from_end": is_near_boundary}
        )
        .filter("_seen_from_end")
        .withColumns(dict(build_columns(key_window)))
        .filter("_at_end")
        .drop("_seen_from_end")
    )
    return interior_rows.unionByName(boundary_rows).drop("_at_end", SLICE)
