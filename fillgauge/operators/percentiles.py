"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here a first pass
uses a quantile sketch with bounded rank error to find a narrow bracket around each requested percentile.
The second pass clamps every value outside the brackets to a bracket edge, which cannot change the
values at the target ranks, and counts each remaining value. A group's task then sorts at most
``4 / accuracy`` of its rows for each percentile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    percentile_approx,
    when,
)

from fillgauge.operators.joins import lookup_join
from fillgauge.scratch import materialize_with_counts

DEFAULT_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute the named percentiles of a finite ``value_col`` per group, interpolated at position ``p * (n - 1)``.

    Null keys form groups and null values are ignored. Each entry of ``counts`` adds a column with the
    number of rows that meet its condition. ``accuracy`` balances work between the two passes and never
    changes the result. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    counts = counts or {}
    clamped = _snap_to_brackets(
        df, keys, value_col, sorted(set(percentiles.values())), accuracy
    )
    value_counts = clamped.groupBy(*keys, "_value").agg(
        count("_value").alias("_copies"),
        *[count_if(condition).alias(name) for name, condition in counts.items()],
    )
    value_window = Window.partitionBy(*keys).orderBy("_value")
    ranked = value_counts.withColumns(
        {
            "_through": F.sum("_copies").over(
                value_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_size": F.sum("_copies").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return ranked.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        *[
            _interpolate_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        ],
    )


def _snap_to_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Add ``_value``: the original value if it is inside a bracket, otherwise the edge of an adjacent bracket.

    A bracket extends twice the sketch's error on each side. In a group of more than ``3 * accuracy``
    rows that leaves a safety margin of three ranks; smaller groups are not clamped.
    """
    margin = 2 / accuracy
    bounds = [
        edge for p in fractions for edge in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    approx_percentiles = df.groupBy(*keys).agg(
        count(value_col).alias("_size"),
        percentile_approx(value_col, bounds, accuracy).alias("_edges"),
    )
    # Materialize the brackets so that Spark knows their size and can broadcast them instead of shuffling the input.
    large_groups = approx_percentiles.filter(col("_size") > 3 * accuracy).drop("_size")
    brackets, bracket_counts = materialize_with_counts(
        large_groups, "brackets", {"groups": lit(True)}
    )
    original = col(value_col)
    edges = col("_edges")
    if not bracket_counts["groups"]:
        return df.withColumn("_value", original)

    clamped = when(edges.isNull() | original.isNull(), original)
    for lower_index in reversed(range(0, len(bounds), 2)):
        clamped = clamped.when(
            original >= edges[lower_index], least(original, edges[lower_index + 1])
        )
    return lookup_join(df, brackets, keys).withColumn(
        "_value", clamped.otherwise(edges[0])
    )


def _interpolate_percentile(fraction: float) -> Column:
    def fractional_rank(size: Column) -> Column:
        return (size - 1) * fraction

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col("_value")))

    lower = value_at(floor(fractional_rank(col("_size"))))
    upper = value_at(ceil(fractional_rank(col("_size"))))
    return lower + (upper - lower) * (fractional_rank(F.max("_size")) % 1)
