"""Sigma clipping: iteratively remove each group's outliers until convergence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from fillgauge.operators.joins import broadcast_if_small, lookup_join, union_by_name
from fillgauge.scratch import materialize_with_counts


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, *, sigmas: float, slack: float
) -> DataFrame:
    """Return each group's ``num_rows``, plus its ``num_kept``, ``mean`` and population ``deviation`` after clipping.

    Each iteration permanently drops values more than ``sigmas * deviation + slack`` from the mean. The retained
    values always form an interval, so an iteration is one aggregation that stores two bounds without rewriting
    the rows. Converged groups are excluded from later iterations. ``df`` is read repeatedly, so materialize it.
    """
    mean = avg(value_col)
    threshold = sigmas * stddev_pop(value_col) + slack
    low = greatest(F.min(value_col), mean - threshold)
    high = least(F.max(value_col), mean + threshold)
    stats = {
        "num_rows": coalesce(F.max("num_rows"), count("*")),
        "num_kept": count("*"),
        "mean": mean,
        "deviation": stddev_pop(value_col),
    }
    aggregates = {
        **stats,
        "low": low,
        "high": high,
        "is_open": (F.min(value_col) < low) | (F.max(value_col) > high),
    }

    remaining = df.withColumn("num_rows", lit(None).cast("long"))
    converged = []
    while True:
        groups = remaining.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        groups, counts = materialize_with_counts(
            groups, "clip", {"open": col("is_open")}
        )
        converged.append(groups.filter("not is_open").select(*keys, *stats))
        if not counts["open"]:
            return union_by_name(*converged)
        bounds = broadcast_if_small(
            groups.filter("is_open").select(*keys, "num_rows", "low", "high")
        )
        remaining = lookup_join(df, bounds, keys, "inner").filter(
            col(value_col).between(col("low"), col("high"))
        )
