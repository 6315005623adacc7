"""Ranking within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from fillgauge.functions import ColumnOrName

_BANDS_PER_DOUBLING = 64


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    For a limit up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    group limit within each partition before the shuffle, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def count_smaller(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Count the rows with a smaller amount, for each non-null key and distinct positive ``amount_col`` value.

    The result has ``num_smaller`` and ``group_size``. Equal amounts are counted first. Distinct amounts are
    then ranked within narrow logarithmic bands, and only the band totals are ranked across the whole group.
    """
    value_counts = df.groupBy(*keys, amount_col).agg(count("*").alias("_rows"))
    banded = value_counts.withColumn(
        "_band", floor(log2(amount_col) * _BANDS_PER_DOUBLING)
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("_rows").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_rows")

    band_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_below": count_preceding_rows(band_window),
                "group_size": F.sum("_rows").over(group_window),
            }
        )
        .drop("_rows")
    )
    num_smaller = col("_below") + count_preceding_rows(
        Window.partitionBy(*keys, "_band").orderBy(amount_col)
    )
    return banded.join(band_offsets, [*keys, "_band"]).select(
        *keys, amount_col, num_smaller.alias("num_smaller"), "group_size"
    )
