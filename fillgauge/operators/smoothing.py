"""Exponential smoothing using window sums instead of row-by-row recursion."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, lit, row_number, when

# Total decay over one block: far below double precision relative to a recent value,
# but large enough that its reciprocal cannot overflow.
_DECAY_PER_BLOCK = 1e-200


def with_ewma(
    df: DataFrame, keys: Sequence[str], *, order: str, value: str, decay: float
) -> DataFrame:
    """Add the EWMA column ``smoothed``: seeded with the first ``value``, then ``decay * previous + (1 - decay) * value``.

    Each key is sorted in one task, so ``df`` should hold bars or another series bounded in size by its time range.

    Unrolled, the recursion is a running sum of values divided by ``decay ** step``, multiplied by
    ``decay ** step``. The step restarts in each block to keep those powers finite, and each block carries
    over the final sum of the previous block.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, but it is {decay}")
    block_length = max(1, int(math.log(_DECAY_PER_BLOCK, decay)))
    key_window = Window.partitionBy(*keys).orderBy(order)
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    index = col("_index")
    step = col("_index") % block_length + 1
    decay_factor = F.pow(lit(decay), step)
    weighted = when(index == 0, 1.0).otherwise(1 - decay) * col(value)
    block_end_sum = when(step == block_length, col("_own"))
    previous_block_sum = last(block_end_sum, ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_index", row_number().over(key_window) - 1)
        .withColumn("_block", floor(index / block_length))
        .withColumn(
            "_own", decay_factor * F.sum(weighted / decay_factor).over(block_window)
        )
        .withColumn(
            "smoothed",
            col("_own") + decay_factor * coalesce(previous_block_sum, lit(0.0)),
        )
        .drop("_index", "_block", "_own")
    )
