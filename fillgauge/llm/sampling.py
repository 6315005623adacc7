"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RESOLUTION = 1 << 52


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        pmod(xxhash64(lit("lot"), *columns), lit(_HASH_RESOLUTION)) / _HASH_RESOLUTION
    )


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` distinct rows by a hash of ``key_cols``, independent of partitioning and row order.

    Rows are filtered before the shuffle, so only about twice the limit are sorted.
    """
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(uniform_hash(*key_cols) < fraction)
        .distinct()
        .orderBy(uniform_hash(*key_cols))
        .limit(limit)
    )
