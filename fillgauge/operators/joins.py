"""Join utilities that handle data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fillgauge.scratch import materialize
from fillgauge.session import task_count

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALT = "_salt"

_KEY_SLOTS = BROADCAST_LIMIT_BYTES // 8
_HOT_KEY_SAMPLE_FRACTION = 0.01
_PARTS_PER_TASK = 4


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the file-based size estimate is within ``limit_bytes``; larger tables are shuffled."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if int(size_bytes) <= limit_bytes else df


def hint_hash_join_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a shuffle hash join hint if the file-based size estimate per shuffle partition is within ``limit_bytes``.

    A hash join streams the other side without sorting it but cannot spill, so larger tables fall back to a
    sort-merge join. Tables within Spark's auto-broadcast threshold are still broadcast.
    """
    conf = df.sparkSession._jconf
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    use_hash_join = (
        conf.autoBroadcastJoinThreshold()
        < size_bytes
        <= limit_bytes * conf.numShufflePartitions()
    )
    return df.hint("shuffle_hash") if use_hash_join else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on null-safe keys, tolerating skew in ``df``.

    Null keys match each other, so filter them out of ``lookup`` if they must not match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A plain join to a table just aggregated on the same key reuses that partitioning and so
    cannot be split. Null-safe keys force a new shuffle, which enables skew handling and gives Spark
    the actual size of ``lookup`` before it chooses between a broadcast and a sort-merge join.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner :func:`lookup_join` with salted hot keys, for a ``df`` read directly from files.

    AQE detects skew by compressed size, so it misses large numbers of near-identical rows. This join
    samples ``df`` to find keys with over a quarter of one partition's share of the rows. There are fewer
    than four such keys per partition, so they can be broadcast. Their rows are salted round-robin, and only
    their lookup rows are replicated. The result includes ``SALT`` so that later shuffles can partition by it.

    The same sample sets the partition count, so the data sorted per task does not grow with ``df``.
    """
    spark = df.sparkSession
    sample = df.select(*on).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts = materialize(
        sample.groupBy(*on).agg(count("*").alias("_rows")), "key-sizes"
    )
    sample_size = key_counts.agg(F.sum("_rows")).first()[0] or 1
    # Spark would reshuffle both sides if they had fewer partitions than spark.sql.shuffle.partitions.
    num_partitions = max(
        task_count(spark, sample_size / _HOT_KEY_SAMPLE_FRACTION),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    salt_counts = key_counts.select(
        *on,
        ceil(_PARTS_PER_TASK * num_partitions * col("_rows") / sample_size).alias(
            "_parts"
        ),
    )
    hot_keys = broadcast(salt_counts.filter("_parts > 1"))

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(side, hot_keys, on).fillna({"_parts": 1}).withColumn(SALT, salt)
        )
        # Nulls compare equal inside a struct, and a join on it reuses this partitioning, unlike a null-safe join.
        keyed = salted.withColumn("_key", struct(*on, SALT)).drop(
            *on, SALT, "_parts", "_row"
        )
        return keyed.repartition(num_partitions, "_key")

    salted_df = salt_and_repartition(
        df.withColumn("_row", monotonically_increasing_id()),
        col("_row") % col("_parts"),
    )
    replicated_lookup = salt_and_repartition(
        lookup, explode(sequence(lit(0), col("_parts") - 1))
    )
    return salted_df.join(replicated_lookup, "_key").select("_key.*", "*").drop("_key")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``. Matching rows are always kept.

    Keys are hashed into a fixed number of slots and only the occupied slots are broadcast, so the
    broadcast size is bounded. A very large key set only raises the false positive rate.
    """
    hash_slot = pmod(xxhash64(*on), lit(_KEY_SLOTS))
    occupied_slots = broadcast(keys_df.select(hash_slot.alias("_slot")).distinct())
    return df.join(occupied_slots, hash_slot == col("_slot"), "left_semi")


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``totals`` to every row using a scalar subquery."""
    totals_subquery = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_subquery).select(*df.columns, "_totals.*")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
