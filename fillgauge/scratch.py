"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from fillgauge.files import TemporaryFolder
from fillgauge.session import scoped_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each DataFrame materialized in this run to its temporary folder.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{get_scratch_root(spark)}/fillgauge-{label}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared scratch storage that lasts until the application exits."""
    return str(_create_temp_folder(spark, label))


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame backed by those files.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics
    and column pruning for downstream steps.
    """
    folder = _create_temp_folder(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. Call only after all dependent results are written."""
    _MATERIALIZED_FOLDERS.pop(df).discard()


def materialize_with_counts(
    rows: DataFrame, label: str, conditions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`materialize` one loop iteration, counting the rows that match each condition during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    # Let AQE coalesce partitions. Otherwise even a tiny cached table runs one task per shuffle partition on every use.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
