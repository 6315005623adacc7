"""Spark session setup and library configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

SLICE_SECONDS_CONF = "spark.fillgauge.sliceSeconds"
DEFAULT_SLICE_SECONDS = 300
ROWS_PER_TASK_CONF = "spark.fillgauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# A session that is still acquiring its executors reports only two cores.
_MIN_TASKS = 8

# Spark does not support nanosecond timestamps, which pandas writes by default. This setting reads them as longs.
NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"

_SESSION_DEFAULTS = {
    NANOS_AS_LONG_CONF: "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default cache size of 100, which would force recompilation in later steps.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fillgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def slice_width(spark: SparkSession) -> timedelta:
    """Return the time span of one instrument's market data that a single task may have to sort.

    This does not affect results. Reduce it if the busiest instrument's slices are too large for one task.
    """
    return timedelta(
        seconds=int(spark.conf.get(SLICE_SECONDS_CONF, str(DEFAULT_SLICE_SECONDS)))
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of raw market data rows sorted per task. This does not affect results."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return a task count that uses every core and limits each task to roughly :func:`rows_per_task` rows.

    Spark sizes tasks by compressed bytes, which underestimates the memory needed to sort market data.
    """
    return max(
        math.ceil(num_rows / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
        _MIN_TASKS,
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
