"""Versioned Parquet tables that support appends and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from fillgauge.files import SharedPath
from fillgauge.operators.columns import column_named
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.sources.versions import VERSION_COLUMN, TableVersion, VersionLog

DELETED_COLUMN = "is_deleted"

# Maximum number of live versions before the newest ones are compacted.
MAX_VERSIONS = 16


class AtomicParquetTable:
    """A Parquet table with atomic writes. Rows within each file are sorted by ``sort_by``, if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest() is not None

    def replace(self, df: DataFrame) -> TableVersion:
        """Overwrite the table with ``df``."""
        return self._publish(df, replaces_from=0)

    def add(self, df: DataFrame, batch_id: int | None = None) -> TableVersion:
        """Append ``df``. Streaming jobs pass a ``batch_id``, which is committed together with the data."""
        return self._publish(df, replaces_from=None, batch_id=batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen when a restarted job replays it."""
        latest = self.versions.latest()
        return (
            latest is not None
            and latest.batch_id is not None
            and latest.batch_id >= batch_id
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``where``."""
        return self._content(self.versions.live(), where).drop(VERSION_COLUMN)

    def compact(self, max_versions: int = 1) -> None:
        """Compact the newest versions into one if there are more than ``max_versions`` live versions.

        An older version is included only if it is no larger than the total already selected. A large table
        is therefore rewritten only once its deltas reach the same size, which limits write amplification.
        """
        versions = self.versions.live()
        if len(versions) <= max_versions:
            return
        sizes = [
            SharedPath(self.spark, version.folder).size_in_bytes()
            for version in versions
        ]
        start = max_versions - 1
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = (
            self._content(versions[start:])
            .drop(VERSION_COLUMN)
            .hint("rebalance", *self.partition_by)
        )
        self._publish(
            compacted_df,
            replaces_from=versions[start].replaces_from,
            batch_id=versions[-1].batch_id,
        )

    def _publish(
        self, df: DataFrame, replaces_from: int | None, batch_id: int | None = None
    ) -> TableVersion:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        write_fn = df.write.partitionBy(*self.partition_by).parquet
        return self.versions.publish(
            write_fn, df.schema, replaces_from=replaces_from, batch_id=batch_id
        )

    def _content(
        self, versions: Sequence[TableVersion], where: Column | None = None
    ) -> DataFrame:
        """Read ``versions`` in one scan with a merged schema. Columns missing from a version are read as null."""
        fields_by_name = {
            field.name: field for version in versions for field in version.schema
        }
        schema = StructType(
            [*fields_by_name.values(), StructField(VERSION_COLUMN, IntegerType())]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", str(self.versions.root)
        )
        df = reader.parquet(*[version.folder for version in versions]).select(
            *map(column_named, schema.names)
        )
        return df if where is None else df.filter(where)


class KeyedTable(AtomicParquetTable):
    """A merge-on-read table where :meth:`add` is an upsert whose cost scales with the delta, not the table.

    New rows replace all earlier rows with the same key. Keys need not be unique, and matching is null-safe.
    Rows with ``is_deleted`` set to true are tombstones. Reads return the latest rows for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, sort_by)
        self.key = list(key)

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``where`` and semi-joined to ``among`` on its columns.

        Both filters apply before the latest rows are selected, so they may only use values that never change
        for a key. If ``among`` is small and materialized or cached, it is broadcast to filter without a shuffle.
        """
        return (
            self.read_with_deleted(where, among)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def read_with_deleted(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include tombstones and the ``is_deleted`` column."""
        return self._content(self.versions.live(), where, among).drop(VERSION_COLUMN)

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` with :meth:`add`, then compact the table if it exceeds ``MAX_VERSIONS`` live versions."""
        self.add(df)
        self.compact(MAX_VERSIONS)

    def _publish(
        self, df: DataFrame, replaces_from: int | None, batch_id: int | None = None
    ) -> TableVersion:
        flagged_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        return super()._publish(flagged_df, replaces_from, batch_id)

    def _content(
        self,
        versions: Sequence[TableVersion],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest rows per key. The oldest version is usually most of the table, so it is not aggregated."""

        def scan(selected_versions: Sequence[TableVersion]) -> DataFrame:
            df = AtomicParquetTable._content(self, selected_versions, where)
            return (
                df
                if among is None
                else lookup_join(
                    df, broadcast_if_small(among), among.columns, "left_semi"
                )
            )

        if len(versions) == 1:
            return scan(versions)
        latest_versions = (
            scan(versions[1:])
            .groupBy(*self.key)
            .agg(F.max(VERSION_COLUMN).alias("_newest"))
        )
        is_current = col(VERSION_COLUMN) == coalesce("_newest", VERSION_COLUMN)
        return (
            lookup_join(scan(versions), latest_versions, self.key)
            .filter(is_current)
            .drop("_newest")
        )
