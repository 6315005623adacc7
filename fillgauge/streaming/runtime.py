"""Shared utilities for streaming jobs: the file source, query startup and the table sink."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fillgauge.files import SharedPath
from fillgauge.scratch import cached
from fillgauge.session import scoped_settings
from fillgauge.sources.schemas import TableSchema
from fillgauge.sources.stored import MAX_VERSIONS, AtomicParquetTable

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
# These are defaults: values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, using the table's declared schema."""
    # By default the source skips new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(schema.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamOutput:
    """The output directory (tables and checkpoint) and trigger configuration of a streaming job.

    With an ``interval`` such as ``"10 seconds"`` the job runs until stopped. Without one it processes
    the available files and terminates. Restarting with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and a ``read`` function for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the final table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output: StreamOutput
) -> StreamingQuery:
    """Start a query with its checkpoint in the output folder."""
    trigger = (
        {"processingTime": output.interval}
        if output.interval
        else {"availableNow": True}
    )
    defaults = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with scoped_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{output.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: AtomicParquetTable,
    output: StreamOutput,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingTable:
    """Write the updated rows of a streaming aggregation to ``table``, skipping batches already committed.

    ``transform`` maps a batch's updates to the rows to write. Its input is cached and may be read repeatedly.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only while computing a batch's rows, so evaluate the whole batch, even on replay.
        if table.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
        elif transform:
            with cached(batch_df):
                batch_df.count()
                table.add(transform(batch_df), batch_id)
        else:
            table.add(batch_df, batch_id)
        table.compact(MAX_VERSIONS)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamingTable(start(aggregated_df.sparkSession, writer, output), table.read)
