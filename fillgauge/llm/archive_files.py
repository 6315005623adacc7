"""Streaming I/O for web archives on shared storage, for use inside Spark tasks."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files that match a glob pattern."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def repartition_by_file_size(
    files_df: DataFrame, bytes_per_task: int = 16 << 20
) -> DataFrame:
    """Repartition a file listing based on total file size. Spark would use the row size and run a single task."""
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    num_partitions = min(
        num_files,
        max(
            total_bytes // bytes_per_task,
            files_df.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return files_df.repartition(max(num_partitions, 1), "path")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop path, which is unescaped and uses ``s3a://`` for S3."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive for reading, decompressing it if it is gzipped."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as raw_file:
        compression = "gzip" if raw_file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
    with filesystem.open_input_stream(fs_path, compression=compression) as stream:
        yield io.BufferedReader(stream, _READ_BYTES)


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes or until EOF, in chunks so that a corrupt length does not over-allocate memory."""
    chunks = []
    while size and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``path`` on success, so failed or retried tasks are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    temp_path = f"{folder}/_unfinished-{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
