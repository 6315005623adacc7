"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fillgauge.llm.archive_files import (
    list_files,
    open_archive,
    read_up_to,
    repartition_by_file_size,
)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:<Base32 hash>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head and payload. Any other block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = (
        separator.end() if (separator := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress a record as an independent gzip member, so that readers can seek to any record."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length. Headers set to ``None`` are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"WARC/1.1\r\n{header_lines}\r\n".encode(errors="replace"), block, b"\r\n\r\n"]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise ``ValueError`` on a corrupt record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and headers:
                headers[name] += f" {line.strip()}"
            else:
                name = line.partition(":")[0].lower()
                value = line.partition(":")[2]
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        digest = headers.get("warc-block-digest", "")
        if not length.isdigit() or len(block := read_up_to(stream, int(length))) < int(
            length
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not have its declared length"
            )
        if re.fullmatch("sha1:[A-Z2-7]{32}", digest) and digest != compute_warc_digest(
            block
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not match its digest"
            )
        yield headers, block


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_archive(path) as stream:
            for headers, block in parse_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                rows.append(
                    {
                        "path": path,
                        "headers": headers,
                        "http_head": head.decode("latin-1"),
                        "payload": payload,
                    }
                )
                if (
                    buffered_bytes := buffered_bytes + len(block) + 1024
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into a DataFrame with one row per record.

    The columns are ``path``, ``headers`` (a map keyed by lowercase name), ``http_head`` and ``payload``. Lengths
    and SHA-1 block digests are verified, and a corrupt record fails the job. Files are streamed, so there
    is no limit on file size.
    """
    files = repartition_by_file_size(list_files(spark, folder, "*.{warc,warc.gz}"))
    return files.mapInArrow(_parse_record_batches, from_arrow_schema(_RECORD_SCHEMA))
