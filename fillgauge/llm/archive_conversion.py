"""Convert legacy ARC files to WARC, deduplicating large payloads.

The first pass scans every file and extracts capture metadata and payload digests. Grouping by digest determines
which capture of a payload remains a response record and which become revisit records. The second pass
converts each file using its own list of revisits. Payloads are never shuffled.
"""

import hashlib
import ipaddress
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from itertools import islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, unix_seconds
from pyspark.sql.pandas.types import from_arrow_schema

from fillgauge.files import SharedPath
from fillgauge.llm.arc import ArcReader, ArcRecord
from fillgauge.llm.archive_files import (
    create_archive,
    list_files,
    open_archive,
    repartition_by_file_size,
)
from fillgauge.llm.warc import (
    format_record,
    compress_gzip_member,
    compute_warc_digest,
    split_http,
)
from fillgauge.operators.joins import lookup_join
from fillgauge.scratch import materialize

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CAPTURE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["path", "record_id", "url", "date", "http_head", "payload_digest"],
            pa.string(),
        ),
        **dict.fromkeys(["offset", "payload_bytes"], pa.int64()),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["arc_path", "warc_path"], pa.string()),
        **dict.fromkeys(
            ["responses", "revisits", "resources", "truncated", "skipped_bytes"],
            pa.int64(),
        ),
    }
)


def _make_warc_name(relative_path: str) -> str:
    """Build the WARC file name, adding a hash of the relative path to avoid collisions across subfolders."""
    stem = re.sub(r"\.arc(\.gz)?$", "", relative_path.rpartition("/")[2])
    return f"{stem}-{hashlib.sha1(relative_path.encode()).hexdigest()[:12]}.warc.gz"


def _make_record_id(relative_path: str, record: ArcRecord) -> str:
    """Build a deterministic record ID that is stable across runs and across both passes."""
    return f"<{uuid5(NAMESPACE_URL, f'{relative_path} {record.offset} {_format_timestamp(record.date)} {_encode_uri(record.url)}').urn}>"


def _format_timestamp(date: datetime) -> str:
    return date.isoformat().replace("+00:00", "Z")


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URI_SAFE_CHARS, errors="surrogateescape")


def _normalise_ip(ip: str) -> str | None:
    """Return the IP address, or None if it is invalid or unknown (0.0.0.0 or a dash in ARC files)."""
    try:
        return None if ipaddress.ip_address(ip).is_unspecified else ip
    except ValueError:
        return None


def _read_captures(path: str, relative_path: str) -> Iterator[dict]:
    """Yield metadata for each complete HTTP response in a file, excluding the payload."""
    with open_archive(path) as stream:
        for record in ArcReader(stream):
            http_head, payload = split_http(record.block)
            if http_head and not record.truncated and not record.describes_file:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _make_record_id(relative_path, record),
                    "url": _encode_uri(record.url),
                    "date": _format_timestamp(record.date),
                    "http_head": http_head.decode("latin-1"),
                    "payload_digest": compute_warc_digest(payload),
                    "payload_bytes": len(payload),
                }


def _build_warcinfo_record(relative_path: str, record: ArcRecord) -> tuple[dict, bytes]:
    lines = record.block.decode(errors="replace").splitlines()
    fields = [
        ("format", "WARC File Format 1.1"),
        ("converted-from", _encode_uri(relative_path)),
        ("arc-version", record.version),
    ]
    fields += [("arc-header", line) for line in lines if line.strip()]
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": _make_warc_name(relative_path),
        "Content-Type": "application/warc-fields",
    }
    return headers, "".join(f"{field}: {value}\r\n" for field, value in fields).encode()


def _build_capture_record(
    record: ArcRecord, original: dict | None, warcinfo_id: str | None
) -> tuple[dict, bytes]:
    http_head, payload = split_http(record.block)
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-IP-Address": _normalise_ip(record.ip),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            "application/http; msgtype=response" if http_head else content_type
        ),
    }
    if not original:
        return headers, record.block
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_head


def _convert_file(
    path: str,
    relative_path: str,
    output_folder: str,
    originals_by_offset: dict[int, dict],
    compression_level: int,
) -> dict:
    warc_path = f"{output_folder}/{_make_warc_name(relative_path)}"
    type_counts = Counter()
    num_truncated = 0
    warcinfo_id = None
    with open_archive(path) as stream, create_archive(warc_path) as output:
        for record in (reader := ArcReader(stream)):
            record_id = _make_record_id(relative_path, record)
            if record.describes_file:
                (headers, block), warcinfo_id = (
                    _build_warcinfo_record(relative_path, record),
                    record_id,
                )
            else:
                headers, block = _build_capture_record(
                    record, originals_by_offset.get(record.offset), warcinfo_id
                )
            headers |= {
                "WARC-Record-ID": record_id,
                "WARC-Date": _format_timestamp(record.date),
            }
            output.write(
                compress_gzip_member(format_record(headers, block), compression_level)
            )
            type_counts[headers["WARC-Type"]] += 1
            num_truncated += record.truncated
    record_counts = {
        f"{record_type}s": type_counts[record_type]
        for record_type in ("response", "revisit", "resource")
    }
    corruption_stats = {
        "truncated": num_truncated,
        "skipped_bytes": reader.skipped_bytes,
    }
    return {
        "arc_path": path,
        "warc_path": warc_path,
        **record_counts,
        **corruption_stats,
    }


def _find_revisits_by_file(captures_df: DataFrame) -> DataFrame:
    """Return, per file, the ``offset`` of each duplicate capture and the original response it refers to."""
    candidate = struct("preference", "record_id", "url", "date")
    dedup_keys = ["payload_digest", "payload_bytes"]
    originals_df = captures_df.groupBy(*dedup_keys).agg(
        F.max(candidate).alias("original"), count("*").alias("captures")
    )
    duplicates_df = lookup_join(
        captures_df, originals_df.filter("captures > 1"), dedup_keys, "inner"
    )
    revisit = struct("offset", "original.record_id", "original.url", "original.date")
    revisits_df = duplicates_df.filter("record_id != original.record_id")
    return revisits_df.groupBy("path").agg(collect_list(revisit).alias("revisits"))


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    output_folder: str,
    min_revisit_bytes: int = 1000,
    prefer: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` and ``.arc.gz`` under ``arc_folder`` to ``.warc.gz`` and return a per-file manifest.

    HTTP responses become ``response`` records, other captures become ``resource`` records, and the file
    header becomes a ``warcinfo`` record. Responses with identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the one with the highest ``prefer`` value keeps its payload and the rest become ``revisit``
    records. ``prefer`` is an expression over ``path``, ``offset``, ``url``, ``date`` and ``http_head``; by default
    the earliest capture is kept. Nulls rank lowest, and ties are broken by the highest record ID.

    Empty payloads are converted normally, empty files are ignored, and no input files yield an empty manifest.
    Truncated blocks are kept and flagged, and unreadable bytes are skipped; the manifest counts both.
    ``output_folder`` must contain no files, and both folders must be on a file system that
    PyArrow can access from the executors.
    """
    input_path = SharedPath(spark, arc_folder)
    output_path = SharedPath(spark, output_folder)
    if output_path.child_names():
        raise FileExistsError(f"{output_folder} is not empty")
    output_path.make_folder()
    input_prefix = f"{input_path.qualified()}/"
    output_uri = output_path.qualified()

    def extract_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        captures = (
            capture
            for path in paths
            for capture in _read_captures(path, path.removeprefix(input_prefix))
        )
        while rows := list(islice(captures, 4096)):
            yield pa.RecordBatch.from_pylist(rows, _CAPTURE_SCHEMA)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, revisits in zip(batch["path"].to_pylist(), batch["revisits"]):
                originals_by_offset = {
                    revisit["offset"]: revisit for revisit in revisits.as_py() or []
                }
                row = _convert_file(
                    path,
                    path.removeprefix(input_prefix),
                    output_uri,
                    originals_by_offset,
                    compression_level,
                )
                yield pa.RecordBatch.from_pylist([row], _MANIFEST_SCHEMA)

    files_df = list_files(spark, arc_folder, "*.{arc,arc.gz}")
    preference = (
        -unix_seconds(col("date").cast("timestamp")) if prefer is None else prefer
    )
    captures_df = (
        repartition_by_file_size(files_df)
        .mapInArrow(extract_captures, from_arrow_schema(_CAPTURE_SCHEMA))
        .withColumn("preference", preference)
    )
    captures_df = materialize(
        captures_df.filter(col("payload_bytes") >= min_revisit_bytes).drop("http_head"),
        "archives",
    )
    files_with_revisits_df = materialize(
        files_df.join(_find_revisits_by_file(captures_df), "path", "left"), "archives"
    )
    return materialize(
        repartition_by_file_size(files_with_revisits_df).mapInArrow(
            convert_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ),
        "archives",
    )
