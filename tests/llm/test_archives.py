"""Tests for ARC parsing and WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fillgauge.llm.arc import ArcReader
from fillgauge.llm.archive_conversion import convert_archives
from fillgauge.llm.warc import format_record, parse_records, read_warc
from tests.support import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record boundary in both ARC and WARC.
EDGE_CASE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 192.0.2.9 19990101000000 text/html 3\n\xff\x00"


def make_arc_record(
    url, block, version=1, date="19961104142103", ip="192.0.2.7", kind="text/html"
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} {ip} {date} {kind}{v2_fields} {len(block)}\n".encode() + block + b"\n"
    )


def make_arc_file_header(version):
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Tests\nURL IP-address\n".encode(),
        version,
        ip="0.0.0.0",
    )


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files, output_dir="new archives", **options):
        (tmp_path / "old archives").mkdir(exist_ok=True)
        for name, records in files.items():
            path = tmp_path / "old archives" / name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(
                b"".join(
                    map(gzip.compress, records) if name.endswith(".gz") else records
                )
            )
        manifest = convert_archives(
            spark, str(tmp_path / "old archives"), str(tmp_path / output_dir), **options
        )
        return manifest, read_warc(spark, str(tmp_path / output_dir)).collect()

    return run_conversion


def test_parses_record_headers_using_last_declared_version():
    data = make_arc_file_header(1) + make_arc_record(
        "http://a.example/with space",
        EDGE_CASE_PAYLOAD,
        kind="text/html; charset=latin-1",
    )
    data += make_arc_file_header(2) + make_arc_record(
        "http://b.example/", b"", 2, date="199611041421"
    )
    reader = ArcReader(io.BytesIO(data))
    captures = [record for record in reader if not record.describes_file]
    assert [
        (record.version, record.url, record.date.second, record.block)
        for record in captures
    ] == [
        (1, "http://a.example/with space", 3, EDGE_CASE_PAYLOAD),
        (2, "http://b.example/", 0, b""),
    ]
    assert reader.skipped_bytes == 0 and all(
        data[record.offset :].startswith(b"http://") for record in captures
    )


@pytest.mark.parametrize(
    "version, name", [(1, "crawl.arc"), (2, "nested/crawl.arc.gz")]
)
def test_generates_warc_ids_dates_types_and_digests(convert, version, name):
    dns_record = make_arc_record(
        "dns:a.example", b"192.0.2.7", version, ip="-", kind="text/dns"
    )
    _, rows = convert(
        {
            name: [
                make_arc_file_header(version),
                make_arc_record("http://a.example/é x", HTTP_HEADER + b"abc", version),
                dns_record,
            ]
        }
    )
    info, response, resource = (row.headers for row in rows)
    assert (
        info["warc-type"] == "warcinfo"
        and info["warc-filename"] == Path(rows[0].path).name
    )
    assert f"arc-version: {version}".encode() in rows[0].payload
    assert response.pop("warc-record-id").startswith("<urn:uuid:") and response.pop(
        "warc-block-digest"
    )
    assert response == {
        "warc-type": "response",
        "warc-target-uri": "http://a.example/%C3%A9%20x",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-ip-address": "192.0.2.7",
        "warc-warcinfo-id": info["warc-record-id"],
        "warc-payload-digest": "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HTTP_HEADER) + 3),
    }
    assert (resource["warc-type"], resource["content-type"]) == ("resource", "text/dns")
    assert (
        "warc-ip-address" not in resource
        and len({row.headers.get("warc-record-id") for row in rows}) == 3
    )


def test_conversion_preserves_payloads_and_is_deterministic(convert, tmp_path):
    payloads = [
        b"",
        EDGE_CASE_PAYLOAD,
        random.Random(0).randbytes(5_000_000),
        b"small",
        b"small",
    ]
    files = {
        "a.arc.gz": [
            make_arc_file_header(1),
            *(
                make_arc_record("http://a.example/", HTTP_HEADER + payload)
                for payload in payloads
            ),
        ]
    }
    assert [row.payload for row in convert(files)[1][1:]] == payloads
    convert(files, "again")
    (first,), (second,) = (
        (tmp_path / folder).iterdir() for folder in ("new archives", "again")
    )
    assert (first.name, first.read_bytes()) == (second.name, second.read_bytes())


@pytest.mark.parametrize("prefer, winner", [(None, 2), ("url", 3)])
def test_deduplicates_large_payloads_across_files_as_revisits_of_preferred_record(
    convert, prefer, winner
):
    def make_capture(page, year, size):
        return make_arc_record(
            f"http://a.example/{page}",
            HTTP_HEADER + b"x" * size,
            date=f"{year}0101000000",
        )

    files = {
        "a.arc": [make_capture(1, 1999, 1000), make_capture(4, 1990, 999)],
        "b/a.arc": [make_capture(2, 1997, 1000)],
    }
    files["c.arc"] = [
        make_capture(3, 1998, 1000),
        make_capture(5, 1990, 999),
        make_capture(1, 1999, 1000),
    ]
    manifest, rows = convert(files, prefer=col(prefer) if prefer else None)
    (original,) = (row.headers for row in rows if len(row.payload) == 1000)
    revisits = [row for row in rows if row.headers["warc-type"] == "revisit"]
    assert (
        original["warc-target-uri"] == f"http://a.example/{winner}"
        and len(revisits) == 3
    )
    for revisit in revisits:
        assert (revisit.http_head.encode(), revisit.payload) == (HTTP_HEADER, b"")
        assert revisit.headers["warc-refers-to"] == original["warc-record-id"]
        assert revisit.headers["warc-refers-to-date"] == original["warc-date"]
        assert revisit.headers["warc-payload-digest"] == original["warc-payload-digest"]
    assert tuple(manifest.groupBy().sum("responses", "revisits").first()) == (3, 3)


def test_skips_and_counts_corrupt_data(convert):
    garbage = b"not a header\nhttp://a.example/ 192.0.2.7 19961399000000 text/html 5\n"
    full_block = HTTP_HEADER + b"whole"
    records = [
        make_arc_file_header(1),
        garbage,
        make_arc_record("http://a.example/", full_block),
        make_arc_record("http://b.example/", full_block)[:-3],
    ]
    manifest, rows = convert(
        {"a.arc": records, "empty.arc": [], "notes.txt": [b"other"]}
    )
    assert collect_sorted_rows(manifest, "responses", "truncated", "skipped_bytes") == [
        (2, 1, len(garbage))
    ]
    assert [(row.payload, "warc-truncated" in row.headers) for row in rows[1:]] == [
        (b"whole", False),
        (b"who", True),
    ]


def test_empty_input_returns_no_rows_and_existing_output_is_not_overwritten(convert):
    manifest, rows = convert({})
    assert manifest.collect() == rows == []
    convert({"a.arc": [make_arc_file_header(1)]})
    with pytest.raises(FileExistsError):
        convert({})


@pytest.mark.parametrize(
    "damage", [(b"bc\r\n\r\n", b""), (b"abc", b"abd"), (b"WARC/", b"ARC/")]
)
def test_corrupt_warc_record_raises_value_error(damage):
    data = format_record({"WARC-Type": "resource"}, b"abc")
    assert [block for _, block in parse_records(io.BytesIO(data * 2))] == [b"abc"] * 2
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(data.replace(*damage))))
