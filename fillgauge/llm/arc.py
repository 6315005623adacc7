"""Reader for the legacy ARC format, versions 1 and 2.

Each record starts with a header line whose last field declares the length of the content block. The first
record, ``filedesc://``, holds file metadata; its block starts with the version, which determines the fields
of subsequent headers. Files may be concatenated, so the version can change mid-stream.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

from fillgauge.llm.archive_files import read_up_to

# Header line fields. Version 2 adds five fields between the content type and the length.
_COMMON_FIELDS_PATTERN = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>\S+(?: \S+=\S+)*) "
_V2_FIELDS_PATTERN = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+) "
_LENGTH_PATTERN = rb"(?P<length>\d{1,18})\r?\n?"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}
_FILEDESC_PREFIX = "filedesc:"
_MAX_LINE_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes, and ``truncated`` is set if the file ended mid-block."""

    offset: int
    version: int
    url: str
    ip: str
    date: datetime
    content_type: str
    block: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


def _parse_date(digits: bytes) -> datetime | None:
    """Parse a UTC YYYYMMDDhhmmss timestamp, or return None if invalid. Legacy crawlers also wrote fewer or more digits."""
    padded = digits.ljust(14, b"0")
    try:
        return datetime(
            int(padded[:4]),
            *(int(padded[i : i + 2]) for i in range(4, 14, 2)),
            tzinfo=timezone.utc,
        )
    except ValueError:
        return None


class ArcReader:
    """Read ARC records from a stream. Corrupt data is skipped up to the next header and counted in ``skipped_bytes``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._version = None
        self.skipped_bytes = 0

    def _header(self, line: bytes) -> tuple[int, re.Match] | None:
        version_unknown = self._version is None or line.startswith(
            _FILEDESC_PREFIX.encode()
        )
        for version in _HEADER_PATTERNS if version_unknown else [self._version]:
            if (fields := _HEADER_PATTERNS[version].fullmatch(line)) and _parse_date(
                fields["date"]
            ):
                return version, fields
        return None

    def __iter__(self) -> Iterator[ArcRecord]:
        offset = 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            block = b""
            if header := self._header(line):
                version, fields = header
                block = read_up_to(
                    self._stream, declared_length := int(fields["length"])
                )
                url, ip, content_type = (
                    value.decode(errors="surrogateescape")
                    for value in fields.group("url", "ip", "type")
                )
                record = ArcRecord(
                    offset,
                    version,
                    url,
                    ip,
                    _parse_date(fields["date"]),
                    content_type,
                    block,
                    len(block) < declared_length,
                )
                if record.describes_file:
                    self._version = {b"1 ": 1, b"2 ": 2}.get(block[:2], version)
                yield record
            elif line.strip():
                self.skipped_bytes += len(line)
            offset += len(line) + len(block)
