"""Encode WARC records as gzip members and read them from a byte range of a file."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

DAMAGED = "damaged"

# The gzip magic number, followed by the compression method byte for deflate.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_BLANK_LINE = b"\r\n\r\n"

# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A WARC record, with the ``offset`` and ``length`` of its gzip member in the file."""

    offset: int
    length: int
    record_type: str
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_page_record(
    record_id: str,
    refers_to: str | None,
    url: str | None,
    digest: str,
    payload: bytes,
    date: datetime,
) -> bytes:
    """Encode a response record, or a revisit record (HTTP headers only) if ``refers_to`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        headers["WARC-Refers-To"] = refers_to
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    return zlib.compress(
        _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


class WarcReader:
    """A reader for gzipped WARC files that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held_from, self._held = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records and corrupt byte ranges that begin in ``[start, end)``."""
        offset = self._foothold(start)
        while offset < min(end, self._size):
            record = self._record_at(offset)
            if record is None:
                length = self._next_member(offset + 1) - offset
                record = WarcRecord(offset, length, DAMAGED, {}, {}, b"")
            if offset >= start:
                yield record
            offset += record.length

    def _foothold(self, start: int) -> int:
        """Find a record boundary at or before ``start`` that a sequential read would also reach."""
        lookback = _INFLATE_BYTES
        while lookback < start:
            offset = self._next_member(start - lookback, last=start)
            if offset <= start and self._stands_alone(offset):
                return offset
            lookback *= 4
        return 0

    def _stands_alone(self, offset: int) -> bool:
        """Return whether the member at ``offset`` is definitely not nested in another's payload.

        Members of a nested archive are only visible within a single stored block, so a longer
        contiguous run of members must be top-level.
        """
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset += record.length
        return offset >= target_offset

    def _next_member(self, offset: int, last: float = float("inf")) -> int:
        """Return the offset of the next valid record, or the file size if none is found.

        Scans for the gzip magic number at least as far as ``last``.
        """
        while offset <= min(last, self._size - len(_GZIP_MAGIC)):
            data = self._read(offset)
            magic_index = data.find(_GZIP_MAGIC)
            if magic_index < 0:
                offset += len(data) - len(_GZIP_MAGIC) + 1
            elif self._record_at(offset + magic_index):
                return offset + magic_index
            else:
                offset += magic_index + 1
        return self._size

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``.

        Returns ``None`` if its version, headers, length or checksum is invalid.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            data = self._read(end)
            end += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None

        raw_headers, _, block = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        http_headers = {}
        length_match = _LENGTH_PATTERN.fullmatch(headers.get("content-length", ""))
        if not (
            _VERSION_PATTERN.match(raw_headers)
            and "warc-type" in headers
            and length_match
        ):
            return None
        block, trailer = block[: int(length_match[0])], block[int(length_match[0]) :]
        if len(block) < int(length_match[0]) or trailer.strip():
            return None
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, block = block.partition(_BLANK_LINE)
            http_headers = _parse_headers(raw_http_headers)
        length = end - len(decompressor.unused_data) - offset
        return WarcRecord(
            offset, length, headers["warc-type"], headers, http_headers, block
        )

    def _read(self, offset: int) -> bytes:
        """Read a small chunk at ``offset`` from the read-ahead buffer, refilling it if needed."""
        chunk_size = min(_INFLATE_BYTES, self._size - offset)
        if not 0 <= offset - self._held_from <= len(self._held) - chunk_size:
            self._held_from, self._held = offset, self._file.read_at(
                _READ_BYTES, offset
            )
        buffer_offset = offset - self._held_from
        return self._held[buffer_offset : buffer_offset + chunk_size]


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, joining folded lines and repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
