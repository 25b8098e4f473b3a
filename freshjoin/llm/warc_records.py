"""Serialize and parse WARC 1.1 (ISO 28500) records, one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 4
READ_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class Capture:
    """Metadata for a single page fetch. ``date`` is an ISO 8601 UTC timestamp."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target_uri(self) -> str:
        """The URL with spaces and control characters escaped, since they would break a header."""
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            self.url or PLACEHOLDER_URL,
        )

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic ID, so a revisit can reference a response not yet written."""
        name = f"{self.page_id} {self.target_uri} {self.date} {payload_digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields and a content block containing an HTTP response."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def of(
        cls, capture: Capture, payload: bytes, original: Capture | None = None
    ) -> Record:
        """Build a response record, or a revisit record with no payload if ``original`` is given."""
        digest = _labelled_sha1(payload)
        http_header = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}"
        )
        block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
        fields = {
            "WARC-Type": REVISIT if original else RESPONSE,
            "WARC-Record-ID": capture.record_id(digest),
            "WARC-Date": capture.date,
            "WARC-Target-URI": capture.target_uri,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": str(len(block)),
        }
        if capture.page_id is not None:
            fields["Page-ID"] = str(capture.page_id)
        if original:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original.record_id(digest),
                "WARC-Refers-To-Target-URI": original.target_uri,
                "WARC-Refers-To-Date": original.date,
                "WARC-Truncated": "length",
            }
        return cls(fields, block)

    @classmethod
    def parse(cls, raw: bytes) -> Record:
        """Parse an uncompressed record, validating its length and, for responses, its digest."""
        header, _, body = raw.partition(BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name: value for name, _, value in (line.partition(": ") for line in lines)
        }
        record = cls(fields, body.removesuffix(BLANK_LINE))
        if version != VERSION or fields.get("Content-Length") != str(len(record.block)):
            raise CorruptArchiveError(f"malformed record: {header[:200]!r}")
        expected_digest = fields.get("WARC-Payload-Digest")
        if fields.get("WARC-Type") == RESPONSE and expected_digest != _labelled_sha1(
            record.payload
        ):
            raise CorruptArchiveError(
                f"wrong payload in {fields.get('WARC-Record-ID')}"
            )
        return record

    @property
    def capture(self) -> Capture:
        """The page ID, URL and fetch time from the record header."""
        page_id = self.fields.get("Page-ID")
        url = self.fields["WARC-Target-URI"]
        return Capture(
            int(page_id) if page_id else None,
            None if url == PLACEHOLDER_URL else url,
            self.fields["WARC-Date"],
        )

    @property
    def payload(self) -> bytes:
        """The body of the HTTP response; empty for revisit records."""
        return self.block.partition(BLANK_LINE)[2]

    @property
    def payload_digest(self) -> str:
        """The SHA-1 of the full payload in lower-case hex."""
        return base64.b32decode(
            self.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex()

    def compressed(self) -> bytes:
        """Serialize the record as a gzip member that can be decompressed independently."""
        header = "\r\n".join(
            [VERSION, *(f"{name}: {value}" for name, value in self.fields.items())]
        )
        raw = header.encode() + BLANK_LINE + self.block + BLANK_LINE
        return gzip.compress(raw, COMPRESSION_LEVEL, mtime=0)


def read_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Stream an archive's records, each with the offset and length of its gzip member."""
    offset, pending = 0, b""
    while pending := pending or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := archive.read(READ_BYTES)):
                raise CorruptArchiveError(f"the record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        length -= len(pending)
        yield offset, length, Record.parse(b"".join(parts))
        offset += length


def _labelled_sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
