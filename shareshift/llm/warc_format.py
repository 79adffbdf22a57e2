"""Serialization and parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
# Marks a possible record start. The preceding blank line is deliberately omitted: at a buffer boundary,
# Hadoop's line reader can miss a delimiter whose prefix repeats within it.
RECORD_DELIMITER = b"\nWARC/"

HTTP_CONTENT_TYPE = "application/http"
FIELDS_CONTENT_TYPE = "application/warc-fields"

_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f<>]")


def format_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return b"WARC/1.1\r\n%b\r\n%b%b" % (
        format_fields({**headers, "Content-Length": len(block)}),
        block,
        BLANK_LINE,
    )


def escape_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line; a null or empty URL becomes ``about:blank``."""
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def parse_fields(text: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines, lowercasing names and unfolding continuation lines."""
    unfolded = (
        text.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    return [(name.lower(), value.strip()) for name, colon, value in lines if colon]


class PartialRecord:
    """A record being reassembled from chunks that were split on the record delimiter.

    The first chunk is almost always the whole record. Content-Length is used to detect a delimiter inside the block.
    """

    def __init__(self, chunk: bytes) -> None:
        header_end = chunk.find(BLANK_LINE[:-1])
        self._header = chunk if header_end < 0 else chunk[:header_end]
        self._fields = parse_fields(self._header)
        self._named = dict(self._fields)
        length = self._named.get("content-length", "")
        self._has_length = length.isdecimal() and len(length) < 19
        self._start = len(self._header) + len(BLANK_LINE)
        self._end = self._start + int(length) if self._has_length else len(chunk)
        self._pieces, self._size = [chunk], len(chunk)

    @property
    def complete(self) -> bool:
        return self._size >= self._end

    def extend(self, chunk: bytes) -> None:
        self._pieces.append(chunk)
        self._size += len(RECORD_DELIMITER) + len(chunk)

    def as_row(self) -> dict[str, object]:
        content = RECORD_DELIMITER.join(self._pieces)
        headers = self._named
        block = content[self._start : self._end]
        content_type = headers.get("content-type", "")
        http_head, _, payload = (
            block.partition(BLANK_LINE)
            if content_type.startswith(HTTP_CONTENT_TYPE)
            else (None, None, block)
        )
        has_valid_framing = (
            self._has_length
            and self.complete
            and not content[self._end :].strip(b"\r\n")
        )
        return {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
            "date": headers.get("warc-date"),
            "concurrent_to": _get_field_values(self._fields, "warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "header": self._header.partition(b"\r\n")[2].decode(errors="replace"),
            "http_head": (
                None if http_head is None else http_head.decode(errors="replace")
            ),
            "fields": (
                parse_fields(block)
                if content_type.startswith(FIELDS_CONTENT_TYPE)
                else []
            ),
            "payload": payload,
            "intact": has_valid_framing and "warc-record-id" in headers,
        }


def _get_field_values(fields: Iterable[tuple[str, str]], field_name: str) -> list[str]:
    return [value for name, value in fields if name == field_name]
