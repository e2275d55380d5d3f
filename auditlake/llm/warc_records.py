"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from auditlake.llm.seekable import CorruptBundleError

# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_VERSION = "WARC/1.1"
_DOUBLE_CRLF = b"\r\n\r\n"


class Page(NamedTuple):
    """A page to write. If `refers_to` is set, it is written as a revisit of that page."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Revisits carry the payload size and digest, but no `payload`."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    record_id: str
    url: str
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, record_id string, url string, payload binary"
)


def format_record(page: Page, date: str) -> tuple[str, bytes]:
    """Serialize `page` as a WARC record and return its deterministic id and its bytes."""
    digest = _payload_digest(page.payload)
    record_id = _record_id(page.page_id, page.url, digest, date)
    headers = {
        "WARC-Type": "response" if page.refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page.page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if page.refers_to is None:
        block += page.payload
    else:
        original_id = _record_id(page.refers_to, page.refers_to_url, digest, date)
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{original_id}>"
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(page.refers_to_url)
        headers["WARC-Refers-To-Date"] = date
        headers["WARC-Refers-To-Page-ID"] = page.refers_to
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    return record_id, _format_header(_VERSION, headers) + block + _DOUBLE_CRLF


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse the WARC records in `data`, validating each payload's size and digest."""
    start = 0
    while start < len(data):
        if not data.startswith(_VERSION.encode(), start):
            raise CorruptBundleError(f"No record starts at byte {start}.")
        headers, block_start = _parse_header(data, start)
        http_headers, payload_start = _parse_header(data, block_start)
        end = block_start + int(headers["Content-Length"])
        page_id = headers.get("WARC-Page-ID")
        refers_to = headers.get("WARC-Refers-To-Page-ID")
        record = Record(
            page_id=None if page_id is None else int(page_id),
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            record_type=headers["WARC-Type"],
            refers_to=None if refers_to is None else int(refers_to),
            record_id=headers["WARC-Record-ID"].strip("<>"),
            url=headers["WARC-Target-URI"],
            payload=(
                data[payload_start:end] if headers["WARC-Type"] == "response" else None
            ),
        )
        expected = record.payload_bytes, record.payload_digest
        if (
            record.payload is not None
            and (len(record.payload), _payload_digest(record.payload)) != expected
        ):
            raise CorruptBundleError(
                f"The payload of {record.record_id} is not the one written."
            )
        yield record
        start = end + len(_DOUBLE_CRLF)


def _format_header(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_DOUBLE_CRLF, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_DOUBLE_CRLF)


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII to prevent header injection."""
    return quote(url or NO_URL, safe=string.punctuation)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_escape_uri(url)} {page_id} {digest} {date}"
    ).urn
