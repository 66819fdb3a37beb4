"""Serialize and parse WARC 1.1 records (ISO 28500): a header, a blank line, a block, two CRLFs."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_BYTES = 1 << 20

# Far larger than any real header. Prevents a non-WARC file from exhausting memory.
MAX_HEADER_BYTES = 64 << 20

_BLANK_LINE = b"\r\n\r\n"
_PAGE_URN = re.compile(r"<urn:page:(-?\d+):\w+>")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecord(ValueError):
    """Raised when the next record in the stream is invalid or truncated."""


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and unfolding lines."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", header).split(b"\n")[1:]
    pairs = (line.split(b":", 1) for line in lines if b":" in line)
    return {
        name.lower().decode(errors="replace"): value.strip().decode(errors="replace")
        for name, value in pairs
    }


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    payload_bytes: int,
    payload_digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record without the payload if `refers_to` is set."""
    is_revisit = refers_to is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<urn:page:{page_id}:{payload_digest[:16]}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<urn:page:{refers_to}:{payload_digest[:16]}>" if is_revisit else None
        ),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_page_id(record_id: str | None) -> int | None:
    match = _PAGE_URN.fullmatch(record_id or "")
    return match and int(match[1])


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if re.fullmatch(r"[0-9]{1,18}", raw_length) else None


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a complete record into a row. A revisit's size and digest come from its headers."""
    header = record[: re.search(rb"\n\r?\n", record).end()]
    fields, http_header = _fields(header), b""
    payload = record[len(header) : len(header) + _parse_content_length(fields)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if fields.get("warc-type") == REVISIT:
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = _parse_content_length(_fields(http_header))
        digest = digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_page_id(fields.get("warc-record-id")),
        "refers_to": _parse_page_id(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(header)):
        is_blank = line in (b"\r\n", b"\n")
        if not header and is_blank:
            continue
        header += line
        if not header.startswith(b"WARC/"):
            raise MalformedRecord("a record does not start with its version")
        if is_blank:
            return bytes(header)
    if header:
        raise MalformedRecord("a header does not end")
    return b""


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise MalformedRecord("a block is cut short")
        remaining -= len(chunk)
        yield chunk
    yield _BLANK_LINE


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes in chunks.

    The chunks must be fully consumed before advancing to the next record. Record boundaries come
    from Content-Length, so a payload may contain arbitrary bytes.
    """
    while header := _read_header(stream):
        fields = _fields(header)
        if (length := _parse_content_length(fields)) is None:
            raise MalformedRecord("a record does not state its length")
        yield fields, _iter_record_chunks(stream, header, length)
