"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"WARC/1."
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
CONTENT_LENGTH = re.compile("[0-9]{1,18}")
GZIP_LEVEL = 3
MAX_MEMBER_BYTES = 2**24 - 1

RECORD_COLUMNS = (
    "record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, http_line string, fields array<struct<name string, value string>>, payload binary, "
    "payload_bytes bigint, payload_digest string, intact boolean"
)


class Record(NamedTuple):
    """A parsed WARC record.

    ``fields`` holds the HTTP headers or WARC fields, with lowercase names. The payload is the content
    after them, and the digest is computed from the payload. ``intact`` is false if the record is
    truncated or does not match its declared SHA-1.
    """

    record_id: str | None
    record_type: str | None
    date: str | None
    target_uri: str | None
    concurrent_to: list[str]
    refers_to: str | None
    http_line: str | None
    fields: list[tuple[str, str]]
    payload: bytes
    payload_bytes: int
    payload_digest: str
    intact: bool


def sha1_base32(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 as used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record and gzip it independently so that readers can seek to it.

    The last byte is always 0: it is the most significant byte of the size in the gzip trailer, and
    each member is kept below 16 MiB. Larger records are split across several members.
    """
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    members = (
        record[offset : offset + MAX_MEMBER_BYTES]
        for offset in range(0, len(record), MAX_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(member, GZIP_LEVEL, wbits=31) for member in members)


def parse(parts: Iterable[bytes], separator: bytes) -> Iterator[Record]:
    """Parse the records of an archive that was split into ``parts`` on ``separator``.

    A block is delimited only by its ``Content-Length``, so it can contain anything, including other records.
    Bytes that do not start a record with a valid ``Content-Length`` are skipped.
    """
    chunks = _split_on_blank_lines(parts, separator)
    for chunk in chunks:
        version_match = VERSION_LINE.search(chunk)
        headers = _fields(chunk[version_match.end() :]) if version_match else []
        content_length = dict(headers).get("content-length", "")
        if CONTENT_LENGTH.fullmatch(content_length):
            block, remaining = [], int(content_length)
            while remaining > 0 and (next_chunk := next(chunks, None)) is not None:
                block.append(next_chunk[:remaining])
                remaining -= len(next_chunk)
            yield _parse_record(headers, b"".join(block), complete=remaining <= 0)


def _split_on_blank_lines(parts: Iterable[bytes], separator: bytes) -> Iterator[bytes]:
    """Yield the bytes of ``separator.join(parts)``, split after every blank line."""
    remainder = None
    for part in parts:
        *chunks, remainder = (
            part if remainder is None else remainder + separator + part
        ).split(BLANK_LINE)
        for chunk in chunks:
            yield chunk + BLANK_LINE
    if remainder:
        yield remainder


def _parse_record(
    headers: list[tuple[str, str]], block: bytes, complete: bool
) -> Record:
    get_header = dict(headers).get
    content_type = get_header("content-type", "")
    http_line = None
    fields = []
    payload = block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        start_line, _, header_lines = http_head.partition(b"\r\n")
        http_line = start_line.decode(errors="replace")
        fields = _fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block), b""
    digest, (algorithm, _, declared_digest) = sha1_base32(payload), get_header(
        "warc-payload-digest", ""
    ).partition(":")
    is_verifiable = (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and get_header("warc-type") != "revisit"
    )
    return Record(
        *map(
            get_header, ("warc-record-id", "warc-type", "warc-date", "warc-target-uri")
        ),
        concurrent_to=[
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        refers_to=get_header("warc-refers-to"),
        http_line=http_line,
        fields=fields,
        payload=payload,
        payload_bytes=len(payload),
        payload_digest=digest,
        intact=complete and (not is_verifiable or declared_digest.upper() == digest),
    )


def _fields(block: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines. A line that starts with whitespace continues the previous line."""
    lines = (
        block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return [
        (name.lower(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
