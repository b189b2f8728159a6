"""Serialization and streaming parsing of WARC records (ISO 28500)."""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

VERSION_PREFIX = b"WARC/1."
RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string,"
    " http_start string, fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary,"
    " file string"
)
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"[\r\n]*WARC/1\.\d+\r\n")
_MAX_HEADER_BYTES = 2**24


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is ``None``."""
    fields = serialize_fields({**headers, "Content-Length": len(block)})
    return zlib.compress(
        b"".join([VERSION_PREFIX, b"1\r\n", fields, b"\r\n", block, _BLANK_LINE]),
        3,
        wbits=31,
    )


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def without_final_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte from gzip members, for a writer that terminates each row with a zero byte.

    The last byte is the most significant byte of the member's length. If it is nonzero, append an empty member first.
    """
    return (
        members if members.endswith(b"\0") else members + gzip.compress(b"", mtime=0)
    )[:-1]


def parse_records(chunks: Iterable[bytes], file_path: str) -> Iterator[dict]:
    """Parse chunks of an uncompressed archive into ``RECORDS_SCHEMA`` dicts. Raise if it is corrupt or truncated."""
    buffer = bytearray()
    headers = None
    block_slice = slice(0)
    for chunk in chunks:
        buffer += chunk
        while True:
            if headers is None and (start := _RECORD_START.match(buffer)):
                if (end := buffer.find(_BLANK_LINE, start.end())) >= 0:
                    headers = _parse_fields(buffer[start.end() : end])
                    if not headers.get("content-length", "").isdecimal():
                        raise ValueError(f"A record of {file_path} has no valid length")
                    block_slice = slice(
                        end + len(_BLANK_LINE),
                        end + len(_BLANK_LINE) + int(headers["content-length"]),
                    )
            if headers is None or len(buffer) < block_slice.stop:
                break
            yield {
                **_parse_record(headers, bytes(buffer[block_slice])),
                "file": file_path,
            }
            del buffer[: block_slice.stop]
            headers = None
        if headers is None and len(buffer) > _MAX_HEADER_BYTES:
            break
    if buffer.strip():
        raise ValueError(f"{file_path} is damaged or cut off")


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict:
    content_type = headers.get("content-type", "")
    http_start = None
    fields = {}
    payload = block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        start_line, _, header_lines = http_head.partition(b"\r\n")
        http_start = start_line.decode(errors="replace")
        fields = _parse_fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(block), b""
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall(r"<[^>]*>", headers.get("warc-concurrent-to", "")),
        "refers_to": headers.get("warc-refers-to"),
        "http_start": http_start,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload": payload,
    }


def _parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, unfolding continuation lines and joining repeated fields."""
    fields: dict[str, str] = {}
    for line in (
        lines.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
