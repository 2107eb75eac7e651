"""Serialization and parsing of WARC 1.1 `response` and `revisit` records for HTML pages."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNKNOWN_URL = "about:blank"
_PAGE_ID_HEADER = "X-Page-ID"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_FIRST_BYTE = b"\x1f"
_GZIP_LEVEL = 2
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def render_record(record: dict[str, Any], default_date: str) -> bytes:
    """Serialize a record as a standalone gzip member. A record with an `original` is written as a revisit.

    The page's capture date, HTTP headers and block content type are preserved when present.
    """
    page = record["page"]
    original = record["original"]
    block = page.get("http_head")
    if block is None:
        block = _HTTP_HEADER_TEMPLATE % record["payload_bytes"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:uuid:{record['record_id']}>",
        "WARC-Date": page.get("date") or default_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['sha1']).decode()}",
        _PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{record['original_id']}>",
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": original.get("date") or default_date,
            "WARC-Truncated": "length",
        }
    else:
        block += record["payload"]
    fields |= {
        "Content-Type": page.get("block_type") or _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return compress_gzip_member(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + _DOUBLE_CRLF
    )


def compress_gzip_member(content: bytes) -> bytes:
    """Compress bytes into a gzip member that can be appended to any gzip file."""
    return zlib.compress(content, _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Parse response and revisit records from a plain or gzipped archive, given as byte chunks of any size.

    Other record types are skipped. A response's digest is computed from its payload. A corrupt archive
    raises an error.
    """
    stream = io.BufferedReader(_ChunkedStream(chunks))
    if stream.peek(1).startswith(_GZIP_FIRST_BYTE):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while (fields := _read_header_fields(stream)) is not None:
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("The archive ends inside a record.")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        page_id = fields.get(_PAGE_ID_HEADER.lower())
        record = {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "page_id": None if page_id is None else int(page_id),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "original_id": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "")
            .removeprefix("sha1:")
            .upper(),
        }
        block_type = fields.get("content-type", "application/octet-stream")
        http_head, separator, payload = (
            block.partition(_DOUBLE_CRLF)
            if block_type.startswith("application/http")
            else (b"", b"", block)
        )
        if separator or record["record_type"] == "response":
            record |= {"block_type": block_type, "http_head": http_head + separator}
        if record["record_type"] == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            record |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }
        yield record


class _ChunkedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks that buffers one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._current.readinto(buffer):
            return n_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(
            f"Expected the start of a WARC record, but found {version[:40]!r}."
        )
    fields, name = {}, ""
    while (line := stream.readline()).strip():
        if line[0] in b" \t":
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip(" ")
            )
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return fields


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or _UNKNOWN_URL)
