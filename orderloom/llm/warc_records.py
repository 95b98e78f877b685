"""Serialize captures to WARC 1.1 records (ISO 28500), and parse records of any type."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

_UNSAFE_IN_URI = re.compile(r'[\x00-\x20\x7f<>"]')
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")
_HEADER_PATTERN = re.compile(r"^([^:\s]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")


class Capture(NamedTuple):
    """A page to archive. It is written as a revisit if ``refers_to`` references the record storing its payload."""

    page_id: int | None
    url: str
    payload: bytes
    digest: str
    request_id: str
    response_id: str
    metadata_id: str
    refers_to: str | None


class Record(NamedTuple):
    """A parsed record. ``http_head`` holds any HTTP start line and headers, and ``payload`` the rest of the block."""

    record_id: str
    warc_type: str
    target_uri: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    payload_digest: str | None
    http_head: str | None
    payload: bytes


def render_capture(capture: Capture, date: str) -> bytes:
    """Serialize the request, response (or revisit) and metadata records, each gzipped separately as readers expect."""
    url = _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), capture.url)

    def render_record(
        warc_type: str, record_id: str, headers: str, block: bytes
    ) -> bytes:
        warc_header = (
            f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {url}\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
        return (
            compressor.compress(warc_header.encode() + block + b"\r\n\r\n")
            + compressor.flush()
        )

    host, path = _HOST_AND_PATH.match(url).groups("")
    request_head = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    response_head %= len(capture.payload)
    metadata = (
        b""
        if capture.page_id is None
        else f"{PAGE_ID_FIELD}: {capture.page_id}\r\n".encode()
    )
    link = f"WARC-Concurrent-To: <{capture.response_id}>\r\n"
    payload_headers = f"WARC-Payload-Digest: sha1:{capture.digest}\r\nContent-Type: application/http; msgtype=response"
    if capture.refers_to is None:
        response = render_record(
            "response",
            capture.response_id,
            payload_headers,
            response_head + capture.payload,
        )
    else:
        revisit_headers = f"WARC-Refers-To: <{capture.refers_to}>\r\nWARC-Profile: {REVISIT_PROFILE}\r\n"
        response = render_record(
            "revisit",
            capture.response_id,
            revisit_headers + payload_headers,
            response_head,
        )
    return (
        render_record(
            "request",
            capture.request_id,
            link + "Content-Type: application/http; msgtype=request",
            request_head,
        )
        + response
        + render_record(
            "metadata",
            capture.metadata_id,
            link + "Content-Type: application/warc-fields",
            metadata,
        )
    )


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    text = b"".join(lines).decode("utf-8", "replace").replace("\r", "")
    return [
        (name.lower(), value.replace("\n", "").strip(" \t<>"))
        for name, value in _HEADER_PATTERN.findall(text)
    ]


def parse_records(stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield the records of an archive. Malformed or truncated records raise ``ValueError`` and are never skipped."""
    for index, version in enumerate(
        line for line in iter(stream.readline, b"") if line.strip()
    ):
        headers = _read_headers(stream)
        fields = dict(headers)
        length = fields.get("content-length", "")
        if not (
            version.startswith(b"WARC/")
            and length.isdigit()
            and {"warc-record-id", "warc-type"} <= fields.keys()
        ):
            raise ValueError(
                f"Record {index} of {archive_name} has no valid WARC header"
            )
        block, http_head = stream.read(int(length)), None
        if len(block) < int(length):
            raise ValueError(f"Record {index} of {archive_name} is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            separator = _END_OF_HTTP_HEAD.search(block)
            http_head = block[: separator.start()].decode("utf-8", "replace")
            block = block[separator.end() :]
        yield Record(
            fields["warc-record-id"],
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            [value for header, value in headers if header == "warc-concurrent-to"],
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"),
            http_head,
            block,
        )
