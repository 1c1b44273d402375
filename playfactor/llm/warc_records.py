"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_TARGET_URI = "about:blank"


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record for a page, or a revisit record if it has an ``original``."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["key"])
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["n_bytes"],
    }
    return _encode_record(
        headers, _encode_headers(b"HTTP/1.1 200 OK", http_headers) + page["payload"]
    )


def build_warcinfo_record(file_name: str, first_key: bytes, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name.encode() + first_key),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: playfactor\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(compressed_file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in a file, raising an error on a corrupt record."""
    stream = gzip.GzipFile(fileobj=compressed_file, mode="rb")
    while version := stream.readline():
        if version.rstrip() != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = {
            name: value.strip()
            for name, value in (line.split(":", 1) for line in lines)
        }
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            url = headers["WARC-Target-URI"]
            digest = headers["WARC-Payload-Digest"]
            yield {
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": None if url == _DEFAULT_TARGET_URI else url,
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "response_id": headers.get("WARC-Refers-To"),
                "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
                "payload": block.partition(_BLANK_LINE)[2],
            }


def _encode_record(headers: dict, block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers(_VERSION, headers) + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def _encode_headers(first_line: bytes, headers: dict) -> bytes:
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    return b"\r\n".join([first_line, *lines]) + _BLANK_LINE


def _digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(key: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, key.hex()).urn}>"


def _escape_url(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _DEFAULT_TARGET_URI
