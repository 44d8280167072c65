"""Serialization and parsing of WARC 1.1 records and ``.warc.zst`` files.

A file starts with a skippable frame containing a Zstandard dictionary. Each record is compressed as a separate
frame to allow random access by offset, and the dictionary compensates for the poorer compression of small frames.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
NO_URL = "about:invalid"

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 2**14


class ArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its declared length or digest."""


@dataclass(frozen=True)
class Capture:
    """A single fetch of a page."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL escaped for use in a WARC header, or ``NO_URL`` if it is missing."""
        return (
            _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), self.url)
            if self.url
            else NO_URL
        )

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record id, so a revisit can reference a record written by another task."""
        return _record_id(f"{date} {self.page_id} {self.uri} {digest}")


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record that omits the payload."""
    digest = sha1_digest(payload)
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest, date),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record, which is the first record in a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: offerlens\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into headers (keyed by lower-case name) and content block, validating length and digest."""
    headers, body = split_message(record)
    block = body.removesuffix(_BLANK_LINE)
    if not record.startswith(b"WARC/") or headers.get("content-length") != str(
        len(block)
    ):
        raise ArchiveError(f"record {headers.get('warc-record-id')} is malformed")
    if (expected_digest := headers.get("warc-block-digest", "")).startswith(
        "sha1:"
    ) and expected_digest != sha1_digest(block):
        raise ArchiveError(
            f"record {headers.get('warc-record-id')} differs from its digest"
        )
    return headers, block


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading dictionary frame, or return empty bytes if there is no dictionary."""
    return (
        _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record in a file."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    buffer = b""
    while buffer := buffer + stream.read(max(_SKIPPABLE_HEADER.size - len(buffer), 0)):
        magic, size = _SKIPPABLE_HEADER.unpack_from(
            _fill_buffer(buffer, _SKIPPABLE_HEADER.size, stream)
        )
        if magic in _SKIPPABLE_MAGICS:
            size += _SKIPPABLE_HEADER.size
            buffer = _fill_buffer(buffer, size, stream)
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    _load_dictionary(buffer[_SKIPPABLE_HEADER.size : size])
                )
            buffer = buffer[size:]
        else:
            frame_decoder = decompressor.decompressobj()
            parts = []
            size = 0
            while not frame_decoder.eof:
                chunk = _fill_buffer(buffer or stream.read(_READ_BYTES), 1, stream)
                buffer = b""
                parts.append(frame_decoder.decompress(chunk))
                size += len(chunk)
            buffer = frame_decoder.unused_data
            size -= len(buffer)
            yield offset, size, b"".join(parts)
        offset += size


def _fill_buffer(buffer: bytes, min_size: int, stream: BinaryIO) -> bytes:
    if len(buffer) < min_size:
        buffer += stream.read(min_size - len(buffer))
    if len(buffer) < min_size:
        raise ArchiveError("the archive ends inside a frame")
    return buffer


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
