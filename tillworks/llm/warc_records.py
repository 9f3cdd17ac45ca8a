"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import zstandard

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_READ_BYTES = 1 << 24
# HTML requires the charset declaration to appear within this many leading bytes.
_CHARSET_SNIFF_BYTES = 1_024
# Decompress in small chunks so that the output size limit is enforced early.
_INFLATE_BYTES = 1_024

# Decompressors to try for each content encoding. Servers send deflate both with and without a header.
_ZLIB = partial(zlib.decompressobj, zlib.MAX_WBITS | 32), partial(
    zlib.decompressobj, -zlib.MAX_WBITS
)
_DECOMPRESSORS = {
    **dict.fromkeys(("gzip", "x-gzip", "deflate"), _ZLIB),
    "zstd": (lambda: zstandard.ZstdDecompressor().decompressobj(),),
}

Headers = list[tuple[str, str]]


class MalformedRecord(ValueError):
    """Raised when a record or its payload cannot be parsed."""


class OversizedPayload(ValueError):
    """Raised when a decompressed payload exceeds the caller's size limit."""


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, headers in their original order and case, and a body."""

    first_line: str
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        head, *body = _HEADER_END.split(raw, maxsplit=1)
        first_line, *lines = _HEADER_FOLD.sub(" ", _decode_with_fallback(head)).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def get(self, name: str) -> str:
        """Return a header's first value, or an empty string if it is missing. `name` must be lowercase."""
        for header_name, value in self.headers:
            if header_name.lower() == name:
                return value
        return ""

    def declared_length(self) -> int | None:
        length = self.get("content-length")
        return int(length) if length.isdecimal() and len(length) < 20 else None


def parse_record(raw: bytes) -> Message:
    """Parse one WARC record into a message whose body is exactly the content block."""
    record = Message.parse(raw)
    length = record.declared_length()
    if not record.first_line.startswith("WARC/") or not record.get("warc-record-id"):
        raise MalformedRecord("This is no WARC record with an id.")
    if length is None or length > len(record.body):
        raise MalformedRecord("The block is cut short or has no length.")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a record without the two CRLFs that terminate it in a file. Empty headers are omitted."""
    lines = [f"{name}: {value}".replace("\r", " ") for name, value in headers if value]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def split_archive(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record. After corrupt data, resume at the next WARC version line."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            offset, parts = archive.tell() - len(line), [line]
            while parts[-1].strip():
                parts.append(archive.readline())
            remaining = Message.parse(b"".join(parts)).declared_length()
            while remaining and (part := archive.read(min(remaining, _READ_BYTES))):
                parts.append(part)
                remaining -= len(part)
            yield offset, b"".join(parts)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def verify_digest(declared: str, content: bytes) -> bool | None:
    """Check content against a hex or base32 `algorithm:value` digest. Return None if missing or unsupported."""
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the body without chunked transfer encoding. Some crawlers dechunk it but leave the header."""
    if "chunked" not in response.get(
        "transfer-encoding"
    ).lower() or not _CHUNK_SIZE.match(response.body):
        return response.body
    chunks, offset = [], 0
    while (match := _CHUNK_SIZE.match(response.body, offset)) and (
        size := int(match[1], 16)
    ):
        offset = min(match.end() + size, len(response.body))
        chunks.append(response.body[match.end() : offset])
    return b"".join(chunks)


def inflate(
    response: Message, payload: bytes, max_bytes: int | None = None
) -> tuple[bytes, bool]:
    """Decompress the payload according to its Content-Encoding. Return the content and whether it is complete."""
    is_complete = True
    for encoding in reversed(
        response.get("content-encoding").lower().replace(",", " ").split()
    ):
        if encoding == "identity" or not payload:
            continue
        attempts = (
            _decompress_members(payload, factory, max_bytes)
            for factory in _DECOMPRESSORS.get(encoding, ())
        )
        payload, reached_eof = next(filter(any, attempts), (None, False))
        if payload is None:
            raise MalformedRecord(f"The payload can't be inflated as {encoding}.")
        is_complete &= reached_eof
    return payload, is_complete


def decode_text(response: Message, content: bytes) -> str:
    """Decode content using the charset from its BOM, Content-Type header or markup, falling back to a guess."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        response.get("content-type").encode() + b" " + content[:_CHARSET_SNIFF_BYTES]
    )
    for charset in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        with suppress(LookupError, ValueError):
            # Browsers treat ASCII and ISO-8859-1 as Windows-1252, and pages rely on that.
            charset = (
                "cp1252"
                if codecs.lookup(charset).name in ("ascii", "iso8859-1")
                else charset
            )
            return content.decode(charset, "replace")
    return _decode_with_fallback(content)


def _decompress_members(
    payload: bytes, decompressor_factory: Callable, max_bytes: int | None
) -> tuple[bytes, bool]:
    """Decompress concatenated members as far as possible. Return the content and whether it is complete."""
    content = bytearray()
    decompressor = decompressor_factory()
    try:
        for offset in range(0, len(payload), _INFLATE_BYTES):
            chunk = payload[offset : offset + _INFLATE_BYTES]
            while chunk := chunk.lstrip(b"\0\r\n") if decompressor.eof else chunk:
                decompressor = (
                    decompressor_factory() if decompressor.eof else decompressor
                )
                content += decompressor.decompress(chunk)
                if max_bytes is not None and len(content) > max_bytes:
                    raise OversizedPayload(
                        f"The payload inflates beyond {max_bytes} bytes."
                    )
                chunk = decompressor.unused_data if decompressor.eof else b""
    except (zlib.error, zstandard.ZstdError):
        return bytes(content), False
    return bytes(content), decompressor.eof


def _decode_with_fallback(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")
