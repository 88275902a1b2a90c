"""Decode archived HTTP bodies to text."""

from __future__ import annotations

import codecs
import re
import zlib

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# A page has to declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024
# zlib wbits values for gzip/zlib streams and raw deflate streams, respectively.
_WRAPPED = zlib.MAX_WBITS | 32
_BARE = -zlib.MAX_WBITS


class UnreadablePayload(ValueError):
    """Raised when a payload can't be decompressed. The message is the error code."""


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Bodies the crawler already decoded are returned as is."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def decompress_payload(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    """Decompress a gzip or deflate payload, raising if the result would exceed ``max_bytes``."""
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayload("unknown_content_encoding")
    for window_bits in (_WRAPPED, _BARE):
        try:
            decompressed = zlib.decompressobj(window_bits).decompress(
                payload, max_bytes + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise UnreadablePayload("inflates_too_far")
        return decompressed
    raise UnreadablePayload("corrupt_content_encoding")


def decode_text(payload: bytes, content_type: str) -> tuple[str, str]:
    """Return ``(text, encoding)``, trying declared charsets, then UTF-8, then Windows-1252."""
    declared = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if payload.startswith(bom)
    ]
    declared += _CHARSET.findall(content_type)
    if not declared:
        declared = _CHARSET.findall(payload[:_DECLARATION_BYTES].decode("latin-1"))
    for charset in (*declared, "utf-8"):
        try:
            encoding = codecs.lookup(charset).name
            # Browsers decode both ASCII and ISO-8859-1 as their superset, Windows-1252.
            encoding = "cp1252" if encoding in ("ascii", "iso8859-1") else encoding
            text = payload.decode(encoding, "replace")
        except (LookupError, ValueError):
            continue
        # Trust a declared charset despite errors, as the page may be truncated or slightly corrupt.
        if charset in declared or "�" not in text[:-1]:
            return text, encoding
    return payload.decode("cp1252", "replace"), "cp1252"
