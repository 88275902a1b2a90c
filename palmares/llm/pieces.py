"""Chunk text of any length so it can be processed without materializing all its words."""

from __future__ import annotations

import re
from collections.abc import Iterator

CHUNK_CHARS = 2**18

_WHITE_SPACE = re.compile(r"[ \t-\r]")


def chunk_text(text: str) -> Iterator[tuple[int, str]]:
    """Yield consecutive ``(offset, chunk)`` pairs, splitting at ASCII whitespace."""
    start = 0
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + CHUNK_CHARS)
        stop = boundary.start() if boundary else len(text)
        yield start, text[start:stop]
        start = stop
