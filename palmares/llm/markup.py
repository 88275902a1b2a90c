"""Tokenize HTML into tags and text in linear time, tolerating malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed constructs match to the end of the input, so no alternative scans ahead and backtracks.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe|noscript|noembed|noframes)(?![^\s/>])({_ATTRIBUTES})
            (?:(?<=/)>|>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Tag(NamedTuple):
    """An HTML tag. ``content`` holds the non-visible raw text of script, style, title, etc."""

    name: str
    closing: bool
    attributes: str
    content: str | None = None

    def parsed_attributes(self) -> dict[str, str]:
        matches = reversed(_ATTRIBUTE.findall(self.attributes))
        return {
            name.lower(): decode_references("".join(value)) for name, *value in matches
        }


def tokenize(html: str) -> Iterator[Tag | str]:
    """Yield tags and the decoded text between them, skipping comments."""
    parts = iter(_MARKUP.split(html))
    if leading_text := next(parts):
        yield decode_references(leading_text)
    for raw_name, raw_attributes, content, slash, name, attributes, text in zip(
        *[parts] * 7
    ):
        if name:
            yield Tag(name.lower(), bool(slash), attributes)
        elif raw_name:
            yield Tag(raw_name.lower(), False, raw_attributes, content or "")
        if text:
            yield decode_references(text)


def decode_references(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits to stay within Python's integer
    parsing limit. This is safe because eight digits already exceed the maximum code point.
    """
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def plain_text(tokens: Iterable[Tag | str]) -> str:
    """Render tokens as plain text, with one line per non-empty block and whitespace collapsed."""
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if isinstance(token, str):
            blocks[-1].append(token)
        elif blocks[-1] and token.name in BLOCK_TAGS:
            blocks.append([])
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
