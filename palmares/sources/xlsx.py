"""The text of the cells in one XLSX file, streamed row by row inside a task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_letters
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

# Ids of the number formats that the file standard reserves for dates and times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
# Parts of a format code that say nothing about the value: literals, colours, locales, padding.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_PLACEHOLDER = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
_LETTER_VALUES = {letter: index % 26 + 1 for index, letter in enumerate(ascii_letters)}
_CHUNK_BYTES = 2**16


class Workbook:
    """An open XLSX file. A damaged one raises, when it is opened or while its rows are read."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        links = self._links(main_part)
        parts = dict(links.values())
        book = self._parse(main_part)
        self.tabs = {
            sheet.get("name"): links[link][1]
            for sheet in book.find("{*}sheets")
            for attribute, link in sheet.items()
            if attribute.endswith("}id")
        }
        from_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.findall("{*}workbookPr")
        )
        self._day_zero = _EPOCH_1904 if from_1904 else _EPOCH_1900
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared = (
            self._stream(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_texts = [_extract_text(item) for item in shared]

    def rows(self, tab: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Each row's number and its non-empty cells by column number, both counted from 1."""
        row_no = 0
        for row in self._stream(self.tabs[tab], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            namespace = row.tag.removesuffix("row")
            cells, column = {}, 0
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                if text := self._cell_text(cell, namespace):
                    cells[column] = text
            yield row_no, cells

    def _cell_text(self, cell: Element, namespace: str) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(map(_extract_text, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v")
        if not value:
            return None
        if kind == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return self._moment(value) if is_date else _format_number(value)
        if kind == "s":
            return self._shared_texts[int(value)]
        if kind == "b":
            return str(value.strip() in ("1", "true"))
        if kind == "d":
            return datetime.fromisoformat(value[:19]).isoformat(" ")
        return _unescape(value)

    def _moment(self, days: str) -> str:
        try:
            return (
                self._day_zero + timedelta(seconds=round(float(days) * 86_400))
            ).isoformat(" ")
        except OverflowError:
            return _format_number(days)

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom in styles.findall("{*}numFmts/{*}numFmt"):
            code = _FORMAT_DECORATION.sub("", custom.get("formatCode", ""))
            is_date[int(custom.get("numFmtId"))] = bool(_DATE_PLACEHOLDER.search(code))
        return {
            str(index)
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """What ``part`` points at: link id to the role and path of another part of the file."""
        folder, name = posixpath.split(part)
        return {
            link.get("Id"): (
                posixpath.basename(link.get("Type")),
                posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip(
                    "/"
                ),
            )
            for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _parse(self, part: str) -> Element:
        return fromstring(self._archive.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """The children of one element of a part, which is never held in memory whole."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    # The last child may be cut short by the end of the chunk.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + _LETTER_VALUES[letter]
    return number


def _extract_text(item: Element) -> str:
    """Plain text, or the styled runs of rich text put together. Phonetic hints are left out."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    runs = [
        run
        for child in item
        for run in (child if child.tag.endswith("}r") else [child])
    ]
    return _unescape("".join(run.text or "" for run in runs if run.tag.endswith("}t")))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(value: str) -> str:
    """The shortest decimal form, without an exponent and without a point for whole numbers."""
    if value.isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) or 0.0)).normalize(), "f")
