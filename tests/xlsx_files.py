"""Helpers for building XLSX test files from raw XML."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Styles 1 and 2 are date formats. Style 3 is numeric, though its quoted literal contains date format characters.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<numFmts><numFmt numFmtId="164" formatCode="[$-40C]dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_text_row(row_no: int, cells) -> str:
    """Build the XML for a row of inline string cells, omitting cells whose value is None."""
    cells_xml = "".join(
        f'<c r="{chr(ord("A") + index)}{row_no}" t="inlineStr">'
        f"<is><t>{escape(text, {'\r': '&#13;'})}</t></is></c>"
        for index, text in enumerate(cells)
        if text is not None
    )
    return f'<row r="{row_no}">{cells_xml}</row>'


def workbook(tabs: dict[str, str], shared_strings_xml: str = "") -> bytes:
    """Build an XLSX file from each tab's row XML and optional ``<si>`` shared string items."""

    def build_relationships(targets: list[tuple[str, str]]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="r{index}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(tabs)
    )
    targets = [("worksheet", f"/xl/tabs/{index}.xml") for index in range(len(tabs))]
    targets += [("styles", "styles.xml"), ("sharedStrings", "../xl/texts.xml")]
    parts = {
        "_rels/.rels": build_relationships([("officeDocument", "xl/book.xml")]),
        "xl/book.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/book.xml.rels": build_relationships(targets),
        "xl/styles.xml": _STYLES_XML,
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for index, rows_xml in enumerate(tabs.values()):
        xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/tabs/{index}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
