import html
import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from palmares.jobs.intake import scan_workbooks, workbook_intake
from palmares.model import ATHLETE_SHEET, EVENT_SHEET, SHEETS
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_tables
from palmares.sources.xlsx import Workbook
from tests.support import collect_row_counts, run_sql, write_tables
from tests.xlsx_files import build_text_row, workbook

REQUIRED_TABS = {
    sheet.tab: build_text_row(1, sheet.headers)
    for sheet in (ATHLETE_SHEET, EVENT_SHEET)
}
SHARED_STRINGS_XML = (
    "<si><t> two\nlines </t></si><si><t/></si>"
    "<si><r><rPr><b/></rPr><t>Bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>"
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " two\nlines "),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="s"><v>2</v></c>', "Bold"),
        ('<c t="inlineStr" s="1"><is><r><t>0</t></r><r><t>07</t></r></is></c>', "007"),
        (
            '<c t="inlineStr"><is><t>a_x000D_&amp;_x005F_x0041_</t></is></c>',
            "a\r&_x0041_",
        ),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="str"><f>A1</f><v>null</v></c>', "null"),
        ("<c><f>1+2</f><v>3</v></c>", "3"),
        ("<c><f>1+2</f></c>", None),
        ("<c><v>0</v></c>", "0"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>70.0</v></c>", "70"),
        ("<c><v>1.000000007E+9</v></c>", "1000000007"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-2.5E-7</v></c>", "-0.00000025"),
        ('<c s="1"><v>25569</v></c>', "1970-01-01 00:00:00"),
        ('<c s="2"><v>45351.520833333</v></c>', "2024-02-29 12:30:00"),
        ('<c s="1"><v>1000000007</v></c>', "1000000007"),
        ('<c s="3"><v>12</v></c>', "12"),
        ('<c t="d"><v>2024-02-29T10:00:00.000Z</v></c>', "2024-02-29 10:00:00"),
    ],
)
def test_parses_cell_values_as_text(cell, text):
    reader = Workbook(workbook({"Tab": f"<row>{cell}</row>"}, SHARED_STRINGS_XML))
    assert list(reader.rows("Tab")) == [(1, {1: text} if text else {})]


def test_missing_row_and_cell_references_default_to_next_position():
    rows_xml = '<row r="4"><c r="AB4"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    reader = Workbook(workbook({"Tab": rows_xml}))
    assert list(reader.rows("Tab")) == [(4, {28: "1", 29: "2"}), (5, {2: "3"})]


def test_statuses_and_row_counts(spark, tmp_path, location):
    registrations_xml = build_text_row(
        1, ["note", "numEp", "numIn", "numEp"]
    ) + build_text_row(2, ["only a note"])
    registrations_xml += build_text_row(5, [None, "1", "7", "second numEp"])
    large_sheet_xml = (
        build_text_row(1, ["numIn", "numEp"]) + "<row><c><v>1</v></c></row>" * 60_000
    )
    results_xml = build_text_row(1, ["gold"]) + build_text_row(2, ["7"])
    # The corrupt files are synthetic test data.
    files = {
        "bare": workbook(REQUIRED_TABS),
        "full": workbook(
            {
                "Draft": "<",
                "LesResultats": results_xml,
                "LesInscriptions": registrations_xml,
                **REQUIRED_TABS,
            }
        ),
        "large": workbook({**REQUIRED_TABS, "LesInscriptions": large_sheet_xml}),
        "no tab": workbook(
            {"LesSportifsEQ": "", "lesepreuves": REQUIRED_TABS["LesEpreuves"]}
        ),
        "no header": workbook(
            {**REQUIRED_TABS, "LesInscriptions": build_text_row(2, ["1", "1"])}
        ),
        "wrong case": workbook(
            {**REQUIRED_TABS, "LesEpreuves": build_text_row(1, EVENT_SHEET.cells)}
        ),
        "null": None,
        "text": b"numIn;numEp",
        "cut off": workbook(REQUIRED_TABS)[:-40],
        "bad at the end": workbook(
            {**REQUIRED_TABS, "LesInscriptions": large_sheet_xml + "<row>"}
        ),
    }
    input_dir = write_tables(
        tmp_path, {"workbooks": [(k, None, v) for k, v in files.items()]}
    )
    expected_errors = {"no tab": "missing_tab"}
    expected_errors |= dict.fromkeys(["no header", "wrong case"], "missing_column")
    expected_errors |= dict.fromkeys(
        ["null", "text", "cut off", "bad at the end"], "corrupt"
    )

    assert set(collect_row_counts(workbook_intake(spark, input_dir))) == {
        ("bare", "ok", 0, 0, 0, 0),
        ("full", "ok", 0, 0, 1, 1),
        ("large", "ok", 0, 0, 60_000, 0),
        *(
            (src, status, None, None, None, None)
            for src, status in expected_errors.items()
        ),
    }
    assert set(
        collect_row_counts(
            scan_workbooks(spark, input_dir, location).filter("src != 'large'")
        )
    ) == {
        ("full", "LesInscriptions", 5, "numEp", "1"),
        ("full", "LesInscriptions", 5, "numIn", "7"),
        ("full", "LesResultats", 2, "gold", "7"),
    }
    quarantine_df = Snapshot.latest(spark, location)["unusable_workbooks"]
    assert dict(quarantine_df.select("src", "status").collect()) == expected_errors


def test_sheets_round_trip_through_workbooks(spark, odd_dir, location):
    scan_workbooks(spark, odd_dir, location)
    source_tables = open_tables(spark, odd_dir)
    landed_tables = open_tables(spark, location)
    for sheet in SHEETS:
        expected_df = (
            source_tables[sheet.name]
            .replace("", None)
            .dropna("all", subset=list(sheet.cells))
        )
        assert collect_row_counts(landed_tables[sheet.name]) == collect_row_counts(
            expected_df
        ), sheet.name


def parse_tabs_with_regex(content: bytes) -> dict[str, dict[tuple[int, str], str]]:
    """Return ``{tab: {(row, column): text}}``. A naive reference parser, for the sample files only."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    def parse_cell(attributes: str, xml: str) -> str:
        if 't="s"' in attributes:
            return extract_text(
                parts["sharedStrings.xml"].split("<si>")[int(extract_text(xml)) + 1]
            )
        if "s=" in attributes:
            return str(
                datetime(1970, 1, 1) + timedelta(days=float(extract_text(xml)) - 25569)
            )
        return (
            extract_text(xml)
            if "t=" in attributes
            else extract_text(xml).removesuffix(".0")
        )

    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"])
    )
    cell_pattern = re.compile(r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', re.DOTALL)
    return {
        tab: {
            (int(row), column): parse_cell(*rest)
            for column, row, *rest in cell_pattern.findall(parts[targets[rel_id]])
        }
        for tab, rel_id in re.findall(
            r'name="(\w+)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
        )
    }


def test_scan_of_sample_files_matches_regex_parser(spark, larger_sample_dir):
    expected = []
    for file in run_sql(
        larger_sample_dir, "SELECT src, xlsx FROM workbooks"
    ).to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(file["xlsx"])):
            continue
        tabs = parse_tabs_with_regex(file["xlsx"])
        cell_records = []
        is_valid = True
        for sheet in SHEETS:
            cells = tabs.get(sheet.tab, {})
            headers = {
                column: text for (row, column), text in cells.items() if row == 1
            }
            if sheet.tab_required or (sheet.headers_required and sheet.tab in tabs):
                is_valid &= set(sheet.headers) <= set(headers.values())
            cell_records += [
                (file["src"], sheet.tab, row, headers[column], text)
                for (row, column), text in cells.items()
                if row > 1 and text and headers.get(column) in sheet.headers
            ]
        expected += cell_records if is_valid else []
    assert expected
    assert collect_row_counts(scan_workbooks(spark, larger_sample_dir)) == Counter(
        expected
    )


def test_no_workbooks(spark, empty_dir):
    assert collect_row_counts(workbook_intake(spark, empty_dir)) == Counter()
    assert collect_row_counts(scan_workbooks(spark, empty_dir)) == Counter()
