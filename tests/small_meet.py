"""A synthetic meet dataset small enough to compute every expected result by hand."""

from palmares.operators.frames import small_frame
from palmares.sources.tables import SCHEMAS

SHEET_LINES = {
    "sheet_athletes": [
        "1000,Aubert,Lea,France,feminin,2000-01-01,1",
        "1001,D'Arcy;,Noe,France,masculin,2000-01-01,1",
        "1002,Blanc,Eva,Suisse,feminin,1990-07-01,1",
        "1000,Aubert,Lea,France,feminin,2000-01-01,2",
        "1001,D'Arcy;,Noe,France,masculin,2000-01-01,2",
        "1003,Berg,Ida,Norvege,feminin,2001-01-01,3",
        "1004,Dahl,Ola,Norvege,masculin,1995-03-15 00:00:00,3",
        "1005,Rossi,Gia,Italie,feminin,1998-12-31,null",
        "1600,Conti,Mia,Italie,feminin,1999-01-01,",
    ],
    "sheet_events": [
        "1,Descente,individuelle,Ski alpin,feminin,,2026-02-08",
        "2,Descente,individuelle,Ski alpin,masculin,,",
        "3,Relais,par equipe,Biathlon,mixte,3,2026-02-10",
        "4,Danse,par couple,Patinage,mixte,,2026-02-11",
        "5,Simple,individuelle,Luge,mixte,0,2026-02-12",
    ],
    "sheet_registrations": [
        *("1000,1", "1003,1", "1600,1", "1000,1", "1001,2", "1004,2"),
        *("1,3", "2,4", "3,4", ",4", "2500,2"),
    ],
    "sheet_results": [
        "1,1003,1000,1600",
        "2,1004,1001,",
        "3,1,,",
        "4,3,2,",
        "1,,,1003",
    ],
}


def build_sheet_rows(**extra_lines: list[str]) -> dict[str, list[tuple]]:
    """Return the rows of the four raw sheets, appending any extra lines given by sheet name."""
    return {
        name: [
            ("meet.xlsx", row_no, None, *line.split(","))
            for row_no, line in enumerate(lines + extra_lines.get(name, []), start=2)
        ]
        for name, lines in SHEET_LINES.items()
    }


def build_sheet_dataframes(spark, **extra_lines: list[str]):
    return {
        name: small_frame(spark, rows, SCHEMAS[name])
        for name, rows in build_sheet_rows(**extra_lines).items()
    }
