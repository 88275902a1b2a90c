"""A small synthetic competition dataset with a wide range of data quality issues.

IDs are sampled from short lists to produce duplicate and conflicting keys. The data is also skewed:
one event, team, athlete and workbook each account for about a third of the rows.
"""

from datetime import date, datetime, timedelta, timezone
from functools import cache
from random import Random

from palmares.model import EVENT_CATEGORIES, FORMS, MEDALS, SHEETS
from tests.xlsx_files import build_text_row, workbook

ATHLETE_IDS = [
    *range(1_000_000_000, 1_000_000_040),
    1_500_000_000,
    1_500_000_001,
    2_000_000_000,
]
TEAM_IDS = [*range(1, 25), 0, -3, 100_000_000, 100_000_001, 999_999_999]
EVENT_IDS = [*range(1, 30), 0, -1]
SURNAMES = [
    "Roux",
    "ROUX ",
    "Rous",
    "Rou",
    "Rouxe",
    "Éa",
    "éa",
    "d'Arc;\n--",
    "𠮷岚",
    "𠮷",
    " ",
]
COUNTRIES = [
    "Valdoranie",
    "valdoranie",
    "Valdoranie ",
    "Éloria",
    "Côte d'Ulm",
    "𝔃",
    "～",
]
DISCIPLINES = [
    "Ski alpin",
    "Ski alpin ",
    " Luge  de nuit",
    "Saut ",
    " Saut",
    " ",
    "Tir d'arc",
]
DATES = [date(2015, 12, 31), date(2016, 1, 1), date(2018, 3, 4), date(2024, 2, 29)]
BIRTH_DATES = [
    date(2001, 1, 1),
    date(1998, 1, 1),
    date(2026, 6, 1),
    date(2027, 1, 2),
    date(1, 1, 1),
]
MISSING_VALUES = [None, "", "null", "nULl", "NA", "#N/A", "-1.#IND"]
MALFORMED_VALUES = [
    "7.0",
    "7\n",
    "\t7",
    "7 7",
    "٧",
    " ",
    "x'y",
    "1" * 19,
    "2023-02-29",
    "0000-01-01",
]
WORKBOOK_NAMES = ["b.xlsx", "B.xlsx", "a.xlsx", "é.xlsx", "𝔃.xlsx", "～.xlsx"]


@cache
def tables() -> dict[str, list[tuple]]:
    rng = Random(7)

    def sample_skewed(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def maybe_null(value, non_null_rate=0.85):
        return value if rng.random() < non_null_rate else None

    def to_noisy_cell(value):
        random_value = rng.random()
        if value is None or random_value < 0.04:
            return rng.choice(MISSING_VALUES)
        if random_value < 0.08:
            return rng.choice(MALFORMED_VALUES)
        if isinstance(value, int) and random_value < 0.2:
            return f" {value:+014d} "
        return (
            f"{value} 99:00:00"
            if isinstance(value, date) and random_value < 0.5
            else str(value)
        )

    def generate_athlete():
        if rng.random() < 0.4:
            return (
                sample_skewed(SURNAMES),
                "Lea",
                COUNTRIES[0],
                "feminin",
                BIRTH_DATES[0],
            )
        category = sample_skewed(["feminin", "masculin"] * 5 + ["Feminin"])
        names = sample_skewed(SURNAMES), sample_skewed(["Lea", "Leo"])
        return (
            *names,
            sample_skewed(COUNTRIES),
            category,
            maybe_null(sample_skewed(BIRTH_DATES), 0.95),
        )

    def generate_event():
        form = rng.choice([*FORMS * 4, " Par  Équipe", "PAR COUPLE"])
        category = rng.choice([*EVENT_CATEGORIES * 4, "Féminin"])
        size = rng.choice([None, None, None, 2, 2, 3, 1, 0])
        name = rng.choice(["Sprint", "sprint", "Élan", "𝔃", "～"])
        return (
            name,
            form,
            sample_skewed([*DISCIPLINES, "Neuf"]),
            category,
            size,
            maybe_null(sample_skewed(DATES)),
        )

    def sample_participant_id():
        return sample_skewed(
            rng.choice([ATHLETE_IDS] * 5 + [TEAM_IDS] * 4 + [[2_000_000_001]])
        )

    base_timestamp = datetime(2023, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    saved_at = {
        src: base_timestamp + timedelta(seconds=n**9)
        for n, src in enumerate(WORKBOOK_NAMES)
    }
    saved_at["a.xlsx"] = None

    def generate_sheet_rows(num_rows, generate_values):
        row_keys = [
            (sample_skewed(WORKBOOK_NAMES), row_no)
            for row_no in rng.sample(range(2, 999), num_rows)
        ]
        return [
            (src, row_no, saved_at[src], *map(to_noisy_cell, generate_values()))
            for src, row_no in row_keys
        ]

    sheets = {
        "sheet_athletes": generate_sheet_rows(
            110,
            lambda: (
                sample_skewed(ATHLETE_IDS),
                *generate_athlete(),
                maybe_null(sample_skewed(TEAM_IDS), 0.6),
            ),
        ),
        "sheet_events": generate_sheet_rows(
            70, lambda: (sample_skewed(EVENT_IDS), *generate_event())
        ),
        "sheet_registrations": generate_sheet_rows(
            300, lambda: (sample_participant_id(), sample_skewed(EVENT_IDS))
        ),
        "sheet_results": generate_sheet_rows(
            60,
            lambda: (
                sample_skewed(EVENT_IDS),
                *(sample_participant_id() for _ in MEDALS),
            ),
        ),
    }

    def build_xlsx(src):
        return workbook(
            {
                sheet.tab: build_text_row(1, sheet.headers)
                + "".join(
                    build_text_row(r[1], r[3:])
                    for r in sorted(sheets[sheet.name])
                    if r[0] == src
                )
                for sheet in SHEETS
            }
        )

    registrations = [
        (
            numin,
            sample_skewed(EVENT_IDS),
            maybe_null(sample_skewed(ATHLETE_IDS[:30]), 0.6),
            maybe_null(sample_skewed(TEAM_IDS[:18]), 0.5),
        )
        for numin in rng.sample(range(1, 400), 250)
    ]
    medals = {}
    for numin, numep, *_ in rng.choices(registrations, k=110):
        winner_id = numin if rng.random() < 0.8 else rng.randrange(390, 420)
        medals[numep, rng.choice([*MEDALS * 5, "Or"])] = winner_id
    events = [(numep, *generate_event()) for numep in EVENT_IDS[:22]]
    return {
        **sheets,
        "workbooks": [(src, saved_at[src], build_xlsx(src)) for src in WORKBOOK_NAMES],
        "disciplines": [(name,) for name in DISCIPLINES],
        "sport_events": [(*row[:5], row[6], row[5]) for row in events],
        "athletes": [
            (numsp, *generate_athlete()) for numsp in ATHLETE_IDS if numsp % 4 != 3
        ],
        "teams": [
            (numeq, sample_skewed(COUNTRIES)) for numeq in TEAM_IDS if numeq % 4 != 3
        ],
        "memberships": sorted(
            {(sample_skewed(ATHLETE_IDS), sample_skewed(TEAM_IDS)) for _ in range(90)}
            | {(3, 9)}
        ),
        "registrations": registrations,
        "medals": [(*medal_key, numin) for medal_key, numin in medals.items()],
    }
