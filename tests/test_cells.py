import re
from datetime import date
from itertools import product

from palmares.functions import cells
from palmares.model import SINGLE_MEET_IDS
from palmares.operators.frames import small_frame


def read(spark, expression: str, texts) -> dict:
    df = small_frame(spark, [(text,) for text in texts], "cell string").repartition(2)
    return dict(df.selectExpr("cell", expression).collect())


def test_detects_missing_cells(spark):
    missing = [None, "null", "NULL", "nUlL", *cells.MISSING_MARKERS]
    present = [" ", " null", "na", "none", "N/A ", "0"]
    expected = dict.fromkeys(missing, True) | dict.fromkeys(present, False)
    assert read(spark, cells.is_missing("cell"), expected) == expected


def test_parses_integers(spark):
    expected = {
        "7": 7,
        "007": 7,
        " +7  ": 7,
        "-0": 0,
        "-12": -12,
        "9" * 18: 10**18 - 1,
        "10": 10,
    }
    malformed = [
        "7.0",
        "7.",
        "1e3",
        "7\n",
        "7\t",
        "\t7",
        "7\xa0",
        "7 7",
        "+",
        "+-7",
        "٧",
        "7L",
        ":",
    ]
    too_long = ["1" * 19, "0" * 18 + "7", "9" * 17 + "\t"]
    expected |= dict.fromkeys([*malformed, *too_long, "", None])
    assert read(spark, cells.as_integer("cell"), expected) == expected


def test_integer_parsing_matches_reference_regex_on_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("019 +-.\t", repeat=length)
    ]
    expected = {
        text: int(text) if re.fullmatch(r" *[+-]?\d+ *", text) else None
        for text in texts
    }
    assert read(spark, cells.as_integer("cell"), texts) == expected


def test_parses_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 99:99:99": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    out_of_range = ["2023-02-29", "0000-01-01", "2024-13-01"]
    malformed = [
        "2024",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T10:00:00",
    ]
    expected |= dict.fromkeys([*out_of_range, *malformed, None])
    assert read(spark, cells.as_date("cell"), expected) == expected


def test_normalizes_integer_participants_and_preserves_other_text(spark):
    expected = {" 007": "7", "7.0": "7.0", " ": " ", "Null": None}
    assert read(spark, cells.normalize_participant("cell"), expected) == expected


def test_participant_kind_changes_at_athlete_id_range_boundaries(spark):
    expected = {"-1": "team", "999": "team", "1000": "athlete", "2000": "athlete"}
    expected |= {"2001": "unknown", "x": "unknown"}
    kind_expr = cells.participant_kind(cells.as_integer("cell"), SINGLE_MEET_IDS)
    assert read(spark, kind_expr, expected) == expected
