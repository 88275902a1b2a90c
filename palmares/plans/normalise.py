"""Normalise the athlete and event sheets into disciplines, events, teams, athletes and members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, translate, when

from palmares import model
from palmares.functions.cells import is_missing
from palmares.functions.text import lower_ascii, normalize_spaces
from palmares.model import (
    ATHLETE_SHEET,
    EVENT_SHEET,
    POSITION,
    TABLES,
    IdRanges,
    Tables,
)
from palmares.operators.constraints import (
    RAW_CELLS,
    Batch,
    Check,
    fails_any_check,
    domain_check,
    type_checks,
    required_checks,
    parse_rows,
    within,
)
from palmares.operators.joins import apply_bloom_filter
from palmares.operators.ordering import first_per_key

# Size must be null for individual events, 2 for pairs, and null or positive for teams.
INVALID_SIZE_FOR_FORM = f"""CASE formeep
    WHEN '{model.INDIVIDUAL_FORM}' THEN nbsportifsep IS NOT NULL
    WHEN '{model.PAIR_FORM}' THEN nbsportifsep IS DISTINCT FROM {model.PAIR_SIZE}
    WHEN '{model.TEAM_FORM}' THEN nbsportifsep <= 0
END"""


def disciplines(sheets: Tables, per: Sequence[str] = ()) -> Batch:
    """Extract every discipline in the event sheet, even if all its events are rejected."""
    rows = _first_rows(sheets[EVENT_SHEET.name], "nomdi", per=per)
    return Batch(
        rows, TABLES["disciplines"], required_checks("nomdi"), repeats_keys=False
    )


def sport_events(sheets: Tables, strict_sizes: bool = False) -> Batch:
    """Extract events, keeping the first valid row per event. Date and size are nullable."""
    rows = parse_rows(sheets[EVENT_SHEET.name], EVENT_SHEET.cells)
    return Batch(rows, TABLES["sport_events"], event_checks(strict_sizes))


def event_checks(strict_sizes: bool = False) -> list[Check]:
    """Return the validation checks for events.

    Size must be null or positive. With ``strict_sizes`` it must also match the event form.
    """
    invalid_size = INVALID_SIZE_FOR_FORM if strict_sizes else "nbsportifsep <= 0"
    return [
        *required_checks("numep", "nomep", "formeep", "nomdi", "categorieep"),
        *type_checks("numep", "nbsportifsep", "dateep"),
        domain_check("formeep", model.FORMS),
        domain_check("categorieep", model.EVENT_CATEGORIES),
        Check("nbsportifsep", "size", invalid_size),
    ]


def teams(sheets: Tables, ranges: IdRanges, per: Sequence[str] = ()) -> Batch:
    """Extract teams, taking each team's country from its first row.

    Deduplication runs before validation, so a team whose first row has no country is rejected
    even if a later row has one.
    """
    rows = _first_rows(sheets[ATHLETE_SHEET.name], "numeq", "pays", per=per)
    return Batch(rows, TABLES["teams"], team_checks(ranges), repeats_keys=False)


def prefilter_invalid_teams(
    sheets: Tables, ranges: IdRanges, per: Sequence[str] = ()
) -> Batch:
    """Return a superset of the ``teams`` that fail validation.

    A Bloom filter keeps most teams with no invalid rows out of the shuffle.
    """
    rows = parse_rows(sheets[ATHLETE_SHEET.name], TABLES["teams"].columns)
    invalid_team_ids = rows.filter(fails_any_check(team_checks(ranges))).select("numeq")
    return teams(
        {ATHLETE_SHEET.name: apply_bloom_filter(rows, invalid_team_ids)}, ranges, per
    )


def team_checks(ranges: IdRanges) -> list[Check]:
    return [within("numeq", ranges.valid_teams), *required_checks("pays")]


def athletes(sheets: Tables, ranges: IdRanges) -> Batch:
    """Extract athletes, keeping the first valid row of each. The sheet repeats them per team."""
    table = TABLES["athletes"]
    return Batch(
        parse_rows(sheets[ATHLETE_SHEET.name], table.columns),
        table,
        athlete_checks(ranges),
    )


def athlete_checks(ranges: IdRanges) -> list[Check]:
    return [
        *required_checks(*TABLES["athletes"].columns),
        *type_checks("numsp", "datenaissp"),
        within("numsp", ranges.valid_athletes),
        domain_check("categoriesp", model.ATHLETE_CATEGORIES),
    ]


def memberships(sheets: Tables) -> Batch:
    """Extract every parseable athlete-team id pair, even if the athlete or team isn't loaded."""
    table = TABLES["memberships"]
    rows = parse_rows(sheets[ATHLETE_SHEET.name], table.columns)
    member_rows = rows.filter(
        f"numeq IS NOT NULL OR NOT {is_missing(f'{RAW_CELLS}.numeq')}"
    )
    return Batch(
        member_rows, table, [*required_checks("numsp"), *type_checks("numsp", "numeq")]
    )


def repair_event_sheet(raw_df: DataFrame) -> DataFrame:
    """Normalise case, spaces and accents in forms and categories, and fill missing pair sizes.

    Returns a raw event sheet with an extra ``repaired`` column that flags changed rows.
    """

    def clean_label(column: str) -> Column:
        label = translate(lower_ascii(normalize_spaces(column)), "éÉ", "ee")
        return when(expr(is_missing(column)), col(column)).otherwise(label)

    form = clean_label("formeep")
    category = clean_label("categorieep")
    is_pair_without_size = (form == model.PAIR_FORM) & expr(is_missing("nbsportifsep"))
    is_changed = (
        (form != col("formeep"))
        | (category != col("categorieep"))
        | is_pair_without_size
    )
    size = when(is_pair_without_size, str(model.PAIR_SIZE)).otherwise(
        col("nbsportifsep")
    )
    return raw_df.withColumns(
        {
            "formeep": form,
            "categorieep": category,
            "nbsportifsep": size,
            "repaired": is_changed.eqNullSafe(True),
        }
    )


def get_repaired_events(sheets: Tables) -> DataFrame:
    """Return the repaired sheet's events, flagging as ``rescued`` those a normal load rejects."""
    repaired_batch = sport_events(
        {EVENT_SHEET.name: repair_event_sheet(sheets[EVENT_SHEET.name])}
    )
    rows = repaired_batch.valid.select(
        *TABLES["sport_events"].columns, "repaired", *POSITION
    )
    baseline_events = sport_events(sheets).winners.select(
        "numep", lit(False).alias("rescued")
    )
    events = first_per_key(rows, ["numep"]).drop(*POSITION)
    return events.join(baseline_events, "numep", "left").fillna(True, ["rescued"])


def _first_rows(
    sheet: DataFrame, key: str, *value_cols: str, per: Sequence[str]
) -> DataFrame:
    """Return the first row per non-null key within each delivery, as identified by ``per``."""
    rows = parse_rows(sheet, [key, *value_cols]).select(
        *POSITION, key, *value_cols, *per, RAW_CELLS
    )
    return first_per_key(rows.filter(f"{key} IS NOT NULL"), [key, *per])
