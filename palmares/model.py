"""The competition data model: sheets, tables, keys and allowed values.

Names are French: sp athlete, eq team, ep event, in registration, di discipline, pays country.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

# Allowed values, exactly as stored in the database.
INDIVIDUAL_FORM, TEAM_FORM, PAIR_FORM = FORMS = (
    "individuelle",
    "par equipe",
    "par couple",
)
ATHLETE_CATEGORIES = ("feminin", "masculin")
MIXED = "mixte"
EVENT_CATEGORIES = (*ATHLETE_CATEGORIES, MIXED)
GOLD, SILVER, BRONZE = MEDALS = ("or", "argent", "bronze")
PAIR_SIZE = 2

# Entity types that a participant cell can reference.
ATHLETE = "athlete"
TEAM = "team"
UNKNOWN = "unknown"

# Lineage columns of a sheet row. Sorting by them gives source order.
POSITION = ("src", "row_no")

_INTEGER_COLUMNS = {
    "numsp",
    "numeq",
    "numep",
    "numin",
    "nbsportifsep",
    "gold",
    "silver",
    "bronze",
}
_DATE_COLUMNS = {"datenaissp", "dateep"}


def column_type(column: str) -> str:
    """Return a column's Spark type, which is the same across all sheets and tables."""
    if column.lower() in _INTEGER_COLUMNS:
        return "bigint"
    return "date" if column.lower() in _DATE_COLUMNS else "string"


def typed_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {column_type(column)}" for column in columns)


@dataclass(frozen=True)
class IdRanges:
    """Inclusive id ranges used to classify and validate participants.

    An id within ``athletes`` is an athlete, and an id below that range is a team. Only ids in the
    narrower valid ranges get a row in the team and athlete tables.
    """

    athletes: tuple[int, int]
    valid_athletes: tuple[int, int]
    valid_teams: tuple[int, int]

    @classmethod
    def scaled(cls, factor: int) -> IdRanges:
        """Return the ranges for a single meet (100 teams, 501 athletes), scaled by ``factor``."""
        return cls(
            athletes=(1000 * factor, 2000 * factor),
            valid_athletes=(1000 * factor, 1500 * factor),
            valid_teams=(1, 100 * factor),
        )


SINGLE_MEET_IDS = IdRanges.scaled(1)
FEDERATION_IDS = IdRanges.scaled(1_000_000)


@dataclass(frozen=True)
class Sheet:
    """A workbook tab and its landing table, which stores every cell as a string."""

    name: str
    tab: str
    headers: tuple[str, ...]
    tab_required: bool = True
    headers_required: bool = True

    @property
    def cells(self) -> tuple[str, ...]:
        return tuple(header.lower() for header in self.headers)

    @property
    def schema(self) -> str:
        cells = ", ".join(f"{cell} string" for cell in self.cells)
        return f"src string, row_no bigint, saved_at timestamp, {cells}"


ATHLETE_SHEET = Sheet(
    "sheet_athletes",
    "LesSportifsEQ",
    ("numSp", "nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp", "numEq"),
)
EVENT_SHEET = Sheet(
    "sheet_events",
    "LesEpreuves",
    ("numEp", "nomEp", "formeEp", "nomDi", "categorieEp", "nbSportifsEp", "dateEp"),
)
# In this sheet numIn is the participant id. In the tables it is the registration id.
REGISTRATION_SHEET = Sheet(
    "sheet_registrations", "LesInscriptions", ("numIn", "numEp"), tab_required=False
)
RESULT_SHEET = Sheet(
    "sheet_results",
    "LesResultats",
    ("numEp", "gold", "silver", "bronze"),
    tab_required=False,
    headers_required=False,
)
SHEETS = (ATHLETE_SHEET, EVENT_SHEET, REGISTRATION_SHEET, RESULT_SHEET)

WORKBOOKS = "workbooks"
WORKBOOK_SCHEMA = "src string, saved_at timestamp, xlsx binary"


@dataclass(frozen=True)
class Table:
    """Columns and primary key of one of the seven typed tables that plans operate on."""

    columns: tuple[str, ...]
    key: tuple[str, ...]


# Listed in dependency order: parent tables before child tables.
TABLES = {
    "disciplines": Table(("nomdi",), key=("nomdi",)),
    "sport_events": Table(
        ("numep", "nomep", "formeep", "nomdi", "categorieep", "dateep", "nbsportifsep"),
        key=("numep",),
    ),
    "teams": Table(("numeq", "pays"), key=("numeq",)),
    "athletes": Table(
        ("numsp", "nomsp", "prenomsp", "pays", "categoriesp", "datenaissp"),
        key=("numsp",),
    ),
    "memberships": Table(("numsp", "numeq"), key=("numsp", "numeq")),
    "registrations": Table(("numin", "numep", "numsp", "numeq"), key=("numin",)),
    "medals": Table(("numep", "medal", "numin"), key=("numep", "medal")),
}

# Stores the participant for each registration that references neither an athlete nor a team. Loads
# maintain this table so that they can recognise such a registration when it is resubmitted.
UNKNOWN_PARTICIPANTS = "unknown_participants"
UNKNOWN_PARTICIPANT_COLUMNS = ("numin", "participant")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from a child table to its parent. Key updates always cascade."""

    child: str
    parent: str
    columns: tuple[str, ...]
    on_delete: Literal["restrict", "cascade"]


# Listed by child table, in the order of TABLES.
FOREIGN_KEYS = (
    ForeignKey("sport_events", "disciplines", ("nomdi",), "restrict"),
    ForeignKey("memberships", "athletes", ("numsp",), "cascade"),
    ForeignKey("memberships", "teams", ("numeq",), "cascade"),
    ForeignKey("registrations", "sport_events", ("numep",), "restrict"),
    ForeignKey("registrations", "athletes", ("numsp",), "restrict"),
    ForeignKey("registrations", "teams", ("numeq",), "restrict"),
    ForeignKey("medals", "registrations", ("numin", "numep"), "cascade"),
)


@dataclass(frozen=True)
class DatabaseTable:
    """One of the eleven published database tables: a filtered projection of ``source``."""

    source: str
    columns: tuple[str, ...]
    condition: str = "true"


# Listed in drop order: child tables before parent tables.
LAYOUT = {
    "Or": DatabaseTable("medals", ("numEp", "numIn"), f"medal = '{GOLD}'"),
    "Argent": DatabaseTable("medals", ("numEp", "numIn"), f"medal = '{SILVER}'"),
    "Bronze": DatabaseTable("medals", ("numEp", "numIn"), f"medal = '{BRONZE}'"),
    "InscriptionIndiv": DatabaseTable(
        "registrations", ("numIn", "numEp", "numSp"), "numsp IS NOT NULL"
    ),
    "InscriptionEquipe": DatabaseTable(
        "registrations", ("numIn", "numEp", "numEq"), "numeq IS NOT NULL"
    ),
    "Inscription": DatabaseTable("registrations", ("numIn", "numEp")),
    "AppartientA": DatabaseTable("memberships", ("numSp", "numEq")),
    "LesSportifs": DatabaseTable(
        "athletes", ("numSp", "nomSp", "prenomSp", "pays", "categorieSp", "dateNaisSp")
    ),
    "Equipe": DatabaseTable("teams", ("numEq", "pays")),
    "LesEpreuves": DatabaseTable(
        "sport_events",
        ("numEp", "nomEp", "formeEp", "nomDi", "categorieEp", "dateEp", "nbSportifsEp"),
    ),
    "Discipline": DatabaseTable("disciplines", ("nomDi",)),
}
MEDAL_TABLES = {GOLD: "Or", SILVER: "Argent", BRONZE: "Bronze"}
