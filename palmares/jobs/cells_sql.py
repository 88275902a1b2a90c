"""DuckDB SQL expressions for parsing sheet cells, using the federation's id ranges."""

from palmares.functions.cells import MISSING_MARKERS

VALID_ATHLETE = "BETWEEN 1000000000 AND 1500000000"
VALID_TEAM = "BETWEEN 1 AND 100000000"


def missing(cell: str) -> str:
    return f"({cell} IS NULL OR lower({cell}) = 'null' OR {cell} IN {MISSING_MARKERS})"


def text(cell: str) -> str:
    return f"(CASE WHEN NOT {missing(cell)} THEN {cell} END)"


def integer(cell: str) -> str:
    matches = f"regexp_full_match({cell}, ' *[+-]?[0-9]{{1,18}} *')"
    return f"(CASE WHEN {matches} THEN TRY_CAST({cell} AS BIGINT) END)"


def day(cell: str) -> str:
    matches = rf"regexp_full_match({cell}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')"
    return f"(CASE WHEN {matches} AND {cell} >= '0001' THEN TRY_CAST({cell}[:10] AS DATE) END)"


def unreadable(cell: str, parsed_value: str) -> str:
    return f"(NOT {missing(cell)} AND {parsed_value} IS NULL)"


def participant(cell: str) -> str:
    return f"coalesce(CAST({integer(cell)} AS VARCHAR), {text(cell)})"


def kind(cell: str) -> str:
    participant_id = integer(cell)
    return (
        f"(CASE WHEN {participant_id} < 1000000000 THEN 'team'"
        f" WHEN {participant_id} <= 2000000000 THEN 'athlete' ELSE 'unknown' END)"
    )
