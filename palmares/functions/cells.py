"""Expressions for parsing raw sheet cells.

Each function takes a column name and returns a Spark SQL expression that never raises. A load uses
hundreds of them, and SQL strings let a whole projection be sent to the JVM in one call.
"""

from __future__ import annotations

from itertools import product

from palmares.model import ATHLETE, TEAM, UNKNOWN, IdRanges, column_type

# Missing-value markers written by spreadsheet tools, in addition to case-insensitive "null".
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NaN",
    "None",
    "n/a",
    "nan",
)
_NULL_CASE_VARIANTS = tuple(
    "".join(letters) for letters in product(*zip("null", "NULL"))
)

_MAX_DIGITS = 18
_INTEGER = rf"\A *[+-]?[0-9]{{1,{_MAX_DIGITS}}} *\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_POWERS_OF_TEN = ", ".join(f"{10**exponent}L" for exponent in range(_MAX_DIGITS))


def is_missing(column: str) -> str:
    """Check for null or a missing-value marker. Nothing is trimmed, so a space is not missing."""
    return f"({column} IS NULL OR {column} IN {MISSING_MARKERS + _NULL_CASE_VARIANTS})"


def as_text(column: str) -> str:
    """Return the cell unchanged, or null if it is missing."""
    return f"IF({is_missing(column)}, NULL, {column})"


def as_integer(column: str) -> str:
    """Parse up to 18 digits, with optional sign and space padding. Return null if invalid."""
    value = f"try_cast({column} AS bigint)"
    # Spark's cast alone is too lenient, and the regex is slow. Most cells take a fast path: if the
    # value has as many digits as the cell has bytes, the cell contains only digits. The first two
    # conditions short-circuit on common non-integers, because a failed cast is slower still.
    is_digits_only = (
        f"{column} BETWEEN '1' AND ':' AND NOT contains({column}, '.')"
        f" AND {value} >= get(array({_POWERS_OF_TEN}), octet_length({column}) - 1)"
    )
    return f"IF({is_digits_only} OR {column} RLIKE r'{_INTEGER}', {value}, NULL)"


def as_date(column: str) -> str:
    """Parse ``YYYY-MM-DD``, with an optional ``HH:MM:SS``, as a date. Return null if invalid."""
    return f"IF({column} RLIKE r'{_DATE}', try_cast(left({column}, 10) AS date), NULL)"


def cast_to_declared_type(column: str) -> str:
    """Cast the cell to its column's declared type. Return null if it is missing or malformed."""
    parsers = {"bigint": as_integer, "date": as_date, "string": as_text}
    return parsers[column_type(column)](column)


def normalize_participant(column: str) -> str:
    """Return the participant key: an integer in canonical form, or any other text unchanged."""
    return f"coalesce(string({as_integer(column)}), {as_text(column)})"


def participant_kind(id_column: str, ranges: IdRanges) -> str:
    """Classify an id as a team, an athlete or unknown (null or above the athlete range)."""
    min_athlete_id, max_athlete_id = ranges.athletes
    return (
        f"CASE WHEN {id_column} < {min_athlete_id} THEN '{TEAM}'"
        f" WHEN {id_column} <= {max_athlete_id} THEN '{ATHLETE}' ELSE '{UNKNOWN}' END"
    )


def select_without_inlining(**expressions: str) -> str:
    """Project expensive ``expressions`` as named columns, evaluating each once per row.

    Predicate pushdown inlines projected expressions into filters, which would re-parse a cell for
    every condition on it. The optimiser doesn't do this for a generator's output.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return f"inline(array(named_struct({fields})))"
