"""DuckDB SQL equivalents of the jobs in ``sheet_checks``, using their default parameters."""

from collections.abc import Callable

from palmares.jobs import extracts_sql as steps
from palmares.jobs.cells_sql import (
    VALID_ATHLETE,
    VALID_TEAM,
    day,
    integer,
    missing,
    participant,
    text,
    unreadable,
)

_CELL_PARSERS: dict[str, dict[str, Callable[[str], str]]] = {
    "sheet_athletes": {
        **dict.fromkeys(["numsp", "numeq"], integer),
        **dict.fromkeys(["nomsp", "prenomsp", "pays", "categoriesp"], text),
        "datenaissp": day,
    },
    "sheet_events": {
        **dict.fromkeys(["numep", "nbsportifsep"], integer),
        **dict.fromkeys(["nomep", "formeep", "nomdi", "categorieep"], text),
        "dateep": day,
    },
    "sheet_registrations": dict.fromkeys(["numin", "numep"], integer),
    "sheet_results": dict.fromkeys(["numep", "gold", "silver", "bronze"], integer),
}
_OPTIONAL = ("numeq", "nbsportifsep", "dateep")
# Additional validation by column: (rule name, SQL predicate the value must satisfy).
_VALUE_RULES = {
    "numsp": ("range", VALID_ATHLETE),
    "numeq": ("range", VALID_TEAM),
    "categoriesp": ("domain", "IN ('feminin', 'masculin')"),
    "formeep": ("domain", f"IN {steps.FORMS}"),
    "categorieep": ("domain", f"IN {steps.EVENT_CATEGORIES}"),
    "nbsportifsep": ("size", "> 0"),
}


def _cell_violations(sheet: str) -> str:
    def build_column_query(column: str, value: str) -> str:
        rule, predicate = _VALUE_RULES.get(column, ("", "IS NOT NULL"))
        return f"""
SELECT src, row_no, '{column}' AS column_name,
    CASE
        WHEN {missing(column)} THEN {"NULL" if column in _OPTIONAL else "'missing'"}
        WHEN {value} IS NULL THEN 'unreadable'
        WHEN NOT {value} {predicate} THEN '{rule}'
    END AS rule,
    {column} AS cell_text
FROM {sheet} WHERE rule IS NOT NULL
"""

    return "UNION ALL".join(
        build_column_query(column, parse(column))
        for column, parse in _CELL_PARSERS[sheet].items()
    )


SHEET_CELL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{sheet}' AS sheet, '{column}' AS column_name, count(*) AS n_rows,
    count(*) FILTER ({missing(column)}) AS n_missing,
    count(*) FILTER ({unreadable(column, parse(column))}) AS n_unreadable,
    count(DISTINCT {parse(column)}) AS n_distinct FROM {sheet}"""
    for sheet, parsers in _CELL_PARSERS.items()
    for column, parse in parsers.items()
)

ATHLETE_SHEET_VIOLATIONS = _cell_violations("sheet_athletes")

EVENT_SHEET_VIOLATIONS = f"""
WITH faults AS ({_cell_violations("sheet_events")})
FROM faults
UNION ALL
SELECT src, row_no, 'numep', 'duplicate', numep
FROM sheet_events
ANTI JOIN faults USING (src, row_no)
ANTI JOIN ({steps.LOAD_EVENTS}) USING (src, row_no)
"""

ATHLETE_KEY_CONFLICTS = f"""
WITH cells AS (
    UNPIVOT (
        SELECT * REPLACE (strftime(datenaissp, '%Y-%m-%d') AS datenaissp)
        FROM ({steps.VALID_ATHLETE_ROWS})
    )
    ON nomsp, prenomsp, pays, categoriesp, datenaissp INTO NAME column_name VALUE dropped_value
)
SELECT src, row_no, numsp, column_name,
    first(dropped_value) OVER (PARTITION BY numsp, column_name ORDER BY src, row_no) AS kept_value,
    dropped_value
FROM cells
QUALIFY kept_value <> dropped_value
"""

DROPPED_MEDAL_CLAIMS = f"""
SELECT src, row_no, medal, numep, participant, first(participant) OVER claimants AS holder,
    CASE WHEN participant = holder THEN 'repeat' ELSE 'conflict' END AS reason
FROM ({steps.UNPIVOT_PODIUMS})
WINDOW claimants AS (PARTITION BY numep, medal ORDER BY src, row_no)
QUALIFY row_number() OVER claimants > 1
"""

_DECLARED_AND_LOADED = f"""
declared AS (
    SELECT 'athlete' AS entity, numsp AS cell FROM sheet_athletes
    UNION ALL SELECT 'team', numeq FROM sheet_athletes WHERE NOT {missing("numeq")}
    UNION ALL SELECT 'event', numep FROM sheet_events
),
loaded AS (
    SELECT 'athlete' AS entity, numsp AS id FROM ({steps.LOAD_ATHLETES})
    UNION ALL SELECT 'team', numeq FROM ({steps.LOAD_TEAMS})
    UNION ALL SELECT 'event', numep FROM ({steps.LOAD_EVENTS})
)"""

RECONCILE_LOST_KEYS = f"""
WITH {_DECLARED_AND_LOADED},
numbered AS ({steps.NUMBER_REGISTRATIONS}),
pointers AS (
    SELECT kind AS entity, {integer("participant")} AS id, numin FROM numbered
    UNION ALL SELECT 'event', numep, numin FROM numbered
)
SELECT entity, id AS lost_id, n_sheet_rows, count(numin) AS n_registrations
FROM (SELECT entity, {integer("cell")} AS id, count(*) AS n_sheet_rows FROM declared GROUP BY ALL)
ANTI JOIN loaded USING (entity, id)
LEFT JOIN pointers USING (entity, id)
WHERE id IS NOT NULL
GROUP BY ALL
"""

LOAD_RECONCILIATION = f"""
WITH {_DECLARED_AND_LOADED},
keys AS (SELECT DISTINCT entity, {participant("cell")} FROM declared)
SELECT *, expected = loaded AS ok
FROM (
    SELECT entity,
        (SELECT count(*) FROM keys WHERE keys.entity = e.entity) AS expected,
        (SELECT count(*) FROM loaded WHERE loaded.entity = e.entity) AS loaded
    FROM (VALUES ('athlete'), ('team'), ('event')) e (entity)
)
"""


def _duplicate_key_rows(target: str, rows_sql: str, key: str, stored_table: str) -> str:
    """Build a query for valid rows whose key appears in an earlier row or in ``stored_table``."""
    return f"""
SELECT '{target}', src, row_no, '{key}',
    CASE
        WHEN row_number() OVER (PARTITION BY {key} ORDER BY src, row_no) > 1 THEN 'duplicate'
        WHEN found THEN 'already_stored'
    END AS reason,
    NULL
FROM ({rows_sql}) LEFT JOIN (SELECT {key}, true AS found FROM {stored_table}) USING ({key})
QUALIFY reason IS NOT NULL
"""


_DISCIPLINE_ROWS = steps.first_row_per_key(
    f"FROM sheet_events WHERE NOT {missing('nomdi')}", "nomdi"
)
_TEAM_ROWS = (
    f"FROM ({steps.FIRST_TEAM_ROWS}) SEMI JOIN ({steps.LOAD_TEAMS}) USING (numeq)"
)
_MEMBER_ROWS = f"""
FROM (SELECT src, row_no, {integer("numsp")} numsp, {integer("numeq")} numeq FROM sheet_athletes)
WHERE numsp IS NOT NULL AND numeq IS NOT NULL
"""
_EXISTING_ENTRIES = f"({steps.MERGE_REGISTRATION_IDS}) WHERE NOT is_new"
_DUPLICATE_KEYS = "UNION ALL".join(
    _duplicate_key_rows(*arguments)
    for arguments in (
        ("disciplines", _DISCIPLINE_ROWS, "nomdi", "disciplines"),
        (
            "sport_events",
            steps.valid_event_rows("sheet_events"),
            "numep",
            "sport_events",
        ),
        ("teams", _TEAM_ROWS, "numeq", "teams"),
        ("athletes", steps.VALID_ATHLETE_ROWS, "numsp", "athletes"),
        ("memberships", _MEMBER_ROWS, "numsp, numeq", "memberships"),
        (
            "registrations",
            steps.USABLE_REGISTRATION_ROWS,
            "participant, numep",
            _EXISTING_ENTRIES,
        ),
    )
)

LOAD_REJECTS = f"""
WITH {steps.MERGE_INSERT_CTES},
people AS ({ATHLETE_SHEET_VIOLATIONS}),
judged AS (
    SELECT participant, numep, numin, CASE WHEN is_new THEN rule END AS rule
    FROM ({steps.VALIDATED_MERGED_ENTRIES})
),
claims AS (
    SELECT *, ['gold', 'silver', 'bronze'][place] AS cell,
        row_number() OVER rivals AS turn, first_value(participant) OVER rivals AS holder
    FROM ({steps.UNPIVOT_PODIUMS})
    WINDOW rivals AS (PARTITION BY numep, medal ORDER BY src, row_no)
),
mentions AS (
    SELECT participant, numep, src, row_no, 0 AS place, 'participant, numep' AS cell
    FROM ({steps.USABLE_REGISTRATION_ROWS})
    UNION ALL SELECT participant, numep, src, row_no, place, cell FROM claims
),
verdicts AS (
    SELECT src, row_no, cell,
        CASE
            WHEN turn > 1 THEN IF(participant = holder, 'repeat', 'conflict')
            WHEN rule IS NOT NULL THEN rule
            WHEN EXISTS (FROM medals m WHERE m.numep = c.numep AND m.medal = c.medal)
                THEN 'already_stored'
            WHEN EXISTS (FROM medals m WHERE m.numin = j.numin AND m.medal = c.medal)
                THEN 'already_held'
        END AS reason,
        participant
    FROM claims c JOIN judged j USING (participant, numep)
)
SELECT 'athletes' AS target, * RENAME (rule AS reason) FROM people WHERE column_name <> 'numeq'
UNION ALL
SELECT 'teams', * FROM people SEMI JOIN ({steps.FIRST_TEAM_ROWS}) USING (src, row_no)
WHERE column_name IN ('numeq', 'pays')
UNION ALL
SELECT 'memberships', *
FROM people SEMI JOIN (FROM sheet_athletes WHERE NOT {missing("numeq")}) USING (src, row_no)
WHERE column_name IN ('numsp', 'numeq') AND rule <> 'range'
UNION ALL
SELECT 'sport_events', * FROM ({_cell_violations("sheet_events")})
UNION ALL
SELECT 'registrations', * FROM ({_cell_violations("sheet_registrations")})
WHERE column_name = 'numep' OR rule = 'missing'
UNION ALL
SELECT 'medals', * FROM ({_cell_violations("sheet_results")}) WHERE column_name = 'numep'
UNION ALL
SELECT 'medals', * FROM verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT 'registrations', src, row_no, cell, rule, participant
FROM ({steps.first_row_per_key("FROM mentions", "participant, numep", "place > 0, src, row_no, place")})
JOIN judged USING (participant, numep)
WHERE rule IS NOT NULL
UNION ALL
{_DUPLICATE_KEYS}
"""
