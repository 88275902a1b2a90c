"""DuckDB SQL equivalents of the ``loads`` jobs, using their default parameters."""

from palmares.jobs import extracts_sql as steps
from palmares.jobs import reports_sql
from palmares.jobs.cells_sql import day, integer, missing, participant, text, unreadable

_IDS = "numin, numep, numsp, numeq, nomdi, pays"

_MESSAGE = """CASE rule
    WHEN 'individual_format' THEN 'Inscription individuelle interdite pour cette épreuve'
    WHEN 'individual_category' THEN 'Catégorie incompatible entre sportif et épreuve'
    WHEN 'team_format' THEN 'Inscription équipe interdite pour une épreuve individuelle'
    WHEN 'pair_size' THEN 'Equipe doit avoir exactement 2 membres pour une épreuve par couple'
    WHEN 'team_size' THEN 'Taille de l''équipe différente de nbSportifsEp pour cette épreuve'
END"""

# Unions the new_<table> CTEs, labelling each row with one of the eleven target table names.
_LIST_NEW_ROWS = f"""
SELECT table_name, {_IDS} FROM (
    SELECT 'Discipline' AS table_name, nomdi FROM new_disciplines
    UNION ALL BY NAME SELECT 'LesEpreuves' AS table_name, numep, nomdi FROM new_sport_events
    UNION ALL BY NAME SELECT 'Equipe' AS table_name, numeq, pays FROM new_teams
    UNION ALL BY NAME SELECT 'LesSportifs' AS table_name, numsp, pays FROM new_athletes
    UNION ALL BY NAME SELECT 'AppartientA' AS table_name, numsp, numeq FROM new_memberships
    UNION ALL BY NAME SELECT 'Inscription' AS table_name, numin, numep FROM new_registrations
    UNION ALL BY NAME SELECT 'InscriptionIndiv' AS table_name, numin, numep, numsp
        FROM new_registrations WHERE numsp IS NOT NULL
    UNION ALL BY NAME SELECT 'InscriptionEquipe' AS table_name, numin, numep, numeq
        FROM new_registrations WHERE numeq IS NOT NULL
    UNION ALL BY NAME SELECT upper(medal[1]) || medal[2:] AS table_name, numin, numep
        FROM new_medals
)
"""

INITIAL_LOAD_CTES = f"""
new_disciplines AS ({steps.LOAD_DISCIPLINES}),
new_sport_events AS ({steps.LOAD_EVENTS}),
new_teams AS ({steps.LOAD_TEAMS}),
new_athletes AS ({steps.LOAD_ATHLETES}),
new_memberships AS ({steps.LOAD_MEMBERSHIPS}),
new_registrations AS (
    {steps.as_registrations(f"FROM ({steps.VALIDATED_ENTRIES}) WHERE rule IS NULL")}
),
new_medals AS (SELECT numep, medal, numin FROM ({steps.VALID_MEDALS}))"""

LOAD_SHEETS = f"WITH {INITIAL_LOAD_CTES} {_LIST_NEW_ROWS}"

LOAD_INCREMENTAL = f"WITH {steps.MERGE_INSERT_CTES} {_LIST_NEW_ROWS}"

# Removing invalid entries leaves the others unchanged and lets later claims take their medals.
LOAD_SHEETS_STRICT = f"""
WITH offenders AS ({steps.LOAD_RULE_VIOLATIONS}),
committed AS (
    SELECT 'committed' AS status,
        (SELECT count(*) FROM ({LOAD_SHEETS}) WHERE table_name NOT IN ('Or', 'Argent', 'Bronze'))
        + (
            SELECT count(DISTINCT (numep, medal))
            FROM ({steps.UNPIVOT_PODIUMS}) ANTI JOIN offenders USING (participant, numep)
        ) AS rows_written
)
SELECT CAST(attempt AS BIGINT) AS attempt, status, rows_written, numin, rule,
    {_MESSAGE} AS message
FROM (
    SELECT 2 AS attempt, * FROM committed
    UNION ALL BY NAME
    SELECT 1 AS attempt, * FROM committed WHERE NOT EXISTS (FROM offenders)
    UNION ALL BY NAME
    SELECT 1 AS attempt, 'aborted' AS status, 0 AS rows_written, numin, rule
    FROM offenders WHERE numin = (SELECT min(numin) FROM offenders)
)
"""

VALIDATE_LOAD = f"""
WITH {INITIAL_LOAD_CTES},
teams AS (FROM new_teams), athletes AS (FROM new_athletes), memberships AS (FROM new_memberships),
registrations AS (FROM new_registrations), medals AS (FROM new_medals),
declared AS (SELECT count(*) AS n FROM (SELECT DISTINCT {participant("numep")} FROM sheet_events))
SELECT 'event_count' AS check_name, (FROM declared) AS expected, count(*) AS actual,
    count(*) = (FROM declared) AS ok
FROM new_sport_events
UNION ALL SELECT 'Or', NULL, count(*), count(*) > 0 FROM medals WHERE medal = 'or'
UNION ALL SELECT 'Argent', NULL, count(*), count(*) > 0 FROM medals WHERE medal = 'argent'
UNION ALL SELECT 'Bronze', NULL, count(*), count(*) > 0 FROM medals WHERE medal = 'bronze'
UNION ALL SELECT 'LesAgesSportifs', NULL, count(*), true FROM ({reports_sql.ATHLETE_AGES})
UNION ALL SELECT 'LesNbsEquipiers', NULL, count(*), true FROM ({reports_sql.TEAM_SIZES})
UNION ALL SELECT 'AgesMoyensEquipesOr', NULL, count(*), true FROM ({reports_sql.GOLD_TEAM_MEAN_AGE})
UNION ALL SELECT 'ClassementPaysMedaille', NULL, count(*), true FROM ({reports_sql.MEDAL_RANKING})
UNION ALL SELECT 'probe_individual', NULL, least(count(*), 1), count(*) > 0
    FROM new_sport_events WHERE formeep <> 'individuelle' AND EXISTS (FROM athletes)
UNION ALL SELECT 'probe_team', NULL, least(count(*), 1), count(*) > 0
    FROM new_sport_events WHERE formeep = 'individuelle' AND EXISTS (FROM teams)
"""

INSERT_OR_IGNORE_ATHLETES = f"""
WITH batch AS (SELECT * EXCLUDE (src, row_no) FROM ({steps.LOAD_ATHLETES}))
SELECT *,
    CASE
        WHEN numsp IN (SELECT numsp FROM (FROM athletes INTERSECT FROM batch)) THEN 'resent'
        WHEN numsp IN (SELECT numsp FROM batch) THEN 'change_ignored'
        ELSE 'stored'
    END AS origin
FROM athletes
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN athletes USING (numsp)
"""

_VALIDATED_ROWS = steps.with_violated_rule(
    steps.REGISTRATION_ROWS, "FROM sport_events", "FROM athletes", "FROM memberships"
)

REGISTRATION_GATE = f"""
SELECT src, row_no, participant, numep,
    CASE
        WHEN participant IS NULL OR numep IS NULL THEN 'skipped'
        WHEN kind = 'unknown' THEN 'unknown_participant'
        WHEN numep NOT IN (SELECT numep FROM sport_events) THEN 'unknown_event'
        ELSE coalesce(rule, 'accepted')
    END AS verdict
FROM ({_VALIDATED_ROWS})
"""

FLAT_LOAD = f"""
SELECT sheet, src, row_no,
    CASE
        WHEN garbled THEN 'unreadable'
        WHEN id IS NULL THEN 'missing_key'
        WHEN row_number() OVER (PARTITION BY sheet, garbled, id, team ORDER BY src, row_no) > 1
            THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome
FROM (
    SELECT 'sheet_athletes' AS sheet, src, row_no,
        {integer("numsp")} AS id, {integer("numeq")} AS team,
        {unreadable("numsp", integer("numsp"))} OR {unreadable("numeq", integer("numeq"))}
            OR {unreadable("datenaissp", day("datenaissp"))} AS garbled
    FROM sheet_athletes
    UNION ALL
    SELECT 'sheet_events', src, row_no, {integer("numep")}, NULL,
        {unreadable("numep", integer("numep"))} OR {unreadable("dateep", day("dateep"))}
            OR {unreadable("nbsportifsep", integer("nbsportifsep"))}
    FROM sheet_events
)
"""


def _string_literal(cell: str) -> str:
    return f"coalesce('''' || replace({text(cell)}, '''', '''''') || '''', 'NULL')"


def _integer_or_string_literal(cell: str) -> str:
    return f"coalesce(CAST({integer(cell)} AS VARCHAR), {_string_literal(cell)})"


EXPORT_INSERT_SCRIPT = f"""
WITH entries AS (
    SELECT 5 AS section, *, 0 AS place FROM ({steps.NUMBER_REGISTRATIONS})
    UNION ALL
    SELECT 6, * FROM ({steps.BACKFILL_REGISTRATIONS})
),
lines (section, name, number, place, step, target, literals) AS (
    SELECT 1, nomdi, 0, 0, 0, 'Discipline(nomDi)', {_string_literal("nomdi")}
    FROM ({steps.LOAD_DISCIPLINES})
    UNION ALL
    SELECT 2, '', numeq, 0, 0, 'Equipe(numEq, pays)', concat_ws(', ', numeq, {_string_literal("pays")})
    FROM ({steps.FIRST_TEAM_ROWS})
    UNION ALL
    SELECT 3, src, row_no, 0, 0,
        'LesSportifs(numSp, nomSp, prenomSp, pays, categorieSp, dateNaisSp)',
        concat_ws(', ', {_integer_or_string_literal("numsp")}, {_string_literal("nomsp")}, {_string_literal("prenomsp")},
            {_string_literal("pays")}, {_string_literal("categoriesp")}, {_string_literal("datenaissp")})
    FROM sheet_athletes
    UNION ALL
    SELECT 3, src, row_no, 0, 1, 'AppartientA(numSp, numEq)',
        concat_ws(', ', {_integer_or_string_literal("numsp")}, {_integer_or_string_literal("numeq")})
    FROM sheet_athletes WHERE NOT {missing("numeq")}
    UNION ALL
    SELECT 4, src, row_no, 0, 0,
        'LesEpreuves(numEp, nomEp, formeEp, nomDi, categorieEp, dateEp, nbSportifsEp)',
        concat_ws(', ', {_integer_or_string_literal("numep")}, {_string_literal("nomep")}, {_string_literal("formeep")},
            {_string_literal("nomdi")}, {_string_literal("categorieep")}, {_string_literal("dateep")},
            {_integer_or_string_literal("nbsportifsep")})
    FROM sheet_events
    UNION ALL
    SELECT section, src, row_no, place, 0, 'Inscription(numIn, numEp)',
        concat_ws(', ', numin, numep)
    FROM entries
    UNION ALL
    SELECT section, src, row_no, place, 1,
        CASE kind
            WHEN 'team' THEN 'InscriptionEquipe(numIn, numEp, numEq)'
            ELSE 'InscriptionIndiv(numIn, numEp, numSp)'
        END,
        concat_ws(', ', numin, numep, participant)
    FROM entries WHERE kind <> 'unknown'
    UNION ALL
    SELECT 6, c.src, c.row_no, c.place, 2, '"' || upper(medal[1]) || medal[2:] || '"(numEp, numIn)',
        concat_ws(', ', numep, numin)
    FROM ({steps.UNPIVOT_PODIUMS}) c JOIN entries USING (participant, numep)
)
SELECT row_number() OVER (ORDER BY section, name, number, place, step) AS seq,
    'INSERT OR IGNORE INTO ' || target || ' VALUES (' || literals || ');' AS statement
FROM lines
"""


def _validate_against_stored(entries: str) -> str:
    stored_queries = ("FROM sport_events", "FROM athletes", "FROM memberships")
    return f"""
SELECT * REPLACE (CASE WHEN is_new THEN rule END AS rule)
FROM ({steps.with_violated_rule(steps.with_merged_ids(entries), *stored_queries)})
"""


INSERT_REGISTRATIONS = f"""
SELECT participant, numep, numin,
    CASE WHEN NOT is_new THEN 'already_stored' WHEN rule IS NULL THEN 'inserted' ELSE 'refused' END
        AS outcome,
    rule, {_MESSAGE} AS message,
    CASE WHEN outcome = 'inserted' AND kind = 'athlete' THEN participant::BIGINT END AS numsp,
    CASE WHEN outcome = 'inserted' AND kind = 'team' THEN participant::BIGINT END AS numeq
FROM ({_validate_against_stored(steps.NUMBER_REGISTRATIONS)})
"""

_CLAIMANTS = f"""
SELECT row_number() OVER (ORDER BY src, row_no, place) AS numin, participant, kind, numep
FROM ({steps.first_row_per_key(steps.UNPIVOT_PODIUMS, "participant, numep", "src, row_no, place")})
"""

INSERT_RESULTS = f"""
SELECT src, row_no, medal, numep, participant, numin,
    CASE WHEN NOT is_new THEN 'stored' WHEN rule IS NULL THEN 'created' ELSE 'refused' END
        AS registration,
    rule,
    CASE
        WHEN row_number() OVER (PARTITION BY numep, medal ORDER BY src, row_no) > 1 THEN 'duplicate'
        WHEN EXISTS (FROM medals m WHERE m.medal = c.medal AND m.numep = c.numep)
            OR EXISTS (FROM medals m WHERE m.medal = c.medal AND m.numin = e.numin)
            THEN 'already_stored'
        WHEN rule IS NOT NULL THEN 'refused'
        ELSE 'awarded'
    END AS outcome
FROM ({steps.UNPIVOT_PODIUMS}) c
JOIN ({_validate_against_stored(_CLAIMANTS)}) e USING (participant, numep)
"""
