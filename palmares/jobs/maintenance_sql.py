"""DuckDB SQL equivalents of the ``maintenance`` jobs, using their default parameters."""

from palmares.jobs import extracts_sql as steps
from palmares.jobs.people_sql import NAMED_ATHLETES

DELETE_RESTRICT_REPORT = """
SELECT *, n_blocking = 0 AS deletable
FROM (
    SELECT 'LesSportifs' AS table_name, CAST(numsp AS VARCHAR) AS row_key,
        (SELECT count(*) FROM registrations r WHERE r.numsp = a.numsp) AS n_blocking,
        (SELECT count(*) FROM memberships m WHERE m.numsp = a.numsp) AS n_cascading
    FROM athletes a
    UNION ALL
    SELECT 'Equipe', CAST(numeq AS VARCHAR),
        (SELECT count(*) FROM registrations r WHERE r.numeq = t.numeq),
        (SELECT count(*) FROM memberships m WHERE m.numeq = t.numeq)
    FROM teams t
    UNION ALL
    SELECT 'LesEpreuves', CAST(numep AS VARCHAR),
        (SELECT count(*) FROM registrations r WHERE r.numep = e.numep), 0
    FROM sport_events e
    UNION ALL
    SELECT 'Discipline', nomdi, (SELECT count(*) FROM sport_events e WHERE e.nomdi = d.nomdi), 0
    FROM disciplines d
)
"""

DELETE_PARTICIPANTS_CASCADE = """
WITH requested AS (
    SELECT 'LesSportifs' AS table_name, numsp, CAST(NULL AS BIGINT) AS numeq,
        EXISTS (FROM registrations r WHERE r.numsp = a.numsp) AS blocked
    FROM athletes a WHERE pays = 'Valdoranie'
    UNION ALL
    SELECT 'Equipe', NULL, numeq, EXISTS (FROM registrations r WHERE r.numeq = t.numeq)
    FROM teams t WHERE pays = 'Valdoranie'
)
SELECT table_name, numsp, numeq, CASE WHEN blocked THEN 'blocked' ELSE 'deleted' END AS outcome
FROM requested
UNION ALL
SELECT 'AppartientA', numsp, numeq, 'cascaded'
FROM memberships
WHERE numsp IN (SELECT numsp FROM requested WHERE NOT blocked)
    OR numeq IN (SELECT numeq FROM requested WHERE NOT blocked)
"""

DELETE_REGISTRATIONS_CASCADE = """
WITH deleted AS (
    FROM registrations
    WHERE numep IN (SELECT numep FROM sport_events WHERE dateep < DATE '2016-01-01')
)
SELECT 'Inscription' AS table_name, numin, numep FROM deleted
UNION ALL SELECT 'InscriptionIndiv', numin, numep FROM deleted WHERE numsp IS NOT NULL
UNION ALL SELECT 'InscriptionEquipe', numin, numep FROM deleted WHERE numeq IS NOT NULL
UNION ALL SELECT upper(medal[1]) || medal[2:], numin, numep
FROM medals JOIN deleted USING (numin, numep) WHERE medal IN ('or', 'argent', 'bronze')
"""

PURGE_ORPHANS = """
WITH lost_events AS (FROM sport_events ANTI JOIN disciplines USING (nomdi)),
lost_registrations AS (
    FROM (
        SELECT *,
            CASE
                WHEN numep NOT IN (SELECT numep FROM sport_events)
                    OR numsp IS NOT NULL AND numsp NOT IN (SELECT numsp FROM athletes)
                    OR numeq IS NOT NULL AND numeq NOT IN (SELECT numeq FROM teams) THEN 'orphan'
                WHEN numep IN (SELECT numep FROM lost_events) THEN 'cascade'
            END AS cause
        FROM registrations
    )
    WHERE cause IS NOT NULL
)
SELECT 'registrations' AS table_name, numep, numin, numsp, numeq, CAST(NULL AS VARCHAR) AS medal,
    cause
FROM lost_registrations
UNION ALL
SELECT 'sport_events', numep, NULL, NULL, NULL, NULL, 'orphan' FROM lost_events
UNION ALL
SELECT 'memberships', NULL, NULL, numsp, numeq, NULL, 'orphan' FROM memberships
WHERE numsp NOT IN (SELECT numsp FROM athletes) OR numeq NOT IN (SELECT numeq FROM teams)
UNION ALL
SELECT 'medals', numep, numin, NULL, NULL, medal, 'orphan'
FROM medals ANTI JOIN registrations USING (numin, numep)
UNION ALL
SELECT 'medals', numep, numin, NULL, NULL, medal, 'cascade'
FROM medals SEMI JOIN lost_registrations USING (numin, numep)
"""

RENUMBER_EVENTS_CASCADE = """
WITH mapping AS (
    SELECT numep,
        row_number() OVER (ORDER BY dateep NULLS LAST, numep) + greatest(
            (SELECT max(numep) FROM sport_events),
            (SELECT max(numep) FROM registrations),
            (SELECT max(numep) FROM medals)
        ) AS new_numep
    FROM sport_events
),
moved AS (SELECT numin, numep, new_numep FROM registrations LEFT JOIN mapping USING (numep))
SELECT 'medals' AS table_name, numep AS old_numep, numin, medal,
    coalesce(new_numep, numep) AS new_numep
FROM medals LEFT JOIN moved USING (numin, numep)
UNION ALL SELECT 'registrations', numep, numin, NULL, coalesce(new_numep, numep) FROM moved
UNION ALL SELECT 'sport_events', numep, NULL, NULL, new_numep FROM mapping
"""

RENAME_DISCIPLINES_CASCADE = """
WITH verdicts AS (
    SELECT nomdi AS old_nomdi,
        CASE
            WHEN proposal = nomdi THEN 'unchanged'
            WHEN proposal = '' OR count(*) OVER (PARTITION BY proposal) > 1 THEN 'refused'
            ELSE 'renamed'
        END AS outcome,
        CASE WHEN outcome = 'renamed' THEN proposal ELSE nomdi END AS new_nomdi
    FROM (SELECT *, regexp_replace(trim(nomdi, ' '), ' +', ' ', 'g') AS proposal FROM disciplines)
),
renamed_events AS (
    SELECT coalesce(new_nomdi, nomdi) AS nomdi
    FROM sport_events LEFT JOIN verdicts ON old_nomdi = nomdi
)
SELECT old_nomdi, new_nomdi, outcome,
    (SELECT count(*) FROM renamed_events WHERE nomdi = new_nomdi) AS n_events
FROM verdicts
"""

MERGE_ATHLETES_CASCADE = f"""
WITH people AS (
    SELECT numsp, min(numsp) OVER (PARTITION BY datenaissp, pays, categoriesp, name) AS new_numsp
    FROM ({NAMED_ATHLETES})
)
SELECT table_name, numsp AS old_numsp, numeq, numin, new_numsp, outcome
FROM (
    SELECT 'athletes' AS table_name, *, 'removed' AS outcome FROM people
    UNION ALL BY NAME
    SELECT 'registrations' AS table_name, people.*, numin, 'updated' AS outcome
    FROM people JOIN registrations USING (numsp)
    UNION ALL BY NAME
    SELECT 'memberships' AS table_name, *,
        CASE WHEN numsp > min(numsp) OVER (PARTITION BY new_numsp, numeq)
            THEN 'removed' ELSE 'updated' END AS outcome
    FROM people JOIN memberships USING (numsp)
)
WHERE numsp <> new_numsp
"""


def _delete_statuses(
    requests: str, table: str, key: str, remaining_children: str
) -> str:
    return f"""
SELECT DISTINCT {key},
    CASE
        WHEN {key} NOT IN (SELECT {key} FROM {table}) THEN 'absent'
        WHEN {key} IN (SELECT {key} FROM {remaining_children}) THEN 'blocked'
        ELSE 'deleted'
    END AS outcome
FROM ({requests})
"""


DELETE_KEYS_CASCADE = f"""
WITH named AS (SELECT numin FROM ({steps.MERGE_REGISTRATION_IDS}) WHERE NOT is_new),
gone AS (FROM registrations SEMI JOIN named USING (numin)),
entries_left AS (FROM registrations ANTI JOIN named USING (numin)),
people AS ({_delete_statuses(steps.LOAD_ATHLETES, "athletes", "numsp", "entries_left")}),
squads AS ({_delete_statuses(steps.LOAD_TEAMS, "teams", "numeq", "entries_left")}),
contests AS ({_delete_statuses(steps.LOAD_EVENTS, "sport_events", "numep", "entries_left")}),
events_left AS (FROM sport_events ANTI JOIN (FROM contests WHERE outcome = 'deleted') USING (numep)),
sports AS ({_delete_statuses(steps.LOAD_DISCIPLINES, "disciplines", "nomdi", "events_left")})
SELECT table_name, numin, numep, numsp, numeq, nomdi, coalesce(outcome, 'cascaded') AS outcome
FROM (
    SELECT 'Inscription' AS table_name, numin, 'deleted' AS outcome FROM gone
    UNION ALL BY NAME SELECT 'LesSportifs' AS table_name, * FROM people
    UNION ALL BY NAME SELECT 'Equipe' AS table_name, * FROM squads
    UNION ALL BY NAME SELECT 'LesEpreuves' AS table_name, * FROM contests
    UNION ALL BY NAME SELECT 'Discipline' AS table_name, * FROM sports
    UNION ALL BY NAME SELECT 'InscriptionIndiv' AS table_name, numin, numep, numsp
        FROM gone WHERE numsp IS NOT NULL
    UNION ALL BY NAME SELECT 'InscriptionEquipe' AS table_name, numin, numep, numeq
        FROM gone WHERE numeq IS NOT NULL
    UNION ALL BY NAME SELECT upper(medal[1]) || medal[2:] AS table_name, numin, numep
        FROM medals SEMI JOIN gone USING (numin, numep) WHERE medal IN ('or', 'argent', 'bronze')
    UNION ALL BY NAME SELECT 'AppartientA' AS table_name, * FROM memberships
        WHERE numsp IN (SELECT numsp FROM people WHERE outcome = 'deleted')
            OR numeq IN (SELECT numeq FROM squads WHERE outcome = 'deleted')
)
"""


def _new_id_mapping(
    table: str, key: str, group_col: str, start: int, orphans: str
) -> str:
    """Build SQL that assigns sequential IDs from ``start``, skipping IDs referenced by orphans."""
    candidate_count = (
        f"(SELECT count(*) FROM {table}) + (SELECT count(*) FROM ({orphans}))"
    )
    return f"""
SELECT * EXCLUDE (place)
FROM (SELECT {key}, {group_col}, row_number() OVER (ORDER BY {group_col}, {key}) AS place FROM {table})
JOIN (
    SELECT id AS new_{key}, row_number() OVER (ORDER BY id) AS place
    FROM (SELECT unnest(range({start}, {start} + {candidate_count})) AS id)
    WHERE id NOT IN (SELECT {key} FROM ({orphans}) WHERE {key} IS NOT NULL)
) USING (place)
"""


def _orphan_keys(key: str, parent: str) -> str:
    references = f"SELECT {key} FROM memberships UNION SELECT {key} FROM registrations"
    return f"FROM ({references}) ANTI JOIN {parent} USING ({key})"


_ORPHAN_MEDALS = "FROM medals ANTI JOIN registrations USING (numin, numep)"

RENUMBER_KEYS_CASCADE = f"""
WITH people AS ({_new_id_mapping("athletes", "numsp", "pays", 10**9, _orphan_keys("numsp", "athletes"))}),
squads AS ({_new_id_mapping("teams", "numeq", "pays", 1, _orphan_keys("numeq", "teams"))}),
entries AS ({_new_id_mapping("registrations", "numin", "numep", 1, _ORPHAN_MEDALS)})
SELECT table_name, numsp AS old_numsp, numeq AS old_numeq, numin AS old_numin, numep, medal,
    coalesce(people.new_numsp, numsp) AS new_numsp, coalesce(squads.new_numeq, numeq) AS new_numeq,
    coalesce(entries.new_numin, numin) AS new_numin
FROM (
    SELECT 'athletes' AS table_name, numsp FROM athletes
    UNION ALL BY NAME SELECT 'teams' AS table_name, numeq FROM teams
    UNION ALL BY NAME SELECT 'memberships' AS table_name, * FROM memberships
    UNION ALL BY NAME SELECT 'registrations' AS table_name, * FROM registrations
    UNION ALL BY NAME SELECT 'medals' AS table_name, * FROM medals
)
LEFT JOIN people USING (numsp) LEFT JOIN squads USING (numeq) LEFT JOIN entries USING (numin, numep)
"""
