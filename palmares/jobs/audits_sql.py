"""DuckDB reference queries for the ``audits`` jobs with their default parameters."""

from palmares.jobs.cells_sql import VALID_ATHLETE, VALID_TEAM, missing
from palmares.jobs.extracts_sql import EVENT_CATEGORIES, FORMS, LOAD_MEMBERSHIPS

AUDIT_INDIVIDUAL_REGISTRATIONS = """
SELECT numin, 'individual_format' AS rule, numep, numsp
FROM registrations JOIN sport_events USING (numep)
WHERE numsp IS NOT NULL AND formeep <> 'individuelle'
UNION ALL
SELECT numin, 'individual_category', numep, numsp
FROM registrations JOIN sport_events USING (numep) JOIN athletes USING (numsp)
WHERE categorieep <> 'mixte' AND categorieep <> categoriesp
"""

AUDIT_TEAM_REGISTRATIONS = """
SELECT numin, numep, numeq,
    CASE
        WHEN formeep = 'individuelle' THEN 'team_format'
        WHEN formeep = 'par couple' AND n_members <> 2 THEN 'pair_size'
        WHEN formeep = 'par equipe' AND n_members <> nbsportifsep THEN 'team_size'
    END AS rule,
    n_members,
    CASE rule WHEN 'pair_size' THEN 2 WHEN 'team_size' THEN nbsportifsep END AS n_required
FROM (
    SELECT *, (SELECT count(*) FROM memberships m WHERE m.numeq = r.numeq) AS n_members
    FROM registrations r WHERE numeq IS NOT NULL
)
JOIN sport_events USING (numep)
WHERE rule IS NOT NULL
"""

AUDIT_STORED_CONSTRAINTS = f"""
WITH cells AS (
    SELECT 'sport_events' AS table_name, *
    FROM (SELECT CAST(numep AS VARCHAR) AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM sport_events)
    UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (row_key)))
    UNION ALL
    SELECT 'teams', *
    FROM (SELECT CAST(numeq AS VARCHAR) AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM teams)
    UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (row_key)))
    UNION ALL
    SELECT 'athletes', *
    FROM (SELECT CAST(numsp AS VARCHAR) AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM athletes)
    UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (row_key)))
)
SELECT table_name, row_key, column_name,
    CASE
        WHEN {missing("cell_text")} THEN 'missing'
        WHEN column_name = 'numsp' AND TRY_CAST(cell_text AS BIGINT) NOT {VALID_ATHLETE}
            OR column_name = 'numeq' AND TRY_CAST(cell_text AS BIGINT) NOT {VALID_TEAM} THEN 'range'
        WHEN column_name = 'formeep' AND cell_text NOT IN {FORMS}
            OR column_name = 'categorieep' AND cell_text NOT IN {EVENT_CATEGORIES}
            OR column_name = 'categoriesp' AND cell_text NOT IN ('feminin', 'masculin')
            THEN 'domain'
        WHEN column_name = 'nbsportifsep' AND TRY_CAST(cell_text AS BIGINT) <= 0 THEN 'size'
    END AS rule,
    cell_text
FROM cells WHERE rule IS NOT NULL
UNION ALL
SELECT 'medals', numep || ' ' || medal, 'medal', 'domain', medal
FROM medals WHERE medal NOT IN ('or', 'argent', 'bronze')
UNION ALL
SELECT 'medals', numep || ' ' || medal, 'numin', 'unique', CAST(numin AS VARCHAR)
FROM medals QUALIFY count(*) OVER (PARTITION BY medal, numin) > 1
"""

FOREIGN_KEY_ORPHANS = """
SELECT 'InscriptionIndiv' AS child_table, 'LesSportifs' AS parent_table, numin, numep, numsp,
    CAST(NULL AS BIGINT) AS numeq, CAST(NULL AS VARCHAR) AS nomdi
FROM registrations ANTI JOIN athletes USING (numsp) WHERE numsp IS NOT NULL
UNION ALL
SELECT 'InscriptionEquipe', 'Equipe', numin, numep, NULL, numeq, NULL
FROM registrations ANTI JOIN teams USING (numeq) WHERE numeq IS NOT NULL
UNION ALL
SELECT 'Inscription', 'LesEpreuves', numin, numep, NULL, NULL, NULL
FROM registrations ANTI JOIN sport_events USING (numep)
UNION ALL
SELECT 'LesEpreuves', 'Discipline', NULL, numep, NULL, NULL, nomdi
FROM sport_events ANTI JOIN disciplines USING (nomdi)
UNION ALL
SELECT 'AppartientA', 'LesSportifs', NULL, NULL, numsp, numeq, NULL
FROM memberships ANTI JOIN athletes USING (numsp)
UNION ALL
SELECT 'AppartientA', 'Equipe', NULL, NULL, numsp, numeq, NULL
FROM memberships ANTI JOIN teams USING (numeq)
UNION ALL
SELECT upper(medal[1]) || medal[2:], 'Inscription', numin, numep, NULL, NULL, NULL
FROM medals ANTI JOIN registrations USING (numin, numep) WHERE medal IN ('or', 'argent', 'bronze')
"""

STRICT_EVENT_SIZE_AUDIT = """
SELECT numep, formeep, nbsportifsep, count(numin) AS n_registrations
FROM sport_events LEFT JOIN registrations USING (numep)
WHERE formeep = 'individuelle' AND nbsportifsep IS NOT NULL
    OR formeep = 'par couple' AND nbsportifsep IS DISTINCT FROM 2
    OR formeep = 'par equipe' AND nbsportifsep <= 0
GROUP BY ALL
"""

TEAM_COMPOSITION_AUDIT = """
SELECT numin, numep, numeq, count(*) AS n_members,
    count(*) FILTER (categorieep <> 'mixte' AND categoriesp <> categorieep) AS n_other_category,
    count(*) FILTER (a.pays <> t.pays) AS n_other_country
FROM registrations
JOIN sport_events USING (numep)
JOIN teams t USING (numeq)
JOIN memberships m USING (numeq)
JOIN athletes a ON a.numsp = m.numsp
GROUP BY numin, numep, numeq
HAVING n_other_category > 0 OR n_other_country > 0
"""

PODIUM_AUDIT = """
WITH podiums AS (
    SELECT m.numep, count(r.numin) AS n_sound,
        (SELECT count(*) FROM registrations x WHERE x.numep = m.numep) AS n_registrations,
        bool_or(r.numin IS NULL) AS orphan_medal,
        count(DISTINCT r.numin) < count(r.numin) AS double_medal,
        NOT bool_or(medal = 'or' AND r.numin IS NOT NULL) AS no_gold
    FROM medals m LEFT JOIN registrations r ON r.numin = m.numin AND r.numep = m.numep
    WHERE medal IN ('or', 'argent', 'bronze')
    GROUP BY m.numep
)
SELECT numep, issue, n_sound, n_registrations
FROM (SELECT *, n_sound < 3 AND n_sound < n_registrations AS incomplete FROM podiums)
UNPIVOT (applies FOR issue IN (orphan_medal, double_medal, no_gold, incomplete))
WHERE applies
"""

ROSTER_CHANGE_IMPACT = f"""
WITH merged AS (FROM memberships UNION FROM ({LOAD_MEMBERSHIPS}))
SELECT * EXCLUDE (required)
FROM (
    SELECT numin, numep, numeq,
        (SELECT count(*) FROM memberships m WHERE m.numeq = r.numeq) AS size_before,
        (SELECT count(*) FROM merged m WHERE m.numeq = r.numeq) AS size_after,
        (SELECT count(*) FROM medals m WHERE m.numin = r.numin AND m.numep = r.numep) AS n_medals,
        CASE formeep WHEN 'par couple' THEN 2 WHEN 'par equipe' THEN nbsportifsep END AS required
    FROM registrations r JOIN sport_events USING (numep)
    WHERE numeq IS NOT NULL
)
WHERE size_before = required AND size_after <> required
"""
