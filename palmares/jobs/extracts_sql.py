"""DuckDB SQL equivalents of the ``extracts`` jobs, using their default parameters."""

from palmares.jobs.cells_sql import (
    VALID_ATHLETE,
    VALID_TEAM,
    day,
    integer,
    kind,
    missing,
    participant,
)
from palmares.jobs.reports_sql import MEDAL_RANKING, country_ranking_sql

FORMS = "('individuelle', 'par equipe', 'par couple')"
EVENT_CATEGORIES = "('feminin', 'masculin', 'mixte')"


def first_row_per_key(query: str, key: str, order: str = "src, row_no") -> str:
    """Build SQL that deduplicates ``query`` on ``key``, keeping the first row by ``order``."""
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def valid_event_rows(sheet: str) -> str:
    return f"""
SELECT {integer("numep")} AS numep, nomep, formeep, nomdi, categorieep, {day("dateep")} AS dateep,
    {integer("nbsportifsep")} AS nbsportifsep, src, row_no
FROM {sheet}
WHERE {integer("numep")} IS NOT NULL AND NOT {missing("nomep")} AND NOT {missing("nomdi")}
    AND formeep IN {FORMS} AND categorieep IN {EVENT_CATEGORIES}
    AND ({missing("dateep")} OR {day("dateep")} IS NOT NULL)
    AND ({missing("nbsportifsep")} OR {integer("nbsportifsep")} > 0)
"""


def with_violated_rule(
    entries: str, events: str, athletes: str, memberships: str
) -> str:
    """Build SQL that adds a ``rule`` column with each entry's first violated rule, or null."""
    return f"""
SELECT r.*,
    CASE
        WHEN kind = 'athlete' AND formeep <> 'individuelle' THEN 'individual_format'
        WHEN kind = 'athlete' AND categorieep <> 'mixte' AND categorieep <> categoriesp
            THEN 'individual_category'
        WHEN kind = 'team' AND formeep = 'individuelle' THEN 'team_format'
        WHEN kind = 'team' AND formeep = 'par couple' AND coalesce(size, 0) <> 2 THEN 'pair_size'
        WHEN kind = 'team' AND formeep = 'par equipe' AND coalesce(size, 0) <> nbsportifsep
            THEN 'team_size'
    END AS rule
FROM ({entries}) r
LEFT JOIN ({events}) e ON e.numep = r.numep
LEFT JOIN ({athletes}) a ON CAST(a.numsp AS VARCHAR) = participant
LEFT JOIN (SELECT numeq, count(*) AS size FROM ({memberships}) GROUP BY numeq) m
    ON CAST(m.numeq AS VARCHAR) = participant
"""


def _normalize_label(cell: str) -> str:
    trimmed = f"regexp_replace(trim({cell}, ' '), ' +', ' ', 'g')"
    label = f"translate({trimmed}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZéÉ', 'abcdefghijklmnopqrstuvwxyzee')"
    return f"(CASE WHEN {missing(cell)} THEN {cell} ELSE {label} END)"


LOAD_DISCIPLINES = (
    f"SELECT DISTINCT nomdi FROM sheet_events WHERE NOT {missing('nomdi')}"
)

FIRST_TEAM_ROWS = first_row_per_key(
    f"""SELECT {integer("numeq")} AS numeq, pays, src, row_no
    FROM sheet_athletes WHERE {integer("numeq")} IS NOT NULL""",
    "numeq",
)

LOAD_TEAMS = f"""
SELECT numeq, pays FROM ({FIRST_TEAM_ROWS}) WHERE numeq {VALID_TEAM} AND NOT {missing("pays")}
"""

VALID_ATHLETE_ROWS = f"""
SELECT {integer("numsp")} AS numsp, nomsp, prenomsp, pays, categoriesp,
    {day("datenaissp")} AS datenaissp, src, row_no
FROM sheet_athletes
WHERE {integer("numsp")} {VALID_ATHLETE} AND {day("datenaissp")} IS NOT NULL
    AND NOT ({missing("nomsp")} OR {missing("prenomsp")} OR {missing("pays")})
    AND categoriesp IN ('feminin', 'masculin')
"""

LOAD_ATHLETES = first_row_per_key(VALID_ATHLETE_ROWS, "numsp")

LOAD_MEMBERSHIPS = f"""
FROM (SELECT DISTINCT {integer("numsp")} AS numsp, {integer("numeq")} AS numeq FROM sheet_athletes)
WHERE numsp IS NOT NULL AND numeq IS NOT NULL
"""

LOAD_EVENTS = first_row_per_key(valid_event_rows("sheet_events"), "numep")

LOAD_EVENTS_NORMALISED = f"""
WITH cleaned AS (
    SELECT * REPLACE (
        {_normalize_label("formeep")} AS formeep,
        {_normalize_label("categorieep")} AS categorieep,
        CASE WHEN {_normalize_label("formeep")} = 'par couple' AND {missing("nbsportifsep")}
            THEN '2' ELSE nbsportifsep END AS nbsportifsep
    )
    FROM sheet_events
)
SELECT w.* EXCLUDE (src, row_no),
    EXISTS (
        FROM (FROM cleaned EXCEPT FROM sheet_events) c WHERE c.src = w.src AND c.row_no = w.row_no
    ) AS repaired,
    numep NOT IN (SELECT numep FROM ({LOAD_EVENTS})) AS rescued
FROM ({first_row_per_key(valid_event_rows("cleaned"), "numep")}) w
"""

REGISTRATION_ROWS = f"""
SELECT {participant("numin")} AS participant, {kind("numin")} AS kind, {integer("numep")} AS numep,
    src, row_no, saved_at
FROM sheet_registrations
"""

USABLE_REGISTRATION_ROWS = f"""
FROM ({REGISTRATION_ROWS}) WHERE participant IS NOT NULL AND numep IS NOT NULL
"""

NUMBER_REGISTRATIONS = f"""
SELECT row_number() OVER (ORDER BY src, row_no) AS numin, participant, kind, numep, src, row_no
FROM ({first_row_per_key(USABLE_REGISTRATION_ROWS, "participant, numep")})
"""

UNPIVOT_PODIUMS = f"""
SELECT src, row_no, CAST(place AS BIGINT) AS place, medal, {integer("numep")} AS numep,
    {participant("cell")} AS participant, {kind("cell")} AS kind
FROM (
    SELECT *, 1 AS place, 'or' AS medal, gold AS cell FROM sheet_results
    UNION ALL SELECT *, 2, 'argent', silver FROM sheet_results
    UNION ALL SELECT *, 3, 'bronze', bronze FROM sheet_results
)
WHERE {integer("numep")} IS NOT NULL AND NOT {missing("cell")}
"""

BACKFILL_REGISTRATIONS = f"""
WITH numbered AS ({NUMBER_REGISTRATIONS})
SELECT (SELECT count(*) FROM numbered) + row_number() OVER (ORDER BY src, row_no, place) AS numin,
    participant, kind, numep, src, row_no, place
FROM ({first_row_per_key(UNPIVOT_PODIUMS, "participant, numep", "src, row_no, place")})
ANTI JOIN numbered USING (participant, numep)
"""

ALL_ENTRIES = f"""
SELECT numin, participant, kind, numep FROM ({NUMBER_REGISTRATIONS})
UNION ALL
SELECT numin, participant, kind, numep FROM ({BACKFILL_REGISTRATIONS})
"""

FIRST_CLAIMS = first_row_per_key(UNPIVOT_PODIUMS, "numep, medal")

ASSIGN_MEDALS = f"""
SELECT numep, medal, numin, participant, kind
FROM ({FIRST_CLAIMS}) JOIN ({ALL_ENTRIES}) USING (participant, numep, kind)
"""

VALIDATED_ENTRIES = with_violated_rule(
    ALL_ENTRIES, LOAD_EVENTS, LOAD_ATHLETES, LOAD_MEMBERSHIPS
)

LOAD_RULE_VIOLATIONS = f"""
SELECT numin, participant, numep, rule FROM ({VALIDATED_ENTRIES}) WHERE rule IS NOT NULL
"""


def with_merged_ids(entries: str) -> str:
    """Build SQL that assigns each numbered entry its stored ID, or the next available ID if new."""
    return f"""
WITH stored AS (
    SELECT numin, numep, 'athlete' AS kind, CAST(numsp AS VARCHAR) AS participant FROM registrations
    UNION ALL
    SELECT numin, numep, 'team', CAST(numeq AS VARCHAR) FROM registrations
),
matched AS (
    SELECT participant, numep, kind, e.numin AS delivered, min(stored.numin) AS known
    FROM ({entries}) e LEFT JOIN stored USING (participant, numep, kind)
    GROUP BY ALL
)
SELECT participant, numep, kind,
    coalesce(
        known,
        (SELECT coalesce(max(numin), 0) FROM registrations)
            + row_number() OVER (PARTITION BY known IS NULL ORDER BY delivered)
    ) AS numin,
    known IS NULL AS is_new
FROM matched
"""


MERGE_REGISTRATION_IDS = with_merged_ids(ALL_ENTRIES)


def with_sheet_country(medals: str) -> str:
    return f"""
SELECT medal, coalesce(t.pays, a.pays) AS pays
FROM ({medals})
LEFT JOIN ({LOAD_TEAMS}) t ON kind = 'team' AND CAST(numeq AS VARCHAR) = participant
LEFT JOIN ({LOAD_ATHLETES}) a ON kind = 'athlete' AND CAST(numsp AS VARCHAR) = participant
"""


VALID_MEDALS = (
    f"FROM ({ASSIGN_MEDALS}) ANTI JOIN ({LOAD_RULE_VIOLATIONS}) USING (numin)"
)

SHEETS_TO_MEDAL_RANKING = country_ranking_sql(with_sheet_country(VALID_MEDALS))


def as_registrations(entries: str) -> str:
    return f"""
SELECT numin, numep,
    CASE WHEN kind = 'athlete' THEN TRY_CAST(participant AS BIGINT) END AS numsp,
    CASE WHEN kind = 'team' THEN TRY_CAST(participant AS BIGINT) END AS numeq
FROM ({entries})
"""


VALIDATED_MERGED_ENTRIES = with_violated_rule(
    MERGE_REGISTRATION_IDS,
    "FROM sport_events UNION ALL FROM new_sport_events",
    "FROM athletes UNION ALL FROM new_athletes",
    "FROM memberships UNION ALL FROM new_memberships",
)

# One new_<table> CTE per table, holding the rows inserted when the sheets are merged.
MERGE_INSERT_CTES = f"""
new_disciplines AS (FROM ({LOAD_DISCIPLINES}) ANTI JOIN disciplines USING (nomdi)),
new_teams AS (FROM ({LOAD_TEAMS}) ANTI JOIN teams USING (numeq)),
new_athletes AS (
    SELECT * EXCLUDE (src, row_no) FROM ({LOAD_ATHLETES}) ANTI JOIN athletes USING (numsp)
),
new_memberships AS (FROM ({LOAD_MEMBERSHIPS}) ANTI JOIN memberships USING (numsp, numeq)),
new_sport_events AS (
    SELECT * EXCLUDE (src, row_no) FROM ({LOAD_EVENTS}) ANTI JOIN sport_events USING (numep)
),
admitted AS (FROM ({VALIDATED_MERGED_ENTRIES}) WHERE NOT is_new OR rule IS NULL),
new_registrations AS ({as_registrations("FROM admitted WHERE is_new")}),
new_medals AS (
    FROM (SELECT numep, medal, numin FROM ({FIRST_CLAIMS}) JOIN admitted USING (participant, numep))
    ANTI JOIN medals given USING (numep, medal)
    ANTI JOIN medals held USING (numin, medal)
)"""

RANKING_MOVEMENT = f"""
WITH {MERGE_INSERT_CTES},
all_teams AS (FROM teams UNION ALL FROM new_teams),
all_athletes AS (FROM athletes UNION ALL FROM new_athletes),
all_registrations AS (FROM registrations UNION ALL FROM new_registrations),
all_medals AS (FROM medals UNION ALL FROM new_medals),
merged AS (
    WITH teams AS (FROM all_teams), athletes AS (FROM all_athletes),
        registrations AS (FROM all_registrations), medals AS (FROM all_medals)
    {MEDAL_RANKING}
)
SELECT coalesce(b.pays, a.pays) AS pays, b.rang AS rang_before, a.rang AS rang_after,
    coalesce(b.totalmed, 0) AS totalmed_before, coalesce(a.totalmed, 0) AS totalmed_after,
    b.rang - a.rang AS places_gained
FROM ({MEDAL_RANKING}) b FULL JOIN merged a ON a.pays IS NOT DISTINCT FROM b.pays
"""
