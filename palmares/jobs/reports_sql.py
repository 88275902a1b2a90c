"""DuckDB SQL equivalents of the ``reports`` jobs, using their default parameters."""

AGE_IN_DAYS = "CAST(DATE '2026-01-01' - datenaissp AS DOUBLE)"

MEDAL_COUNTS = """
    count(*) FILTER (medal = 'or') AS nbor,
    count(*) FILTER (medal = 'argent') AS nbargent,
    count(*) FILTER (medal = 'bronze') AS nbbronze"""

ORDER_BY_MEDALS = "ORDER BY nbor DESC, nbargent DESC, nbbronze DESC"


def country_ranking_sql(medals: str) -> str:
    """Build SQL that ranks countries from a query with ``medal`` and ``pays`` columns."""
    return f"""
SELECT *, rank() OVER ({ORDER_BY_MEDALS}, totalmed DESC, pays NULLS FIRST) AS rang
FROM (SELECT pays, {MEDAL_COUNTS}, count(*) AS totalmed FROM ({medals}) GROUP BY pays)
"""


EVENTS_BY_DISCIPLINE = """
SELECT row_number() OVER (ORDER BY nomep, formeep) AS line_no, nomep, formeep
FROM (SELECT DISTINCT nomep, formeep FROM sport_events WHERE nomdi = 'Ski alpin')
"""

ATHLETE_AGES = (
    f"SELECT *, CAST(trunc({AGE_IN_DAYS} / 365.25) AS BIGINT) AS agesp FROM athletes"
)

TEAM_SIZES = """
SELECT numeq, count(numsp) AS nbequipierseq
FROM teams LEFT JOIN memberships USING (numeq)
GROUP BY numeq
"""

GOLD_TEAM_MEAN_AGE = f"""
SELECT r.numeq, round(avg(DISTINCT {AGE_IN_DAYS}) / 365.25, 2) AS agemoyeqor
FROM medals
JOIN registrations r USING (numin, numep)
JOIN memberships m ON m.numeq = r.numeq
JOIN athletes a ON a.numsp = m.numsp
WHERE medal = 'or'
GROUP BY r.numeq
"""

MEDAL_COUNTRIES = """
SELECT numep, medal, numin, coalesce(t.pays, a.pays) AS pays
FROM medals
JOIN registrations USING (numin, numep)
LEFT JOIN teams t USING (numeq)
LEFT JOIN athletes a USING (numsp)
WHERE medal IN ('or', 'argent', 'bronze')
"""

MEDAL_RANKING = country_ranking_sql(MEDAL_COUNTRIES)

COUNTRY_OVERVIEW_FROM_VIEWS = f"""
WITH ages AS ({ATHLETE_AGES}),
gold AS (
    SELECT * FROM ({GOLD_TEAM_MEAN_AGE}) JOIN ({TEAM_SIZES}) USING (numeq) JOIN teams USING (numeq)
)
SELECT pays, rang, totalmed,
    (SELECT count(*) FROM ages WHERE ages.pays = r.pays) AS n_athletes,
    (SELECT avg(agesp) FROM ages WHERE ages.pays = r.pays) AS mean_age,
    (SELECT count(*) FROM gold WHERE gold.pays = r.pays) AS n_gold_teams,
    (SELECT max(nbequipierseq) FROM gold WHERE gold.pays = r.pays) AS largest_gold_team,
    (SELECT min(agemoyeqor) FROM gold WHERE gold.pays = r.pays) AS youngest_gold_team_age
FROM ({MEDAL_RANKING}) r
WHERE pays IS NOT NULL
"""

MEDAL_RANKING_BY_DISCIPLINE = f"""
SELECT *, rank() OVER (PARTITION BY nomdi {ORDER_BY_MEDALS}, pays NULLS FIRST) AS rang
FROM (
    SELECT nomdi, pays, {MEDAL_COUNTS}, count(*) AS totalmed
    FROM ({MEDAL_COUNTRIES}) JOIN sport_events USING (numep)
    GROUP BY nomdi, pays
)
"""

MEDAL_STANDINGS_BY_YEAR = f"""
WITH dated AS (
    SELECT medal, pays, year(dateep) AS won_in
    FROM ({MEDAL_COUNTRIES}) JOIN sport_events USING (numep)
    WHERE dateep IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY event_year {ORDER_BY_MEDALS}, pays NULLS FIRST) AS rang
FROM (
    SELECT event_year, pays, {MEDAL_COUNTS}, count(*) FILTER (won_in = event_year) AS won_in_year
    FROM (SELECT DISTINCT won_in AS event_year FROM dated) JOIN dated ON won_in <= event_year
    GROUP BY event_year, pays
)
"""

ENTERED_ATHLETES = """
SELECT numin, numep, numsp FROM registrations WHERE numsp IS NOT NULL
UNION
SELECT numin, numep, m.numsp FROM registrations JOIN memberships m USING (numeq)
"""

ATHLETE_MEDAL_LEADERS = f"""
SELECT pays, row_number() OVER (PARTITION BY pays {ORDER_BY_MEDALS}, numsp) AS rang,
    numsp, nomsp, prenomsp, nbor, nbargent, nbbronze
FROM (
    SELECT numsp, {MEDAL_COUNTS}
    FROM medals JOIN ({ENTERED_ATHLETES}) USING (numin, numep)
    WHERE medal IN ('or', 'argent', 'bronze')
    GROUP BY numsp
)
JOIN athletes USING (numsp)
QUALIFY rang <= 10
"""

MEDALS_PER_PARTICIPANT = f"""
SELECT pays, n_registrations, n_participants, coalesce(totalmed, 0) AS totalmed,
    coalesce(totalmed, 0) / n_participants AS medal_ratio
FROM (
    SELECT coalesce(t.pays, a.pays) AS pays, count(*) AS n_registrations,
        count(DISTINCT coalesce('team ' || t.numeq, 'athlete ' || a.numsp)) AS n_participants
    FROM registrations r
    LEFT JOIN teams t ON t.numeq = r.numeq
    LEFT JOIN athletes a ON a.numsp = r.numsp
    GROUP BY 1
)
LEFT JOIN ({MEDAL_RANKING}) USING (pays)
WHERE pays IS NOT NULL
"""

AGE_BAND_DISTRIBUTION = f"""
SELECT pays, categoriesp, CAST(floor(agesp / 5) * 5 AS BIGINT) AS band_start,
    count(*) AS n_athletes,
    count(*) / sum(count(*)) OVER (PARTITION BY pays, categoriesp) AS band_share
FROM ({ATHLETE_AGES})
GROUP BY 1, 2, 3
"""

EVENT_FIELD_SUMMARY = f"""
SELECT numep,
    (SELECT count(*) FROM registrations r WHERE r.numep = e.numep) AS n_registrations,
    (SELECT count(DISTINCT numeq) FROM registrations r WHERE r.numep = e.numep) AS n_teams,
    count(pays) AS n_athletes,
    count(DISTINCT pays) AS n_countries,
    avg(dateep - datenaissp) / 365.25 AS mean_age
FROM sport_events e
LEFT JOIN (SELECT DISTINCT numep, numsp FROM ({ENTERED_ATHLETES})) USING (numep)
LEFT JOIN athletes USING (numsp)
GROUP BY numep
"""

SCHEDULE_CLASHES = f"""
SELECT numsp, dateep, count(*) AS n_events, count(DISTINCT nomdi) AS n_disciplines,
    string_agg(numep, ',' ORDER BY numep) AS event_list
FROM (SELECT DISTINCT numep, numsp FROM ({ENTERED_ATHLETES})) JOIN sport_events USING (numep)
WHERE dateep IS NOT NULL
GROUP BY numsp, dateep
HAVING count(*) > 1
"""
