"""DuckDB SQL equivalents of the ``people`` jobs with exact results, using default parameters."""

NAMED_ATHLETES = """
SELECT numsp, datenaissp, pays, categoriesp,
    translate(trim(nomsp, ' ') || ' ' || trim(prenomsp, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
FROM athletes WHERE datenaissp IS NOT NULL
"""

# DuckDB's edit distance counts bytes, so check for an edit at each character position instead.
DUPLICATE_ATHLETE_PAIRS = f"""
WITH named AS ({NAMED_ATHLETES}),
places AS (
    SELECT a.numsp AS numsp_a, b.numsp AS numsp_b, a.name AS x, b.name AS y,
        unnest(range(1, greatest(length(a.name), length(b.name)) + 1)) AS i
    FROM named a JOIN named b USING (datenaissp, pays, categoriesp)
    WHERE a.numsp < b.numsp AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT DISTINCT numsp_a, numsp_b, CAST(x <> y AS BIGINT) AS distance
FROM places
WHERE left(x, i - 1) = left(y, i - 1)
    AND (substr(x, i + 1) IN (substr(y, i + 1), substr(y, i)) OR substr(x, i) = substr(y, i + 1))
"""

TEAMMATE_GROUPS = """
WITH RECURSIVE mates AS (
    SELECT DISTINCT a.numsp AS one, b.numsp AS other
    FROM memberships a JOIN memberships b USING (numeq)
),
reached (numsp, origin) AS (
    SELECT one, one FROM mates GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN mates ON one = numsp WHERE origin < other
),
labelled AS (SELECT numsp, min(origin) AS group_id FROM reached GROUP BY numsp)
SELECT numsp, group_id, n_athletes, n_teams
FROM labelled
JOIN (
    SELECT group_id, count(DISTINCT numsp) AS n_athletes, count(DISTINCT numeq) AS n_teams
    FROM labelled JOIN memberships USING (numsp)
    GROUP BY group_id
) USING (group_id)
"""

_STRENGTH_ITERATIONS = ",".join(f"""
strengths_{i + 1} AS (
    SELECT numsp, count(*) AS n_events, count(*) FILTER (won) AS n_podiums,
        (1 + n_podiums) / (1 + sum(load)) AS strength
    FROM starts
    JOIN (
        SELECT numep, count(*) FILTER (won) / sum(strength) AS load
        FROM starts JOIN strengths_{i} USING (numsp)
        GROUP BY numep
    ) USING (numep)
    GROUP BY numsp
)""" for i in range(20))

ATHLETE_STRENGTH = f"""
WITH starts AS (
    SELECT numep, numsp, count(medal) > 0 AS won
    FROM registrations LEFT JOIN medals USING (numin, numep)
    WHERE numsp IS NOT NULL
    GROUP BY numep, numsp
    QUALIFY bool_or(won) OVER (PARTITION BY numep)
),
strengths_0 AS (SELECT DISTINCT numsp, CAST(1 AS DOUBLE) AS strength FROM starts),
{_STRENGTH_ITERATIONS}
FROM strengths_20
"""
