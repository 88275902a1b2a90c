"""DuckDB SQL for the results of the jobs in ``streams`` once all input has been processed."""

from palmares.jobs import extracts_sql as steps
from palmares.jobs.loads_sql import REGISTRATION_GATE
from palmares.jobs.reports_sql import country_ranking_sql

_SAVED_AT_UTC = "make_timestamp(epoch_us(saved_at))"

STREAM_REGISTRATION_GATE = f"""
SELECT CAST(date_trunc('week', {_SAVED_AT_UTC}) AS DATE) AS week_start, verdict, count(*) AS n_rows
FROM ({REGISTRATION_GATE}) JOIN sheet_registrations USING (src, row_no)
GROUP BY ALL
"""

STREAM_TEAM_ROSTERS = f"""
SELECT numeq, pays, count(numsp) AS nbequipierseq
FROM ({steps.LOAD_TEAMS}) LEFT JOIN ({steps.LOAD_MEMBERSHIPS}) USING (numeq)
GROUP BY ALL
"""

STREAM_MEDAL_RANKING = country_ranking_sql(steps.with_sheet_country(steps.FIRST_CLAIMS))

STREAM_UNREGISTERED_MEDALLISTS = f"""
SELECT participant, numep,
    CASE
        WHEN n_rows IS NULL THEN 'never_registered'
        WHEN registered_at > claimed_at THEN 'registered_late'
    END AS status,
    claimed_at, registered_at
FROM (
    SELECT participant, c.numep, min({_SAVED_AT_UTC}) AS claimed_at
    FROM ({steps.UNPIVOT_PODIUMS}) c JOIN sheet_results USING (src, row_no)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT participant, numep, min({_SAVED_AT_UTC}) AS registered_at, count(*) AS n_rows
    FROM ({steps.USABLE_REGISTRATION_ROWS})
    GROUP BY ALL
) USING (participant, numep)
WHERE status IS NOT NULL
"""
