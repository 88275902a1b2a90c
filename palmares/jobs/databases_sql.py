"""DuckDB reference queries for the ``create_database`` and ``views_after_changes`` jobs."""

from palmares.jobs import loads_sql, reports_sql

_ATHLETE = "numsp nomsp prenomsp pays categoriesp datenaissp"

# Maps each relation to its query and ordered column names.
_TABLES = {
    "Discipline": ("FROM disciplines", "nomdi"),
    "LesEpreuves": (
        "FROM sport_events",
        "numep nomep formeep nomdi categorieep dateep nbsportifsep",
    ),
    "Equipe": ("FROM teams", "numeq pays"),
    "LesSportifs": ("FROM athletes", _ATHLETE),
    "AppartientA": ("FROM memberships", "numsp numeq"),
    "Inscription": ("FROM registrations", "numin numep"),
    "InscriptionIndiv": (
        "FROM registrations WHERE numsp IS NOT NULL",
        "numin numep numsp",
    ),
    "InscriptionEquipe": (
        "FROM registrations WHERE numeq IS NOT NULL",
        "numin numep numeq",
    ),
    "Or": ("FROM medals WHERE medal = 'or'", "numep numin"),
    "Argent": ("FROM medals WHERE medal = 'argent'", "numep numin"),
    "Bronze": ("FROM medals WHERE medal = 'bronze'", "numep numin"),
}
_VIEWS = {
    "LesAgesSportifs": (reports_sql.ATHLETE_AGES, f"{_ATHLETE} agesp"),
    "LesNbsEquipiers": (reports_sql.TEAM_SIZES, "numeq nbequipierseq"),
    "AgesMoyensEquipesOr": (reports_sql.GOLD_TEAM_MEAN_AGE, "numeq agemoyeqor"),
    "ClassementPaysMedaille": (
        reports_sql.MEDAL_RANKING,
        "pays nbor nbargent nbbronze totalmed rang",
    ),
}

CREATE_DATABASE = "\nUNION ALL\n".join(
    f"""SELECT '{relation}' AS relation, '{kind}' AS kind, CAST({ordinal} AS BIGINT) AS column_no,
    '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled FROM ({query})"""
    for kind, relations in (("table", _TABLES), ("view", _VIEWS))
    for relation, (query, columns) in relations.items()
    for ordinal, column in enumerate(columns.split(), start=1)
)


def _view_rows_sql(stage: str, prefix: str) -> str:
    """Build a query that unions the four views, evaluated over the ``<prefix>_<table>`` CTEs."""
    table_names = ("teams", "athletes", "memberships", "registrations", "medals")
    ctes = ", ".join(f"{name} AS (FROM {prefix}_{name})" for name in table_names)
    views = {
        "LesAgesSportifs": reports_sql.ATHLETE_AGES,
        "LesNbsEquipiers": reports_sql.TEAM_SIZES,
        "AgesMoyensEquipesOr": reports_sql.GOLD_TEAM_MEAN_AGE,
        "ClassementPaysMedaille": reports_sql.MEDAL_RANKING,
    }
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS view_name, * FROM ({sql})" for name, sql in views.items()
    )
    return f"""
SELECT '{stage}' AS stage, view_name, numsp, numeq, pays, agesp, nbequipierseq, agemoyeqor, nbor,
    nbargent, nbbronze, totalmed, rang
FROM (WITH {ctes} {union_sql})
"""


VIEWS_AFTER_CHANGES = f"""
WITH {loads_sql.INITIAL_LOAD_CTES},
left_registrations AS (
    FROM new_registrations
    ANTI JOIN (FROM new_sport_events WHERE dateep < DATE '2022-01-01') USING (numep)
),
left_medals AS (FROM new_medals SEMI JOIN left_registrations USING (numin, numep)),
left_athletes AS (
    FROM new_athletes WHERE pays <> 'Valdoranie' OR numsp IN (SELECT numsp FROM left_registrations)
),
left_teams AS (
    FROM new_teams WHERE pays <> 'Valdoranie' OR numeq IN (SELECT numeq FROM left_registrations)
),
left_memberships AS (
    FROM new_memberships
    ANTI JOIN (FROM new_athletes EXCEPT FROM left_athletes) USING (numsp)
    ANTI JOIN (FROM new_teams EXCEPT FROM left_teams) USING (numeq)
)
{_view_rows_sql("loaded", "new")}
UNION ALL
{_view_rows_sql("deleted", "left")}
"""
