"""The four standing views, as DataFrames and as names for ad-hoc SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from palmares.functions.dates import DAYS_PER_YEAR, days_old, age_in_years
from palmares.model import GOLD, TABLES, Tables
from palmares.operators.joins import lookup_join
from palmares.plans.eligibility import count_team_members
from palmares.plans.medals import medal_ranking, get_valid_medals
from palmares.sources import sql_names
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import LazyTables, get_snapshot_tables

COUNTRY_OVERVIEW_SQL = """
WITH people AS (
    SELECT pays, count(*) AS n_athletes, avg(agesp) AS mean_age
    FROM LesAgesSportifs
    GROUP BY pays
),
gold_teams AS (
    SELECT pays, count(*) AS n_gold_teams, max(nbequipierseq) AS largest_gold_team,
           min(agemoyeqor) AS youngest_gold_team_age
    FROM AgesMoyensEquipesOr JOIN LesNbsEquipiers USING (numeq) JOIN {teams} USING (numeq)
    GROUP BY pays
)
SELECT pays, rang, totalmed, coalesce(n_athletes, 0) AS n_athletes, mean_age,
       coalesce(n_gold_teams, 0) AS n_gold_teams, largest_gold_team, youngest_gold_team_age
FROM ClassementPaysMedaille LEFT JOIN people USING (pays) LEFT JOIN gold_teams USING (pays)
WHERE pays IS NOT NULL
"""


def athlete_ages(db: Tables, as_of: datetime | None) -> DataFrame:
    age = age_in_years("datenaissp", as_of).alias("agesp")
    return db["athletes"].select(*TABLES["athletes"].columns, age)


def team_sizes(db: Tables) -> DataFrame:
    """The number of members of every team, 0 for an empty one."""
    sizes = db["teams"].join(count_team_members(db["memberships"]), "numeq", "left")
    return sizes.selectExpr("numeq", "coalesce(n_members, 0) AS nbequipierseq")


def gold_team_mean_age(db: Tables, as_of: datetime | None) -> DataFrame:
    """For each team with a gold medal, the mean of its members' distinct ages, to two decimals.

    Members who share a birth day count once.
    """
    memberships = db["memberships"]
    golds = get_valid_medals(db).filter(f"medal = '{GOLD}' AND numeq IS NOT NULL")
    members = lookup_join(
        memberships, golds.select("numeq").distinct(), "numeq", "left_semi"
    )
    birth_days = db["athletes"].select("numsp", "datenaissp")
    # A single division keeps a mean that lies exactly between two hundredths exact.
    mean = try_divide(
        F.sum(days_old("datenaissp", as_of)), count("datenaissp") * DAYS_PER_YEAR
    )
    return (
        lookup_join(members, birth_days, "numsp", "inner", keys_like=memberships)
        .select("numeq", "datenaissp")
        .distinct()
        .groupBy("numeq")
        .agg(F.round(mean, 2).alias("agemoyeqor"))
    )


VIEWS = {
    "LesAgesSportifs": athlete_ages,
    "LesNbsEquipiers": lambda db, as_of: team_sizes(db),
    "AgesMoyensEquipesOr": gold_team_mean_age,
    "ClassementPaysMedaille": lambda db, as_of: medal_ranking(db),
}


def build_views(db: Tables, as_of: datetime | None = None) -> Tables:
    """The four views by name. Without ``as_of``, ages are those at the time of each query."""
    return LazyTables(VIEWS, lambda name: VIEWS[name](db, as_of))


def bind_views(snapshot: Snapshot, as_of: datetime | None = None) -> Tables:
    """Offer the four views of a location to the session's SQL. They follow its changes."""
    return sql_names.bind(
        snapshot, lambda version: build_views(get_snapshot_tables(version), as_of)
    )


def country_overview(teams: DataFrame) -> DataFrame:
    """A per-country summary, asked in plain SQL of the four registered views."""
    return teams.sparkSession.sql(COUNTRY_OVERVIEW_SQL, teams=teams)
