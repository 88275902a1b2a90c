"""Medal attribution, medal counts and the rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    row_number,
    when,
)

from palmares import model
from palmares.functions.dates import calendar_year
from palmares.model import MEDALS, IdRanges, Tables
from palmares.operators.constraints import stage_typed_rows
from palmares.operators.joins import (
    is_broadcastable,
    lookup_join,
    lookup_join_all,
    without_hot_key_search,
)
from palmares.plans import entries, normalise
from palmares.plans.eligibility import (
    EVENT_REQUIREMENT_COLUMNS,
    EligibilityContext,
    union_participants,
    count_team_members,
)
from palmares.sources.tables import join_registrations

MEDAL_COUNT_COLUMNS = ("nbor", "nbargent", "nbbronze")


def get_valid_medals(db: Tables) -> DataFrame:
    """Join valid medals to their registration, which must exist and be for the same event."""
    medals = db["medals"].filter(col("medal").isin(*MEDALS))
    return join_registrations(medals, db)


def get_medals_with_country(db: Tables) -> DataFrame:
    """Return each medal with its team's country, falling back to its athlete's, then to null."""
    with_country = _with_countries(get_valid_medals(db), db)
    return with_country.select("numep", "medal", "numin", "pays")


def count_medals(medals: DataFrame, *group_cols: str) -> DataFrame:
    """Count gold, silver and bronze medals per group."""
    counts = (
        expr(f"count_if(medal = '{medal}') AS {name}")
        for medal, name in zip(MEDALS, MEDAL_COUNT_COLUMNS)
    )
    return medals.groupBy(*group_cols).agg(*counts)


def sum_medal_counts(medal_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum pre-aggregated medal counts per group."""
    return medal_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEDAL_COUNT_COLUMNS)
    )


def rank_countries(medal_counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``totalmed`` and ``rang``, ranking by gold, silver and bronze, with ties broken by name.

    Each window partition has one row per country, regardless of the number of medals.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(desc, MEDAL_COUNT_COLUMNS), asc_nulls_first("pays")
    )
    return medal_counts.withColumns(
        {
            "totalmed": expr(" + ".join(MEDAL_COUNT_COLUMNS)),
            "rang": row_number().over(window).cast("bigint"),
        }
    )


def medal_ranking(db: Tables) -> DataFrame:
    """Rank countries by medals. A team medal counts once, and a null country gets its own row.

    Medals are pre-aggregated per winner before the country join, so no winner becomes a hot key.
    """
    with without_hot_key_search():
        winners = _with_countries(
            count_medals(get_valid_medals(db), "numsp", "numeq"), db, stage_facts=False
        )
    return rank_countries(sum_medal_counts(winners, "pays"))


def ranking_by_discipline(db: Tables) -> DataFrame:
    medals = get_medals_with_country(db).join(
        db["sport_events"].select("numep", "nomdi"), "numep"
    )
    return rank_countries(count_medals(medals, "nomdi", "pays"), "nomdi")


def standings_by_year(db: Tables) -> DataFrame:
    """Return the cumulative ranking at the end of each year in which a medal was won."""
    event_years = (
        db["sport_events"]
        .select("numep", calendar_year("dateep").alias("won_in"))
        .dropna()
    )
    yearly_counts = count_medals(
        get_medals_with_country(db).join(event_years, "numep"), "won_in", "pays"
    )
    # Only one row per country and year remains. Explode each to its own year and all later years.
    exploded_counts = (
        yearly_counts.withColumn(
            "years", collect_set("won_in").over(Window.partitionBy())
        )
        .withColumn("event_year", explode("years"))
        .filter("event_year >= won_in")
    )
    cumulative_counts = exploded_counts.groupBy("event_year", "pays").agg(
        *(F.sum(name).alias(name) for name in MEDAL_COUNT_COLUMNS),
        expr(
            f"sum(IF(won_in = event_year, {' + '.join(MEDAL_COUNT_COLUMNS)}, 0)) AS won_in_year"
        ),
    )
    return rank_countries(cumulative_counts, "event_year").drop("totalmed")


def ranking_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two rankings and compute the places gained by each country."""
    before = before.selectExpr(
        "pays", "rang AS rang_before", "totalmed AS totalmed_before"
    )
    after = after.selectExpr("pays", "rang AS rang_after", "totalmed AS totalmed_after")
    metric_cols = ("rang_before", "rang_after", "totalmed_before", "totalmed_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("pays")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .fillna(0, ["totalmed_before", "totalmed_after"])
        .withColumn("places_gained", col("rang_before") - col("rang_after"))
    )


def top_athletes_by_country(db: Tables, top_n: int) -> DataFrame:
    """Return each country's ``top_n`` athletes by medals, crediting team medals to every member.

    Medals are pre-aggregated per team to avoid a many-to-many join between medals and members.
    """
    memberships = db["memberships"]
    medal_counts = count_medals(get_valid_medals(db), "numsp", "numeq")
    team_medals = lookup_join(
        memberships, sum_medal_counts(medal_counts, "numeq"), "numeq", "inner"
    )
    # An entry with both an athlete and one of their teams is credited only through the team.
    individual_medals = medal_counts.filter("numsp IS NOT NULL").join(
        memberships, ["numsp", "numeq"], "left_anti"
    )
    window = Window.partitionBy("pays").orderBy(
        *map(desc, MEDAL_COUNT_COLUMNS), "numsp"
    )
    return (
        sum_medal_counts(individual_medals.unionByName(team_medals), "numsp")
        .join(db["athletes"], "numsp")
        # Spark applies this limit in each task before the shuffle, avoiding a full sort per country.
        .withColumn("rang", row_number().over(window))
        .filter(col("rang") <= top_n)
        .select(
            "pays",
            col("rang").cast("bigint"),
            "numsp",
            "nomsp",
            "prenomsp",
            *MEDAL_COUNT_COLUMNS,
        )
    )


def medals_per_participant(db: Tables) -> DataFrame:
    """Count medals, entries and distinct participants per country. A team is one participant."""
    medals = db["medals"].filter(col("medal").isin(*MEDALS))
    medals = medals.groupBy("numin", "numep").agg(count("*").alias("totalmed"))
    sum_aggs = (
        F.sum("n_registrations").alias("n_registrations"),
        F.sum("totalmed").alias("totalmed"),
    )
    entrants = (
        db["registrations"]
        .join(medals, ["numin", "numep"], "left")
        .selectExpr(
            "numsp",
            "numeq",
            "1 AS n_registrations",
            "coalesce(totalmed, 0) AS totalmed",
        )
        .groupBy("numsp", "numeq")
        .agg(*sum_aggs)
    )
    is_team = col("team_country").isNotNull()
    return (
        _with_countries(entrants, db)
        .filter("pays IS NOT NULL")
        .groupBy("pays", is_team, when(is_team, col("numeq")).otherwise(col("numsp")))
        .agg(*sum_aggs)
        .groupBy("pays")
        .agg(sum_aggs[0], count("*").alias("n_participants"), sum_aggs[1])
        .withColumn("medal_ratio", col("totalmed") / col("n_participants"))
    )


def countries_from_sheets(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Return the country of each participant in the athlete sheet, keyed by kind and id."""
    return union_participants(
        normalise.athletes(sheets, ranges).winning("numsp", "pays"),
        normalise.teams(sheets, ranges).winning("numeq", "pays"),
    )


def ranking_from_sheets(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Compute the ranking that loading ``sheets`` into an empty database would produce.

    The load registers any unregistered medallist, and eligibility doesn't depend on the
    registration id, so the registration sheet (by far the largest) can be skipped.
    The athlete and result sheets are reused, so they are parsed once and staged unless small
    enough to broadcast.
    """
    raw_sheets = sheets
    sheets = {model.EVENT_SHEET.name: sheets[model.EVENT_SHEET.name]}
    for sheet in (model.ATHLETE_SHEET, model.RESULT_SHEET):
        rows = raw_sheets[sheet.name]
        sheets[sheet.name] = (
            rows if is_broadcastable(rows) else stage_typed_rows(rows, sheet.cells)
        )
    events = normalise.sport_events(sheets).winning(*EVENT_REQUIREMENT_COLUMNS)
    athletes = normalise.athletes(sheets, ranges).winning(
        "numsp", "pays", "categoriesp"
    )
    teams = normalise.teams(sheets, ranges).winning("numeq", "pays")
    teams = teams.join(
        count_team_members(normalise.memberships(sheets).winners), "numeq", "full"
    )
    claims = entries.claims(sheets[model.RESULT_SHEET.name], ranges)
    winners = entries.select_winning_claims(claims).select(
        *entries.MEDAL_KEY, *entries.ENTRANT_KEY
    )
    checked_claims = EligibilityContext(
        events, union_participants(athletes, teams)
    ).judge(winners, claims, ["pays"])
    return rank_countries(count_medals(checked_claims.filter("rule IS NULL"), "pays"))


def _with_countries(
    entrants: DataFrame, db: Tables, stage_facts: bool = True
) -> DataFrame:
    """Add ``team_country`` and ``pays`` (the team's country, falling back to the athlete's)."""
    teams = db["teams"].selectExpr("numeq", "pays AS team_country")
    athletes = db["athletes"].select("numsp", "pays")
    country_lookups = [(teams, "numeq"), (athletes, "numsp")]
    entrants = lookup_join_all(entrants, country_lookups, stage_facts=stage_facts)
    return entrants.withColumn("pays", coalesce("team_country", "pays"))
