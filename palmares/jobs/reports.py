"""Reporting jobs that query the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from palmares.operators.ordering import number_rows
from palmares.plans import medals, participation, views
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_tables

# Ages are computed as of a fixed timestamp by default so that reports are reproducible.
# Pass as_of=None to use the query time.
REPORTING_MOMENT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def events_by_discipline(
    spark: SparkSession, data_dir: str, discipline: str = "Ski alpin"
) -> DataFrame:
    """List a discipline's distinct event names and formats, numbered in name order."""
    events_df = open_tables(spark, data_dir)["sport_events"].filter(
        col("nomdi") == discipline
    )
    event_cols = ["nomep", "formeep"]
    numbered_df = number_rows(
        events_df.select(*event_cols).distinct(), event_cols, "line_no"
    )
    return numbered_df.select("line_no", *event_cols).orderBy("line_no")


def athlete_ages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORTING_MOMENT
) -> DataFrame:
    """Return every athlete with their age in whole years of 365.25 days."""
    return views.athlete_ages(open_tables(spark, data_dir), as_of)


def team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each team, including empty teams."""
    return views.team_sizes(open_tables(spark, data_dir))


def gold_team_mean_age(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORTING_MOMENT
) -> DataFrame:
    """Compute the mean of the distinct ages in each team that won a gold medal."""
    return views.gold_team_mean_age(open_tables(spark, data_dir), as_of)


def medal_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medal with the country of the team or athlete that won it."""
    return medals.get_medals_with_country(open_tables(spark, data_dir))


def medal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by gold, then silver, then bronze medal count."""
    return medals.medal_ranking(open_tables(spark, data_dir))


def country_overview_from_views(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORTING_MOMENT
) -> DataFrame:
    """Register the four SQL views in the session and build a per-country summary from them."""
    tables = open_tables(spark, data_dir)
    views.bind_views(Snapshot.latest(spark, data_dir), as_of)
    return views.country_overview(tables["teams"])


def medal_ranking_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by medals within each discipline."""
    return medals.ranking_by_discipline(open_tables(spark, data_dir))


def medal_standings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by cumulative medal counts at the end of each year."""
    return medals.standings_by_year(open_tables(spark, data_dir))


def athlete_medal_leaders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each country's top athletes by medals won, including team medals."""
    return medals.top_athletes_by_country(open_tables(spark, data_dir), top)


def medals_per_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's ratio of medals to registered athletes and teams."""
    return medals.medals_per_participant(open_tables(spark, data_dir))


def age_band_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = REPORTING_MOMENT,
    width: int = 5,
) -> DataFrame:
    """Compute the distribution of athletes across age bands per country and category."""
    return participation.count_athletes_by_age_band(
        open_tables(spark, data_dir), as_of, width
    )


def event_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's registration, team, athlete and country counts, and mean age."""
    return participation.summarise_event_participation(open_tables(spark, data_dir))


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes registered for multiple events on one day, individually or through a team."""
    return participation.find_schedule_conflicts(open_tables(spark, data_dir))
