"""Individual load steps, exposed as read-only jobs for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.model import FEDERATION_IDS, POSITION, RESULT_SHEET, IdRanges
from palmares.operators.unique_keys import insert_in_order
from palmares.plans import entries, medals, normalise
from palmares.plans.loading import Load
from palmares.sources.tables import open_tables


def load_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct disciplines in the event sheet."""
    return normalise.disciplines(open_tables(spark, data_dir)).winners.drop(*POSITION)


def load_teams(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Return the teams in the athlete sheet, each with the country from its first row."""
    return normalise.teams(open_tables(spark, data_dir), ranges).winners.drop(*POSITION)


def load_athletes(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Return the first valid row per athlete in the athlete sheet, with typed columns."""
    return normalise.athletes(open_tables(spark, data_dir), ranges).winners


def load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (athlete, team) pairs in the athlete sheet."""
    return normalise.memberships(open_tables(spark, data_dir)).winners.drop(*POSITION)


def load_events(
    spark: SparkSession, data_dir: str, strict_sizes: bool = False
) -> DataFrame:
    """Return the first valid row per event in the event sheet, with typed columns."""
    return normalise.sport_events(open_tables(spark, data_dir), strict_sizes).winners


def load_events_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with normalised format and category spellings and corrected pair sizes."""
    return normalise.get_repaired_events(open_tables(spark, data_dir))


def number_registrations(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Deduplicate the registration sheet's entries and assign ids in order of first appearance."""
    entries_df = entries.assign_entry_ids(
        open_tables(spark, data_dir), ranges, backfill=False
    )
    return entries_df.select("numin", "participant", "kind", "numep", *POSITION)


def unpivot_podiums(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Unpivot the result sheet into one medal claim per populated podium place."""
    claims_df = entries.claims(open_tables(spark, data_dir)[RESULT_SHEET.name], ranges)
    return claims_df.select(*POSITION, "place", "medal", "numep", "participant", "kind")


def backfill_registrations(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Return the registrations that a load backfills for unregistered medallists."""
    backfill_df = entries.assign_entry_ids(open_tables(spark, data_dir), ranges).filter(
        "backfilled"
    )
    return backfill_df.select(
        "numin", "participant", "kind", "numep", *POSITION, "place"
    )


def assign_medals(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Assign each event's gold, silver and bronze to the first claimant's registration."""
    sheets = open_tables(spark, data_dir)
    winners_df = entries.select_winning_claims(
        entries.claims(sheets[RESULT_SHEET.name], ranges)
    )
    joined_df = entries.join_claims_to_entries(
        winners_df, entries.assign_entry_ids(sheets, ranges)
    )
    return joined_df.select("numep", "medal", "numin", "participant", "kind")


def insert_with_two_unique_keys(
    spark: SparkSession,
    data_dir: str,
    ranges: IdRanges = FEDERATION_IDS,
    event_key: tuple[str, ...] = ("medal", "numep"),
    participant_key: tuple[str, ...] = ("medal", "participant"),
) -> DataFrame:
    """Return each medal claim's outcome when inserted sequentially under two unique constraints."""
    claims_df = entries.claims(open_tables(spark, data_dir)[RESULT_SHEET.name], ranges)
    return insert_in_order(
        claims_df.select(*POSITION, "place", "medal", "numep", "participant"),
        {"event_taken": event_key, "participant_taken": participant_key},
        [*POSITION, "place"],
    ).drop("place")


def load_rule_violations(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Return the registrations that an initial load rejects, with the rule each one violates."""
    rejected_df = Load(open_tables(spark, data_dir), None, ranges).refused
    return rejected_df.select("numin", "participant", "numep", "rule")


def merge_registration_ids(
    spark: SparkSession,
    data_dir: str,
    ranges: IdRanges = FEDERATION_IDS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Assign each incoming entry its existing id, or the next available id if it is new."""
    sheets = open_tables(spark, data_dir)
    db = open_tables(spark, stored_dir or data_dir)
    entries_df = entries.assign_entry_ids(sheets, ranges, db=db)
    return entries_df.select("participant", "numep", "kind", "numin", "is_new")


def sheets_to_medal_ranking(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Compute the country ranking directly from the sheets, without building the database."""
    return medals.ranking_from_sheets(open_tables(spark, data_dir), ranges)


def ranking_movement(
    spark: SparkSession,
    data_dir: str,
    ranges: IdRanges = FEDERATION_IDS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Compute each country's rank change if the sheets were merged into the stored tables."""
    sheets = open_tables(spark, data_dir)
    db = open_tables(spark, stored_dir or data_dir)
    merged_db = Load(sheets, db, ranges, details=["pays"]).merged
    return medals.ranking_movement(
        medals.medal_ranking(db), medals.medal_ranking(merged_db)
    )
