"""Streaming jobs that watch ``<data_dir>/<table>.parquet`` for new files.

Each job stores its tables and checkpoints at ``location`` and resumes from there on restart. With
the default ``pace``, it processes all available input, then stops and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.model import (
    ATHLETE_SHEET,
    FEDERATION_IDS,
    REGISTRATION_SHEET,
    RESULT_SHEET,
    WORKBOOKS,
    IdRanges,
)
from palmares.sources.layout import list_rows, to_layout
from palmares.sources.scratch import output_location
from palmares.sources.tables import empty_tables, open_tables
from palmares.streaming import landing, podiums, registrations, rosters
from palmares.streaming.runner import (
    CATCH_UP,
    Pace,
    read_input_stream,
    read_delivery_stream,
)


def stream_workbook_landing(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest incoming workbooks as raw sheets; count files and rows by month saved and status."""
    input_stream = read_input_stream(spark, data_dir, WORKBOOKS, pace)
    stored = landing.land_workbooks(
        input_stream, output_location(spark, location), pace
    )
    return landing.MONTHLY_COUNTS.read(stored)


def stream_workbook_loading(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Merge incoming workbooks into the database at ``location`` and return all its rows.

    Each file or folder in the input directory is validated as one delivery, so move related files
    there as a single folder. ``pace`` only controls polling; its size limits don't apply.
    """
    input_stream = read_delivery_stream(spark, data_dir)
    loaded = landing.load_deliveries(
        input_stream, output_location(spark, location), ranges, pace
    )
    return list_rows(loaded or to_layout(empty_tables(spark)))


def stream_registration_ids(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Assign sequential ids to new registrations, ignoring duplicates however late they arrive."""
    input_stream = read_input_stream(spark, data_dir, REGISTRATION_SHEET.name, pace)
    location = output_location(spark, location)
    stored = registrations.register_entries(input_stream, location, ranges, pace)
    return registrations.REGISTERED.read(stored)


def stream_registration_gate(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
    stored_dir: str | None = None,
) -> DataFrame:
    """Accept or quarantine incoming registrations, and count the outcomes by week saved."""
    input_stream = read_input_stream(spark, data_dir, REGISTRATION_SHEET.name, pace)
    db = open_tables(spark, stored_dir or data_dir)
    location = output_location(spark, location)
    stored = registrations.validate_registrations(
        input_stream, db, location, ranges, pace
    )
    return registrations.WEEKLY_VERDICTS.read(stored)


def stream_team_rosters(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update each team's country and member count."""
    input_stream = read_input_stream(spark, data_dir, ATHLETE_SHEET.name, pace)
    stored = rosters.run_roster_stream(
        input_stream, output_location(spark, location), ranges, pace
    )
    return rosters.read_current_rosters(stored)


def stream_medal_ranking(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update the country ranking as results arrive. Countries come from the athlete sheet."""
    result_stream = read_input_stream(spark, data_dir, RESULT_SHEET.name, pace)
    sheets = open_tables(spark, data_dir)
    location = output_location(spark, location)
    return podiums.RANKING.read(
        podiums.maintain_ranking(result_stream, sheets, location, ranges, pace)
    )


def stream_unregistered_medallists(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Flag medallists who registered late or never, updating the flags as registrations arrive."""
    result_stream = read_input_stream(spark, data_dir, RESULT_SHEET.name, pace)
    registration_stream = read_input_stream(
        spark, data_dir, REGISTRATION_SHEET.name, pace
    )
    location = output_location(spark, location)
    stored = podiums.flag_unregistered(
        result_stream, registration_stream, location, ranges, pace
    )
    return podiums.FLAGS.read(stored).drop("version")
