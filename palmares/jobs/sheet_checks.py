"""Data quality checks to run on incoming sheets before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.model import FEDERATION_IDS, RESULT_SHEET, IdRanges
from palmares.plans import entries, sheet_quality
from palmares.plans.loading import Load
from palmares.sources.tables import open_tables


def sheet_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column for missing, unparseable and distinct values."""
    return sheet_quality.profile_cells(open_tables(spark, data_dir))


def athlete_sheet_violations(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Find athlete sheet values that are missing, unparseable, out of range or not allowed."""
    return sheet_quality.find_athlete_violations(open_tables(spark, data_dir), ranges)


def event_sheet_violations(
    spark: SparkSession, data_dir: str, strict_sizes: bool = False
) -> DataFrame:
    """Report the event sheet rows that a load would reject, with the reasons."""
    return sheet_quality.find_event_violations(
        open_tables(spark, data_dir), strict_sizes
    )


def athlete_key_conflicts(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Find values discarded because they conflict with an athlete's first valid row."""
    return sheet_quality.find_athlete_conflicts(open_tables(spark, data_dir), ranges)


def dropped_medal_claims(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Find claims to medals already assigned by an earlier row, such as shared bronzes."""
    results_df = open_tables(spark, data_dir)[RESULT_SHEET.name]
    return entries.select_losing_claims(entries.claims(results_df, ranges))


def reconcile_lost_keys(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Find athlete, team and event keys dropped by a load, with the entries that reference them."""
    return sheet_quality.find_dropped_keys(open_tables(spark, data_dir), ranges)


def load_reconciliation(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Reconcile distinct sheet keys against loaded rows for athletes, teams and events."""
    return sheet_quality.reconcile_all(open_tables(spark, data_dir), ranges)


def load_rejects(
    spark: SparkSession,
    data_dir: str,
    ranges: IdRanges = FEDERATION_IDS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Dry-run a merge and report each sheet row or medal claim it would skip, with the reason."""
    sheets = open_tables(spark, data_dir)
    stored_tables = open_tables(spark, stored_dir or data_dir)
    return Load(sheets, stored_tables, ranges, details=()).left_out()
