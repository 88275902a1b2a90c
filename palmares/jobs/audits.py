"""Read-only data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.model import FEDERATION_IDS, IdRanges
from palmares.plans import audits
from palmares.sources.tables import open_tables


def audit_individual_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual registrations that violate the event's format or category rule."""
    return audits.find_ineligible_athletes(open_tables(spark, data_dir))


def audit_team_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team registrations that violate a format or size rule, based on current rosters."""
    return audits.find_ineligible_teams(open_tables(spark, data_dir))


def audit_stored_constraints(
    spark: SparkSession, data_dir: str, ranges: IdRanges = FEDERATION_IDS
) -> DataFrame:
    """Find stored values that fail current load validation, with the constraint each violates."""
    return audits.find_constraint_violations(open_tables(spark, data_dir), ranges)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with no matching parent row, across all foreign keys."""
    return audits.find_all_orphans(open_tables(spark, data_dir))


def strict_event_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose team size is invalid for their format, with their registration counts."""
    return audits.find_invalid_event_sizes(open_tables(spark, data_dir))


def team_composition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team entries with members in the wrong category or from another country."""
    return audits.find_mismatched_teams(open_tables(spark, data_dir))


def podium_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find podiums that are incomplete, reference a missing registration or repeat an entry."""
    return audits.find_podium_issues(open_tables(spark, data_dir))


def roster_change_impact(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Find stored team registrations and medals that the sheet's new members would invalidate."""
    stored_tables = open_tables(spark, stored_dir or data_dir)
    return audits.assess_roster_change_impact(
        stored_tables, open_tables(spark, data_dir)
    )
