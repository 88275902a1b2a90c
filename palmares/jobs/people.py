"""Jobs for athlete entity resolution, teammate groups and strength ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.plans import duplicates, identities, participation, strength
from palmares.sources.tables import open_tables


def duplicate_athlete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID pairs with the same birth date, country and category, and name edit distance <= 1."""
    return duplicates.find_duplicate_pairs(open_tables(spark, data_dir))


def resolve_athlete_identities(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Resolve each stored and incoming athlete record to a person, without merging twins."""
    stored_tables = open_tables(spark, stored_dir or data_dir)
    return identities.resolve_identities(stored_tables, open_tables(spark, data_dir))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of athletes linked by shared teams."""
    return participation.find_teammate_groups(open_tables(spark, data_dir))


def athlete_strength(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rate athletes by their medals, weighted by the strength of their opponents."""
    return strength.compute_athlete_strength(open_tables(spark, data_dir), iterations)
