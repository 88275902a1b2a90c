"""Detect duplicate athletes stored under different ids, which the primary key can't prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, trim

from palmares.functions.text import lower_ascii
from palmares.model import Tables
from palmares.operators.foreign_keys import NEW_KEY
from palmares.operators.joins import join_many_to_many, lookup_join
from palmares.operators.similarity import find_one_edit_pairs
from palmares.sources.scratch import stage

# Columns that must match exactly before two athletes' names are compared.
_BLOCKING_KEY = ["datenaissp", "pays", "categoriesp"]
_SPELLING_KEY = [*_BLOCKING_KEY, "name"]


def find_duplicate_pairs(db: Tables) -> DataFrame:
    """Return pairs with the same birth date, country and category, and name edit distance <= 1.

    Names are compared once per distinct spelling. Only matching spellings are joined back to their
    athletes, so cost scales with input and output size and is never quadratic in block size.
    """
    athletes_df = _select_athlete_names(db)
    spellings_df = stage(_group_by_spelling(athletes_df))
    fuzzy_matches_df = find_one_edit_pairs(
        spellings_df, "first_id", "name", _BLOCKING_KEY
    ).selectExpr("*", "1L AS distance")
    exact_matches_df = spellings_df.filter("n_ids > 1").selectExpr(
        "first_id", "first_id", "0L"
    )
    matches_df = stage(fuzzy_matches_df.union(exact_matches_df))

    matched_ids_df = matches_df.selectExpr(
        "explode(array(id_a, id_b)) AS first_id"
    ).distinct()
    id_lookup_df = spellings_df.join(matched_ids_df, "first_id", "left_semi").select(
        *_SPELLING_KEY, "first_id"
    )
    id_lookup_df = stage(
        lookup_join(athletes_df, id_lookup_df, _SPELLING_KEY, "inner").select(
            "first_id", "numsp"
        )
    )
    pairs_df = join_many_to_many(matches_df, id_lookup_df.toDF("id_a", "one"), "id_a")
    return (
        join_many_to_many(pairs_df, id_lookup_df.toDF("id_b", "other"), "id_b")
        .filter("distance = 1 OR one < other")
        .selectExpr(
            "least(one, other) AS numsp_a",
            "greatest(one, other) AS numsp_b",
            "distance",
        )
    )


def map_duplicate_ids(db: Tables) -> DataFrame:
    """Map the id of each exact duplicate to the smallest id in its group, as ``new_key``."""
    athletes_df = _select_athlete_names(db)
    duplicates_df = _group_by_spelling(athletes_df).filter("n_ids > 1")
    return (
        lookup_join(athletes_df, duplicates_df, _SPELLING_KEY, "inner")
        .filter("numsp != first_id")
        .select("numsp", col("first_id").alias(NEW_KEY))
    )


def _select_athlete_names(db: Tables) -> DataFrame:
    full_name = lower_ascii(concat_ws(" ", trim("nomsp"), trim("prenomsp"))).alias(
        "name"
    )
    return (
        db["athletes"]
        .filter("datenaissp IS NOT NULL")
        .select("numsp", *_BLOCKING_KEY, full_name)
    )


def _group_by_spelling(athletes_df: DataFrame) -> DataFrame:
    return athletes_df.groupBy(*_SPELLING_KEY).agg(
        F.min("numsp").alias("first_id"), count("*").alias("n_ids")
    )
