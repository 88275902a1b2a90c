"""Participation analytics: event entries, schedule conflicts, teammate groups and ages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
)

from palmares.functions.dates import DAYS_PER_YEAR, calendar_year, age_in_years
from palmares.model import REGISTRATION_SHEET, Tables
from palmares.operators.components import add_component_labels
from palmares.operators.constraints import parse_rows
from palmares.operators.joins import join_many_to_many, lookup_join, lookup_join_all
from palmares.operators.sketches import heavy_hitters
from palmares.sources.scratch import stage

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def count_athletes_by_age_band(
    db: Tables, as_of: datetime | None, band_width: int
) -> DataFrame:
    """Count athletes per age band within each country and category, with each band's share."""
    band = (floor(age_in_years("datenaissp", as_of) / band_width) * band_width).alias(
        "band_start"
    )
    group_total = F.sum("n_athletes").over(Window.partitionBy("pays", "categoriesp"))
    return (
        db["athletes"]
        .groupBy("pays", "categoriesp", band)
        .agg(count("*").alias("n_athletes"))
        .withColumn("band_share", col("n_athletes") / group_total)
    )


def expand_entries_to_athletes(
    entries: DataFrame, memberships: DataFrame, *group_cols: str
) -> DataFrame:
    """Expand individual and team ``entries`` to athlete ids (``numsp``) per ``group_cols``.

    Teams are deduplicated per group before expansion. The result may still contain duplicates.
    """
    teams = entries.select(*group_cols, "numeq").filter("numeq IS NOT NULL").distinct()
    team_members = join_many_to_many(teams, memberships, "numeq").select(
        *group_cols, "numsp"
    )
    return (
        entries.select(*group_cols, "numsp")
        .filter("numsp IS NOT NULL")
        .union(team_members)
    )


def summarise_event_participation(db: Tables) -> DataFrame:
    """Count entries, teams, athletes and countries per event, with mean age on the event date."""
    entry_counts = (
        db["registrations"]
        .groupBy("numep")
        .agg(
            count("*").alias("n_registrations"),
            count_distinct("numeq").alias("n_teams"),
        )
    )
    athletes = db["athletes"].selectExpr(
        "numsp", "pays", "unix_date(datenaissp) AS born"
    )
    event_athletes = expand_entries_to_athletes(
        db["registrations"], db["memberships"], "numep"
    )
    # Sum birth dates first, so the event date joins to one row per event instead of one per athlete.
    athlete_stats = (
        lookup_join_all(
            event_athletes.distinct(), [(athletes, "numsp")], "inner", stage_facts=True
        )
        .groupBy("numep")
        .agg(
            expr("count(*) AS n_athletes"),
            expr("count(DISTINCT pays) AS n_countries"),
            expr("sum(born) AS born_sum"),
            expr("count(born) AS n_born"),
        )
    )
    total_age_days = unix_date("dateep") * col("n_born") - col("born_sum")
    mean_age = try_divide(total_age_days, col("n_born") * DAYS_PER_YEAR).alias(
        "mean_age"
    )
    count_cols = ["n_registrations", "n_teams", "n_athletes", "n_countries"]
    return (
        db["sport_events"]
        .join(entry_counts, "numep", "left")
        .join(athlete_stats, "numep", "left")
        .select("numep", *count_cols, mean_age)
        .fillna(0, count_cols)
    )


def find_schedule_conflicts(db: Tables) -> DataFrame:
    """Find dates on which an athlete is entered in multiple events, and list those events."""
    events = _dated_events(db).select("numep", "dateep", "nomdi")
    entries = lookup_join(db["registrations"], events, "numep", "inner")
    return (
        expand_entries_to_athletes(entries, db["memberships"], *events.columns)
        .groupBy("numsp", "dateep")
        .agg(collect_set(struct("numep", "nomdi")).alias("due"))
        .filter("size(due) > 1")
        .selectExpr(
            "numsp",
            "dateep",
            "bigint(size(due)) AS n_events",
            "bigint(size(array_distinct(due.nomdi))) AS n_disciplines",
            "array_join(CAST(sort_array(due.numep) AS array<string>), ',') AS event_list",
        )
    )


def find_teammate_groups(db: Tables) -> DataFrame:
    """Assign each team member to their connected component in the athlete-team graph."""
    edges = stage(add_component_labels(db["memberships"], "numsp", "numeq"))
    groups = edges.groupBy("component").agg(
        F.min("numsp").alias("group_id"),
        count_distinct("numsp").alias("n_athletes"),
        count_distinct("numeq").alias("n_teams"),
    )
    members = edges.select("numsp", "component").distinct()
    return lookup_join(members, groups, "component", "inner", keys_like=edges).drop(
        "component"
    )


def estimate_participation(db: Tables) -> DataFrame:
    """Estimate distinct athletes per discipline and year, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged to compute each total.
    """
    events = _dated_events(db).select(
        "numep", "nomdi", calendar_year("dateep").alias("event_year")
    )
    entries = lookup_join(db["registrations"], events, "numep", "inner")
    sketches = (
        expand_entries_to_athletes(entries, db["memberships"], "nomdi", "event_year")
        .groupBy("nomdi", "event_year")
        .agg(hll_sketch_agg("numsp", _DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    estimates = sketches.cube("nomdi", "event_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_athletes")
    )
    # Emit the grand total even when the input is empty.
    zero_total = estimates.sparkSession.sql("SELECT string(NULL), bigint(NULL), 0L")
    return (
        estimates.union(zero_total)
        .groupBy("nomdi", "event_year")
        .agg(F.max("n_athletes").alias("n_athletes"))
    )


def estimate_age_quantiles(db: Tables, percentiles: Sequence[int]) -> DataFrame:
    """Estimate age percentiles of individual entrants per discipline and category.

    Ages are in days, as of the event date.
    """
    individual_entries = db["registrations"].select("numin", "numep", "numsp").dropna()
    birth_dates = db["athletes"].select("numsp", "datenaissp").dropna()
    events = _dated_events(db).select("numep", "dateep", "nomdi", "categorieep")
    quantiles = percentile_approx(
        datediff("dateep", "datenaissp").cast("bigint"),
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        lookup_join_all(
            individual_entries, [(birth_dates, "numsp"), (events, "numep")], "inner"
        )
        .groupBy("nomdi", "categorieep")
        .agg(count("*").alias("n_entries"), quantiles.alias("days"))
        .withColumns(
            {
                f"p{percent}_days": col("days")[i]
                for i, percent in enumerate(percentiles)
            }
        )
        .drop("days")
    )


def estimate_busiest_events(sheets: Tables, one_in_n: int) -> DataFrame:
    """Estimate which events account for at least ``1 / one_in_n`` of registration sheet rows."""
    rows = parse_rows(sheets[REGISTRATION_SHEET.name], ["numep"])
    return heavy_hitters(rows, "numep", one_in_n).select("numep", "n_rows")


def _dated_events(db: Tables) -> DataFrame:
    return db["sport_events"].filter("dateep IS NOT NULL")
