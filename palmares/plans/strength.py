"""Iterative athlete rating that weights each medal by the strength of the competition.

The model assumes an event's medals are distributed in proportion to its entrants' strengths. Each
iteration moves an athlete's strength toward the ratio of medals won to medals expected, with
add-one smoothing so that athletes with few results stay near 1.

Athletes are hash-partitioned into a few large blocks, keeping their results and strengths
co-located. Each iteration shuffles only one partial sum and one ``load`` (expected medals per unit
of strength) per block and event, regardless of event size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, expr, lit

from palmares.model import Tables
from palmares.operators.frames import cached
from palmares.operators.joins import (
    selective_lookup_join,
    shuffle_partitions,
    apply_bloom_filter,
)
from palmares.session import clone_session
from palmares.sources.scratch import checkpoint, stage, stage_result

_ITERATIONS_PER_CHECKPOINT = 5
_MIN_STARTS_PER_TASK = 100_000
_MAX_STARTS_PER_TASK = 3_000_000
# Every iteration runs the same plan on the same partitions. Adaptive re-planning, or recompiling
# the generated code under a new class name, would take longer than the iteration itself.
_FIXED_PLAN = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    # Lets DataFrames co-partitioned by block join on block plus another column without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def compute_athlete_strength(db: Tables, iterations: int) -> DataFrame:
    """Compute ``strength``, ``n_events`` and ``n_podiums`` per athlete.

    Only events with a medallist are included.
    """
    spark = db["registrations"].sparkSession
    isolated_session = clone_session(spark, _FIXED_PLAN)
    return stage_result(
        spark,
        lambda: _fit_strengths(
            stage(_get_athlete_results(db), isolated_session), iterations
        ),
    )


def _fit_strengths(results: DataFrame, iterations: int) -> DataFrame:
    """Fit strengths iteratively. ``results`` needs a dedicated session, as its config is changed."""
    isolated_session = results.sparkSession
    n_results = results.count()
    parallelism = min(
        shuffle_partitions(isolated_session),
        isolated_session.sparkContext.defaultParallelism,
    )
    n_partitions = min(parallelism, n_results // _MIN_STARTS_PER_TASK + 2)
    n_partitions = max(n_partitions, n_results // _MAX_STARTS_PER_TASK + 1)
    isolated_session.conf.set("spark.sql.shuffle.partitions", n_partitions)

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_partitions, "block")

    results = results.withColumn(
        "block", expr(f"int(pmod(xxhash64(numsp), {n_partitions}))")
    )
    event_aggs = (
        count_if("on_podium").alias("n_medallists"),
        collect_set("block").alias("blocks"),
    )
    athlete_aggs = (
        count("*").alias("n_events"),
        count_if("on_podium").alias("n_podiums"),
    )
    strength = expr("(1 + count_if(on_podium)) / (1 + sum(load)) AS strength")
    with (
        cached(repartition_by_block(results)) as results,
        cached(results.groupBy("numep").agg(*event_aggs)) as events,
    ):
        ratings = results.groupBy("block", "numsp").agg(
            *athlete_aggs, lit(1.0).alias("strength")
        )
        for iteration in range(1, iterations + 1):
            with_ratings = results.join(
                ratings.hint("shuffle_hash"), ["block", "numsp"]
            )
            totals = with_ratings.groupBy("numep").agg(F.sum("strength").alias("total"))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                totals = checkpoint(totals)
            medal_rates = events.join(totals.hint("shuffle_hash"), "numep").selectExpr(
                "numep", "n_medallists / total AS load", "explode(blocks) AS block"
            )
            with_rates = results.join(
                repartition_by_block(medal_rates).hint("shuffle_hash"),
                ["block", "numep"],
            )
            ratings = with_rates.groupBy("block", "numsp").agg(*athlete_aggs, strength)
        return stage(ratings.drop("block"))


def _get_athlete_results(db: Tables) -> DataFrame:
    """Return an ``on_podium`` flag per athlete and event, for events with a medallist."""
    entries = db["registrations"].filter("numsp IS NOT NULL")
    medals = db["medals"].select("numin", "numep")
    winners = apply_bloom_filter(entries, medals.select("numin")).join(
        medals, medals.columns, "left_semi"
    )
    winners = stage(winners.selectExpr("numep", "numsp", "true AS on_podium"))
    entrants = selective_lookup_join(
        entries, stage(winners.select("numep").distinct()), "numep", "left_semi"
    )
    return (
        entrants.selectExpr("numep", "numsp", "false AS on_podium")
        .union(winners)
        .groupBy("numep", "numsp")
        .agg(F.max("on_podium").alias("on_podium"))
    )
