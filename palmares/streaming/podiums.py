"""Maintain the country ranking and flag unregistered medallists from a stream of results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from palmares.model import IdRanges, Tables
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join
from palmares.plans import entries, medals
from palmares.plans.entries import (
    MEDAL_KEY,
    ENTRANT_KEY,
    IS_ENTRY,
    PARTICIPANT_EVENT_KEY,
)
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot
from palmares.streaming.runner import Changes, LiveTable, Pace, run_stream


def _latest_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    latest_row = max_by(
        struct(*(name for name in df.columns if name not in key_columns)), "version"
    )
    return (
        df.groupBy(*key_columns)
        .agg(latest_row.alias("newest"))
        .select(*key_columns, "newest.*")
    )


def _rerank(tallies: DataFrame) -> DataFrame:
    totals_df = medals.sum_medal_counts(tallies, "pays")
    return medals.rank_countries(
        totals_df.filter(f"{' + '.join(medals.MEDAL_COUNT_COLUMNS)} > 0")
    )


MEDAL_HOLDERS = LiveTable(
    "medal_holders",
    "numep bigint, medal string, participant string, pays string, version bigint",
    fold=lambda df: _latest_per_key(df, MEDAL_KEY),
)
RANKING = LiveTable(
    "ranking",
    "pays string, nbor bigint, nbargent bigint, nbbronze bigint, totalmed bigint, rang bigint",
    fold=_rerank,
    max_pieces=1,
)
# A row with a null status is a tombstone that clears an earlier flag.
FLAGS = LiveTable(
    "flags",
    "participant string, numep bigint, status string, claimed_at timestamp,"
    " registered_at timestamp, version bigint",
    fold=lambda df: _latest_per_key(df, PARTICIPANT_EVENT_KEY).filter(
        "status IS NOT NULL"
    ),
)


def maintain_ranking(
    results_df: DataFrame, sheets: Tables, location: str, ranges: IdRanges, pace: Pace
) -> Snapshot:
    """Publish the full country ranking after each micro-batch of results.

    A claim that is earlier in source order replaces the current medal holder, however late it
    arrives. The ranking is updated incrementally: each batch recounts only the affected medals.
    """
    countries_df = stage(medals.countries_from_sheets(sheets, ranges))

    def compute_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        updates_df = stage(batch_df)
        holders_df = lookup_join(updates_df, countries_df, ENTRANT_KEY)
        previous_holders_df = _latest_per_key(
            MEDAL_HOLDERS.pieces(snapshot).join(updates_df, MEDAL_KEY, "left_semi"),
            MEDAL_KEY,
        )
        retractions_df = medals.count_medals(previous_holders_df, "pays").selectExpr(
            "pays", *(f"-{name} AS {name}" for name in medals.MEDAL_COUNT_COLUMNS)
        )
        return {
            MEDAL_HOLDERS: holders_df.withColumn(
                "version", lit(snapshot.version).cast("bigint")
            ),
            RANKING: medals.count_medals(holders_df, "pays")
            .union(retractions_df)
            .selectExpr("*", "bigint(NULL) AS totalmed", "bigint(NULL) AS rang"),
        }

    winners_df = entries.select_winning_claims(entries.claims(results_df, ranges))
    return run_stream(winners_df, location, compute_changes, pace)


def flag_unregistered(
    results_df: DataFrame,
    registrations_df: DataFrame,
    location: str,
    ranges: IdRanges,
    pace: Pace,
) -> Snapshot:
    """Flag medallists who never registered, or who registered after their result was saved.

    The two streams are unioned and aggregated by participant and event rather than joined. A
    stream-stream outer join would need a watermark to emit unmatched claims, and couldn't retract
    them if the registration arrived later.
    """
    combined_df = union_all(
        [
            entries.claims(results_df, ranges).selectExpr(
                *PARTICIPANT_EVENT_KEY, "saved_at", "true AS is_claim"
            ),
            entries.parse_entry_rows(registrations_df, ranges)
            .filter(IS_ENTRY)
            .selectExpr(*PARTICIPANT_EVENT_KEY, "saved_at", "false AS is_claim"),
        ]
    )
    entry_state_df = combined_df.groupBy(*PARTICIPANT_EVENT_KEY).agg(
        expr("any(is_claim) AS claimed"),
        expr("any(NOT is_claim) AS registered"),
        expr("min(IF(is_claim, saved_at, NULL)) AS claimed_at"),
        expr("min(IF(is_claim, NULL, saved_at)) AS registered_at"),
    )

    def compute_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        status = when(~col("registered"), "never_registered")
        status = status.when(
            col("registered_at") > col("claimed_at"), "registered_late"
        )
        version = lit(snapshot.version).cast("bigint")
        return {
            FLAGS: batch_df.filter("claimed").withColumns(
                {"status": status, "version": version}
            )
        }

    return run_stream(entry_state_df, location, compute_changes, pace)
