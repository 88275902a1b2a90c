"""Maintain each team's country and member count from a stream of athlete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from palmares.model import POSITION, IdRanges
from palmares.operators.constraints import parse_rows
from palmares.sources.snapshots import Snapshot
from palmares.streaming.runner import (
    Changes,
    LiveTable,
    Pace,
    run_stream,
    aggregate_with_new_key_flag,
)


def _merge_roster_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("numeq")
        .agg(
            F.min(struct(*POSITION, "pays")).alias("first"),
            F.sum("nbequipierseq").alias("nbequipierseq"),
        )
        .select("numeq", "first.*", "nbequipierseq")
    )


# Keep teams whose first row has a null country, since an earlier row may still arrive.
ROSTERS = LiveTable(
    "rosters",
    "numeq bigint, src string, row_no bigint, pays string, nbequipierseq bigint",
    fold=_merge_roster_rows,
)


def run_roster_stream(
    stream_df: DataFrame, location: str, ranges: IdRanges, pace: Pace
) -> Snapshot:
    """Track each team's first row in source order and its distinct member count.

    State is keyed by team and member, so entries stay small and large teams don't cause skew.
    """

    def compute_changes(batch_df: DataFrame, _: Snapshot) -> Changes:
        member_delta_expr = (
            "CAST(is_new AND numsp IS NOT NULL AS bigint) AS nbequipierseq"
        )
        return {
            ROSTERS: _merge_roster_rows(
                batch_df.selectExpr("numeq", "first.*", member_delta_expr)
            )
        }

    parsed_df = parse_rows(stream_df, ["numeq", "numsp", "pays"])
    members_df = aggregate_with_new_key_flag(
        parsed_df.filter(col("numeq").between(*ranges.valid_teams)),
        ["numeq", "numsp"],
        F.min(struct(*POSITION, "pays")).alias("first"),
    )
    return run_stream(members_df, location, compute_changes, pace)


def read_current_rosters(snapshot: Snapshot) -> DataFrame:
    return (
        ROSTERS.read(snapshot)
        .filter("pays IS NOT NULL")
        .select("numeq", "pays", "nbequipierseq")
    )
