"""Assign IDs to streaming registrations and validate their eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from palmares.functions.dates import to_utc_date
from palmares.model import IdRanges, Tables
from palmares.operators.frames import union_all
from palmares.operators.ordering import to_consecutive_ids, with_monotonic_ids
from palmares.plans.eligibility import VALIDATION_OUTPUT_FILTERS, EligibilityContext
from palmares.plans.entries import IS_ENTRY, PARTICIPANT_EVENT_KEY, parse_entry_rows
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot
from palmares.streaming.runner import (
    Changes,
    LiveTable,
    Pace,
    run_stream,
    aggregate_with_new_key_flag,
)

REGISTERED = LiveTable(
    "registered", "participant string, numep bigint, kind string, numin bigint"
)
LAST_ID = LiveTable(
    "last_id",
    "numin bigint",
    fold=lambda df: df.agg(F.max("numin").alias("numin")),
    max_pieces=1,
)

_VALIDATED_ROW_SCHEMA = (
    "src string, row_no bigint, saved_at timestamp, participant string, numep bigint,"
    " kind string, verdict string, message string"
)
VALIDATION_TABLES = {
    name: LiveTable(name, _VALIDATED_ROW_SCHEMA) for name in VALIDATION_OUTPUT_FILTERS
}
WEEKLY_VERDICTS = LiveTable(
    "weekly_verdicts",
    "week_start date, verdict string, n_rows bigint",
    fold=lambda df: df.groupBy("week_start", "verdict").agg(
        F.sum("n_rows").alias("n_rows")
    ),
    max_pieces=1,
)


def register_entries(
    stream_df: DataFrame, location: str, ranges: IdRanges, pace: Pace
) -> Snapshot:
    """Deduplicate entries and assign the next sequential ID to each new one.

    Seen entries are tracked in the state store, so a batch never scans previously written entries.
    """

    def compute_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        last_id_row = LAST_ID.read(snapshot).first()
        next_id = (last_id_row.numin or 0) + 1 if last_id_row else 1
        new_entries_df = to_consecutive_ids(
            stage(with_monotonic_ids(batch_df.filter("is_new"))), "numin", next_id
        )
        return {REGISTERED: new_entries_df, LAST_ID: new_entries_df}

    entries_df = aggregate_with_new_key_flag(
        parse_entry_rows(stream_df, ranges).filter(IS_ENTRY),
        [*PARTICIPANT_EVENT_KEY, "kind"],
    )
    return run_stream(entries_df, location, compute_changes, pace)


def validate_registrations(
    stream_df: DataFrame, db: Tables, location: str, ranges: IdRanges, pace: Pace
) -> Snapshot:
    """Validate incoming rows against ``db``, route them by verdict and count verdicts per week."""
    eligibility = EligibilityContext.of(db)
    eligibility = EligibilityContext(
        eligibility.events, stage(eligibility.participants)
    )

    def compute_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        manifests = snapshot.write_split(
            eligibility.gate(batch_df, ranges), VALIDATION_OUTPUT_FILTERS
        )
        validated_df = union_all(map(snapshot.read, manifests.values()))
        week_start = trunc(to_utc_date("saved_at"), "week").alias("week_start")
        return {
            **{
                VALIDATION_TABLES[name]: manifest
                for name, manifest in manifests.items()
            },
            WEEKLY_VERDICTS: validated_df.select(
                week_start, "verdict", expr("1L AS n_rows")
            ),
        }

    return run_stream(stream_df, location, compute_changes, pace)
