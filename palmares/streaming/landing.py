"""Ingest a stream of workbooks into raw sheets or directly into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    trunc,
)

from palmares.functions.dates import to_utc_date
from palmares.model import SHEETS, IdRanges
from palmares.operators.frames import small_frame
from palmares.plans.backlog import write_backlog
from palmares.plans.loading import RUN_NO, load_into
from palmares.sources import workbooks
from palmares.sources.scratch import stage, staging_scope
from palmares.sources.snapshots import Snapshot, TableManifest
from palmares.streaming.runner import Changes, LiveTable, Pace, run_batches, run_stream


def _sum_monthly_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_workbooks", "n_rows"))
    return counts.groupBy("saved_month", "status").agg(*sums)


RAW_SHEETS = {sheet.name: LiveTable(sheet.name, sheet.schema) for sheet in SHEETS}
QUARANTINE = LiveTable(
    workbooks.QUARANTINE, "src string, saved_at timestamp, status string"
)
MONTHLY_COUNTS = LiveTable(
    "monthly_tally",
    "saved_month date, status string, n_workbooks bigint, n_rows bigint",
    fold=_sum_monthly_counts,
    max_pieces=1,
)


def land_workbooks(stream_df: DataFrame, location: str, pace: Pace) -> Snapshot:
    """Append usable workbooks to the raw sheets, quarantine the rest, and count both by month."""

    def compute_changes(batch_df: DataFrame, _: Snapshot) -> Changes:
        unpacked_df = stage(workbooks.unpack(batch_df))
        counts_df = unpacked_df.select(
            trunc(to_utc_date("saved_at"), "month").alias("saved_month"),
            coalesce("status", lit(workbooks.OK)).alias("status"),
            isnull("tab").cast("bigint").alias("n_workbooks"),
            isnotnull("tab").cast("bigint").alias("n_rows"),
        )
        return {
            **{
                RAW_SHEETS[name]: df
                for name, df in workbooks.extract_raw_sheets(unpacked_df).items()
            },
            QUARANTINE: workbooks.get_unusable_workbooks(unpacked_df),
            MONTHLY_COUNTS: counts_df,
        }

    return run_stream(stream_df, location, compute_changes, pace)


def load_deliveries(
    stream_df: DataFrame, location: str, ranges: IdRanges, pace: Pace
) -> Snapshot:
    """Merge deliveries into the database sequentially, ordered by arrival time and then by name.

    The result depends only on that order, not on micro-batch boundaries. Deliveries in the same
    batch are processed in a single pass, and then each is published as a separate version.
    """
    # Written but unpublished table appends, keyed by (delivery name, base snapshot version).
    pending_appends: dict[tuple[str, int], dict[str, TableManifest]] = {}

    def split_by_delivery(
        batch_df: DataFrame,
    ) -> list[tuple[DataFrame, list[str], int]]:
        staged_df = stage(batch_df)
        deliveries_df = staged_df.groupBy("delivery").agg(
            F.max("arrived").alias("arrived")
        )
        names = [
            row.delivery
            for row in deliveries_df.orderBy("arrived", "delivery").collect()
        ]
        return [(staged_df, names, index) for index in range(len(names))]

    def prepare_appends(
        staged_df: DataFrame, names: list[str], database: Snapshot, run_no: int
    ) -> None:
        run_numbers = range(run_no, run_no + len(names))
        runs_df = small_frame(
            database.spark, [*zip(names, run_numbers)], f"delivery string, {RUN_NO} int"
        )
        with staging_scope(database.spark):
            unpacked_df = workbooks.unpack(staged_df, "delivery")
            unpacked_df = stage(unpacked_df.join(broadcast(runs_df), "delivery"))
            sheets = workbooks.extract_raw_sheets(unpacked_df, RUN_NO)
            reports = {
                workbooks.QUARANTINE: workbooks.get_unusable_workbooks(
                    unpacked_df, RUN_NO
                )
            }
            manifests_by_run = write_backlog(
                database, sheets, ranges, run_numbers, reports
            )
        pending_appends.clear()
        for index, name in enumerate(names):
            pending_appends[name, database.version + index] = manifests_by_run[
                run_numbers[index]
            ]

    def load_single_delivery(delivery_df: DataFrame, database: Snapshot) -> None:
        with staging_scope(database.spark):
            unpacked_df = stage(workbooks.unpack(delivery_df))
            reports = {
                workbooks.QUARANTINE: workbooks.get_unusable_workbooks(unpacked_df)
            }
            load_into(
                database,
                workbooks.extract_raw_sheets(unpacked_df),
                ranges,
                reports=reports,
            )

    def merge_delivery(
        sub_batch: tuple[DataFrame, list[str], int], database: Snapshot
    ) -> None:
        staged_df, names, index = sub_batch
        append_key = (names[index], database.version)
        run_no = database.notes.get(RUN_NO, 0) + 1
        if append_key not in pending_appends and index + 1 < len(names):
            prepare_appends(staged_df, names[index:], database, run_no)
        if append_key in pending_appends:
            database.publish(
                append=pending_appends.pop(append_key), notes={RUN_NO: run_no}
            )
        else:
            load_single_delivery(
                staged_df.filter(col("delivery") == names[index]), database
            )

    return run_batches(stream_df, location, merge_delivery, pace, split_by_delivery)
