"""Merge multiple deliveries in one pass, with the same result as merging them sequentially.

Every row carries the ``run_no`` of its delivery, and stored rows count as run 0. An entry is
validated against rows from its own and earlier runs. Window partitions hold at most two rows per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull, lit, when

from palmares.model import LAYOUT, UNKNOWN_PARTICIPANTS, IdRanges, Table, Tables
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join, prefilter_by_keys
from palmares.operators.ordering import first_per_key, number_rows
from palmares.plans import entries
from palmares.plans.database import has_database_tables
from palmares.plans.eligibility import (
    EVENT_REQUIREMENT_COLUMNS,
    RULE_INPUT_TABLES,
    EligibilityContext,
    union_participants,
)
from palmares.plans.entries import (
    MEDAL_KEY,
    ENTRANT_KEY,
    ENTRY_ORDER,
    PARTICIPANT_EVENT_KEY,
)
from palmares.plans.loading import RUN_NO, Load, merge_report_parts
from palmares.session import computed_once
from palmares.sources.layout import build_layout_table
from palmares.sources.scratch import stage
from palmares.sources.snapshots import PARTITION_COLUMN, Snapshot, TableManifest
from palmares.sources.tables import LazyTables, get_snapshot_tables

# ``src`` is prefixed with the zero-padded run number so positions are unique and sort by run.
_RUN_DIGITS = 10
_RUN_NO_SQL = f"int(left(src, {_RUN_DIGITS}))"


def write_backlog(
    target: Snapshot,
    sheets: Tables,
    ranges: IdRanges,
    runs: Sequence[int],
    reports: Tables,
) -> dict[int, dict[str, TableManifest]]:
    """Write each run's new rows and return manifests to append to ``target`` in ``runs`` order.

    ``sheets`` and the additional ``reports`` must have a ``run_no`` column.
    """
    prefixed_src = expr(f"concat(lpad(string({RUN_NO}), {_RUN_DIGITS}, '0'), src)")
    sheets = {name: df.withColumn("src", prefixed_src) for name, df in sheets.items()}
    load = _Backlog(
        sheets,
        get_snapshot_tables(target) if has_database_tables(target) else None,
        ranges,
    )
    report_parts = load.report_parts()

    def build_output_table(name: str) -> DataFrame:
        if name in LAYOUT:
            return build_layout_table(
                load.added, name, f"{RUN_NO} AS {PARTITION_COLUMN}"
            )
        if name in load.added:
            return load.added[name].withColumnRenamed(RUN_NO, PARTITION_COLUMN)
        split_src_columns = {
            RUN_NO: expr(_RUN_NO_SQL),
            "src": expr(f"substr(src, {_RUN_DIGITS + 1})"),
        }
        report_df = (
            reports[name]
            if name in reports
            else report_parts[name]().withColumns(split_src_columns)
        )
        return report_df.withColumn(PARTITION_COLUMN, col(RUN_NO))

    table_names = [*LAYOUT, UNKNOWN_PARTICIPANTS, *reports, *report_parts]
    manifests_by_run = target.write_parts(
        LazyTables(table_names, build_output_table), runs
    )
    return {
        run: merge_report_parts(manifests)
        for run, manifests in manifests_by_run.items()
    }


class _Backlog(Load):
    _per = (RUN_NO,)

    def _parse(self, sheet_name: str) -> DataFrame:
        return super()._parse(sheet_name).withColumn(RUN_NO, expr(_RUN_NO_SQL))

    def _stored_rows(self, name: str) -> DataFrame | None:
        stored_df = super()._stored_rows(name)
        return None if stored_df is None else stored_df.withColumn(RUN_NO, lit(0))

    def _offer(self, name: str) -> DataFrame:
        batch = self._batch(name)
        columns = batch.table.columns
        key = batch.table.key
        df = replace(batch, table=Table((*columns, RUN_NO), (*key, RUN_NO))).winners
        if (stored_df := self._stored_rows(name)) is not None:
            df = union_all(
                [
                    df,
                    prefilter_by_keys(stored_df, batch.rows.select(*key)).select(
                        *key, RUN_NO
                    ),
                ]
            )
        is_new = ~_exists_in_earlier_run(lit(True), key)
        return stage(df.withColumn("is_new", is_new).filter(f"{RUN_NO} > 0"))

    @computed_once
    def entries(self) -> DataFrame:
        """Number and validate entries. Each is new, and revalidated, in every run until accepted."""
        inputs = self._entry_inputs()
        candidates_df = entries.get_candidate_entries(inputs, self._ranges).withColumn(
            RUN_NO, expr(_RUN_NO_SQL)
        )
        deduplicated_df = stage(
            first_per_key(
                candidates_df,
                [*PARTICIPANT_EVENT_KEY, RUN_NO],
                ENTRY_ORDER,
                claimed=F.max("backfilled"),
            )
        )
        validated_df = _build_rules_by_run(inputs, deduplicated_df).judge(
            deduplicated_df
        )
        if self._stored is None:
            validated_df = validated_df.withColumn(
                "stored_numin", lit(None).cast("bigint")
            )
            max_id = 0
        else:
            stored_ids_df = entries.get_stored_entry_ids(self._stored, deduplicated_df)
            validated_df = validated_df.join(
                stored_ids_df, [*PARTICIPANT_EVENT_KEY, "kind"], "left"
            )
            max_id = entries.get_max_registration_id(self._stored)
        is_new = isnull("stored_numin") & ~_exists_in_earlier_run(
            isnull("rule"), PARTICIPANT_EVENT_KEY
        )
        ranked_df = number_rows(
            validated_df.withColumn("is_new", is_new),
            [desc("is_new"), RUN_NO, *ENTRY_ORDER],
            "rank",
        )
        new_id = expr("IF(is_new, rank + shift, NULL)")
        accepted_id = F.max(when(isnull("rule"), new_id)).over(
            Window.partitionBy(*PARTICIPANT_EVENT_KEY)
        )
        return stage(
            lookup_join(
                ranked_df, _compute_id_offsets(ranked_df, max_id), RUN_NO
            ).select(
                *deduplicated_df.columns,
                "is_new",
                coalesce("stored_numin", new_id, accepted_id).alias("numin"),
                expr("IF(is_new, rule, NULL) AS rule"),
            )
        )

    def _first_claims(self) -> DataFrame:
        already_awarded = _exists_in_earlier_run(
            isnull("rule") & isnull("taken"), MEDAL_KEY
        )
        skip_reason = when(already_awarded, "already_stored").otherwise(col("taken"))
        return super()._first_claims().withColumn("taken", skip_reason)


def _exists_in_earlier_run(condition: Column, key: Sequence[str]) -> Column:
    """Return whether an earlier run has a row with the same key that satisfies ``condition``."""
    first_run = F.min(when(condition, col(RUN_NO))).over(Window.partitionBy(*key))
    return coalesce(first_run < col(RUN_NO), lit(False))


def _build_rules_by_run(db: Tables, entries_df: DataFrame) -> EligibilityContext:
    """Build the point-in-time state of events and participants for each run referencing them."""

    def get_state_by_run(
        changes_df: DataFrame, key: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        lookup_keys_df = entries_df.selectExpr(
            *key, RUN_NO, "true AS is_asked"
        ).distinct()
        cumulative_window = Window.partitionBy(*key).orderBy(RUN_NO)
        return stage(
            union_all(
                [prefilter_by_keys(changes_df, entries_df.select(*key)), lookup_keys_df]
            )
            .withColumns(
                {name: agg.over(cumulative_window) for name, agg in aggregates.items()}
            )
            .filter("is_asked")
            .drop("is_asked")
        )

    events_df, athletes_df, memberships_df = (db[name] for name in RULE_INPUT_TABLES)
    participants_df = union_participants(
        athletes_df.select("numsp", RUN_NO, "categoriesp"),
        memberships_df.groupBy("numeq", RUN_NO).agg(count("*").alias("n_members")),
    )
    event_aggregates = {
        name: F.max(name) for name in EVENT_REQUIREMENT_COLUMNS if name != "numep"
    }
    participant_aggregates = {
        "categoriesp": F.max("categoriesp"),
        "n_members": F.sum("n_members"),
    }
    return EligibilityContext(
        get_state_by_run(
            events_df.select(*EVENT_REQUIREMENT_COLUMNS, RUN_NO),
            ["numep"],
            **event_aggregates,
        ),
        get_state_by_run(participants_df, ENTRANT_KEY, **participant_aggregates),
        per=(RUN_NO,),
    )


def _compute_id_offsets(ranked_df: DataFrame, max_id: int) -> DataFrame:
    """Compute each run's rank-to-id offset (``shift``), continuing from the last accepted id."""
    run_stats_df = (
        ranked_df.filter("is_new")
        .groupBy(RUN_NO)
        .agg(
            expr("min(rank) AS lowest"),
            expr("max(IF(rule IS NULL, rank, NULL)) - min(rank) + 1 AS n_used"),
        )
    )
    prior_runs_window = Window.orderBy(RUN_NO).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_id = coalesce(F.sum("n_used").over(prior_runs_window), lit(0)) + (max_id + 1)
    return stage(run_stats_df.select(RUN_NO, (start_id - col("lowest")).alias("shift")))
