"""Merge a delivery of sheets into a new or existing database.

Validation has two levels. A row that fails a column check or key constraint is skipped and
reported. An entry that violates an eligibility rule is quarantined with its medals, or aborts the
whole load.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce
from operator import add
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from palmares import model
from palmares.functions.cells import (
    as_integer,
    normalize_participant,
    select_without_inlining,
)
from palmares.model import (
    POSITION,
    REGISTRATION_SHEET,
    RESULT_SHEET,
    TABLES,
    IdRanges,
    Tables,
)
from palmares.operators.constraints import (
    Batch,
    type_checks,
    required_checks,
    stage_typed_rows,
    parse_rows,
    find_violations,
)
from palmares.operators.frames import union_all
from palmares.operators.joins import (
    lookup_join_all,
    selective_lookup_join,
    prefilter_by_keys,
    apply_bloom_filter,
)
from palmares.operators.ordering import number_rows
from palmares.plans import entries, normalise
from palmares.plans.database import has_database_tables
from palmares.plans.eligibility import (
    MESSAGES,
    RULE_INPUT_TABLES,
    RULE_COLUMNS,
    EligibilityContext,
    get_rule_message,
)
from palmares.plans.entries import (
    MEDAL_KEY,
    ENTRANT_KEY,
    ENTRY_ORDER,
    PARTICIPANT_EVENT_KEY,
    PODIUM_CELLS,
)
from palmares.session import computed_once, map_concurrently
from palmares.sources.layout import build_layout_table
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot, TableManifest
from palmares.sources.tables import LazyTables, get_snapshot_tables

OnViolation = Literal["quarantine", "abort"]

REJECTED_ROWS = "rejected_rows"
REFUSED = "refused_registrations"
LOST_MEDALS = "lost_medals"
RUN_NO = "run_no"

_SHEET_CELLS = {sheet.name: sheet.cells for sheet in model.SHEETS}
_REJECTED_MEDAL_COLUMNS = (*POSITION, "medal", "numep", "participant", "reason")
_OUTPUT_COLUMNS = {
    **{name: table.columns for name, table in TABLES.items()},
    model.UNKNOWN_PARTICIPANTS: model.UNKNOWN_PARTICIPANT_COLUMNS,
}


class IneligibleRegistration(ValueError):
    """Raised with the rule's message when an all-or-nothing load finds an ineligible entry.

    ``numin`` and ``rule`` describe the first such entry, and ``offenders`` lists them all.
    A retry can reuse the intermediate results of the aborted ``load``.
    """

    def __init__(
        self, numin: int, rule: str, offenders: DataFrame, load: Load | None = None
    ):
        super().__init__(MESSAGES[rule])
        self.numin = numin
        self.rule = rule
        self.offenders = offenders
        self.load = load


class Load:
    """The rows a delivery inserts into the ``stored`` tables, and the reasons others are rejected.

    Stored rows take precedence and are not revalidated. Results are computed lazily and shared
    intermediates are staged, so each raw sheet is read and parsed once. This class never writes to
    a database. Only ``targets`` receive new rows, and only their source sheets are read.

    Every cell is validated. If ``details`` is given, added and merged athletes and events are
    pruned to those columns plus the ones the eligibility rules need.
    """

    # Columns that identify a delivery when the sheets contain more than one.
    _per: tuple[str, ...] = ()

    def __init__(
        self,
        sheets: Tables,
        stored: Tables | None,
        ranges: IdRanges,
        strict_sizes: bool = False,
        targets: Collection[str] = tuple(TABLES),
        details: Collection[str] | None = None,
    ):
        self._spark = sheets[REGISTRATION_SHEET.name].sparkSession
        self._raw_sheets = sheets
        self._ranges = ranges
        self._strict_sizes = strict_sizes
        self._stored = stored
        self.targets = targets
        self._details = details
        self._sheets: Tables = LazyTables(_SHEET_CELLS, self._parse)
        self._offers: Tables = LazyTables(TABLES, self._offer)
        self.added: Tables = LazyTables(
            [*targets, model.UNKNOWN_PARTICIPANTS], self._added_rows
        )
        self.merged: Tables = LazyTables(_OUTPUT_COLUMNS, self._merged_rows)

    @property
    def refused(self) -> DataFrame:
        """New entries that violate an eligibility rule. Their ids remain unused."""
        return self.entries.filter("rule IS NOT NULL").select(
            "numin",
            *PARTICIPANT_EVENT_KEY,
            "rule",
            get_rule_message("rule").alias("message"),
            *POSITION,
            "backfilled",
        )

    @property
    def lost_medals(self) -> DataFrame:
        """Rejected medal claims, each with its ``reason``."""
        return self.withheld_medals().union(self.late_claims())

    def withheld_medals(self) -> DataFrame:
        """Return first claims whose entry is ineligible or whose medal was already awarded."""
        return self.awards.filter("reason IS NOT NULL").select(*_REJECTED_MEDAL_COLUMNS)

    def late_claims(self) -> DataFrame:
        """Return claims to medals that an earlier row claimed, based only on the result sheet."""
        contested = self._winners.filter("n_claims > 1")
        claims = apply_bloom_filter(self.claims, contested.select(*MEDAL_KEY))
        # Deduplicate, since a medal that is stored twice repeats its winning claim.
        losing_claims = entries.select_losing_claims(
            claims, contested.distinct(), self._per
        )
        return losing_claims.select(*_REJECTED_MEDAL_COLUMNS)

    def rejected_rows(self, target: str) -> DataFrame:
        """Return the sheet rows rejected from ``target`` for a failed check or a duplicate key."""
        return self._skipped(target).selectExpr(f"'{target}' AS target", "*")

    def left_out(self) -> DataFrame:
        """Return all rejected rows, entries and medal claims in the ``rejected_rows`` schema.

        Rejected claims and ineligible medallists who never registered reference their podium cell.
        """
        when_clauses = " ".join(
            f"WHEN '{medal}' THEN '{cell}'" for medal, cell in PODIUM_CELLS.items()
        )
        columns_by_place = ", ".join(
            map(repr, [", ".join(PARTICIPANT_EVENT_KEY), *PODIUM_CELLS.values()])
        )
        rejected_entries = self.entries.filter("rule IS NOT NULL").selectExpr(
            "'registrations'",
            *POSITION,
            f"elt(int(place) + 1, {columns_by_place})",
            "rule",
            "participant",
        )
        rejected_medals = self.lost_medals.selectExpr(
            "'medals'",
            *POSITION,
            f"CASE medal {when_clauses} END",
            "reason",
            "participant",
        )
        return (
            union_all(map(self.rejected_rows, self.targets))
            .union(rejected_entries)
            .union(rejected_medals)
        )

    def report_parts(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the load's reports, split into parts that can be computed concurrently."""
        rejected = {name: partial(self.rejected_rows, name) for name in self.targets}
        return {
            REFUSED: lambda: self.refused,
            f"{LOST_MEDALS}/withheld": self.withheld_medals,
            f"{LOST_MEDALS}/late": self.late_claims,
            **{f"{REJECTED_ROWS}/{name}": part for name, part in rejected.items()},
        }

    def require_eligible(self) -> None:
        """Raise IneligibleRegistration for the ineligible entry with the smallest id, if any."""
        violation = self.refused.orderBy("numin").select("numin", "rule").first()
        if violation:
            raise IneligibleRegistration(
                violation.numin, violation.rule, self.refused, self
            )

    def take_over(self, previous: Load) -> None:
        """Reuse a previous load's athlete and event results if its inputs and settings match."""
        reusable_sheets = (model.ATHLETE_SHEET.name, model.EVENT_SHEET.name)
        if (
            self._stored is previous._stored
            and self._details == previous._details
            and (self._ranges, self._strict_sizes)
            == (previous._ranges, previous._strict_sizes)
            and all(
                self._raw_sheets[name] is previous._raw_sheets[name]
                for name in reusable_sheets
            )
        ):
            self._offers = previous._offers
            self._sheets = LazyTables(
                _SHEET_CELLS,
                lambda name: (
                    previous._sheets[name]
                    if name in reusable_sheets
                    else self._parse(name)
                ),
            )

    def _skipped(self, name: str) -> DataFrame:
        if name == "registrations":
            batch = entries.build_entry_batch(self._sheets, self._ranges)
            return batch.skipped(self.entries.filter("NOT backfilled"))
        if name == "medals":
            podiums = parse_rows(self._sheets[RESULT_SHEET.name], ["numep"])
            violations = find_violations(
                podiums, [*required_checks("numep"), *type_checks("numep")]
            )
            return violations.withColumnRenamed("rule", "reason")
        if name == "teams":
            batch = normalise.prefilter_invalid_teams(
                self._sheets, self._ranges, self._per
            )
            return batch.skipped(self._offers[name])
        return self._batch(name).skipped(self._offers[name])

    def _added_rows(self, name: str) -> DataFrame:
        if name == "registrations":
            df = self.entries.filter("is_new AND rule IS NULL").selectExpr(
                "*",
                f"IF(kind = '{model.ATHLETE}', participant_id, NULL) AS numsp",
                f"IF(kind = '{model.TEAM}', participant_id, NULL) AS numeq",
            )
        elif name == "medals":
            df = self.awards.filter("reason IS NULL")
        elif name == model.UNKNOWN_PARTICIPANTS:
            df = self.entries.filter(f"is_new AND kind = '{model.UNKNOWN}'")
        else:
            df = self._offers[name].filter("is_new")
        return df.selectExpr(*self._columns(name), *self._per)

    def _columns(self, name: str) -> list[str]:
        if self._details is None or name not in RULE_INPUT_TABLES:
            return list(_OUTPUT_COLUMNS[name])
        return [
            column
            for column in _OUTPUT_COLUMNS[name]
            if column in (*RULE_COLUMNS, *self._details)
        ]

    def _merged_rows(self, name: str) -> DataFrame:
        stored = self._stored_rows(name)
        if name not in self.added:
            return stored
        added = self.added[name]
        return added if stored is None else stored.select(*added.columns).union(added)

    def _stored_rows(self, name: str) -> DataFrame | None:
        if self._stored is None or (name not in TABLES and name not in self._stored):
            return None
        return self._stored[name]

    def _parse(self, sheet_name: str) -> DataFrame:
        return stage_typed_rows(
            entries.repartition_sheet(self._raw_sheets[sheet_name]),
            _SHEET_CELLS[sheet_name],
        )

    def _batch(self, name: str) -> Batch:
        builders = {
            "disciplines": partial(normalise.disciplines, per=self._per),
            "sport_events": partial(
                normalise.sport_events, strict_sizes=self._strict_sizes
            ),
            "teams": partial(normalise.teams, ranges=self._ranges, per=self._per),
            "athletes": partial(normalise.athletes, ranges=self._ranges),
            "memberships": normalise.memberships,
        }
        return builders[name](self._sheets)

    def _offer(self, name: str) -> DataFrame:
        """Return a batch's deduplicated rows, staged except for the small disciplines table."""
        batch = self._batch(name).carrying(self._columns(name))
        stored = self._stored_rows(name)
        if stored is None and batch.repeats_keys:
            return stage(batch.sifted_winners().selectExpr("*", "true AS is_new"))
        deduplicated = batch.offer_to(stored)
        return deduplicated if name == "disciplines" else stage(deduplicated)

    def _entry_inputs(self) -> Tables:
        return map_concurrently(
            self._spark,
            lambda name: (self._sheets if name in self._sheets else self.merged)[name],
            (REGISTRATION_SHEET.name, RESULT_SHEET.name, *RULE_INPUT_TABLES),
        )

    @computed_once
    def entries(self) -> DataFrame:
        """Distinct entries with ``numin``, ``is_new`` and the violated ``rule``, if any."""
        inputs = self._entry_inputs()
        rules = EligibilityContext.of(inputs)
        return entries.assign_entry_ids(
            inputs, self._ranges, db=self._stored, rules=rules
        )

    @computed_once
    def claims(self) -> DataFrame:
        return entries.claims(self._sheets[RESULT_SHEET.name], self._ranges)

    @computed_once
    def _winners(self) -> DataFrame:
        """The first claim per medal, joined to stored medals (``given``) in the same shuffle."""
        claims = self.claims.drop(*ENTRANT_KEY)
        winners = entries.select_winning_claims(claims, self._per, n_claims=count("*"))
        if (medals := self._stored_rows("medals")) is not None:
            awarded = prefilter_by_keys(medals, self.claims.select("numep"))
            awarded = awarded.selectExpr(*MEDAL_KEY, "'already_stored' AS given")
            winners = winners.join(awarded, MEDAL_KEY, "left")
        return stage(winners)

    @computed_once
    def awards(self) -> DataFrame:
        """The first claim per medal, with a ``reason`` if withheld. Medals are not reallocated."""
        status_exprs = (
            "coalesce(rule, taken) AS reason",
            "taken IS NOT NULL AS is_taken",
        )
        output_cols = (*MEDAL_KEY, "numin", "participant", *POSITION, *self._per)
        return stage(self._first_claims().selectExpr(*output_cols, *status_exprs))

    def _first_claims(self) -> DataFrame:
        """Return winning claims with their entry's ``rule`` and any medal conflict in ``taken``."""
        awards = entries.join_claims_to_entries(
            self._winners, self.entries, "rule", per=self._per
        )
        conflict_reason = lit(None).cast("string")
        if (medals := self._stored_rows("medals")) is not None:
            held_medals = prefilter_by_keys(
                medals, self.entries.filter("claimed").select("numin")
            )
            held_medals = held_medals.selectExpr(
                "numin", "medal", "'already_held' AS held"
            ).distinct()
            awards = awards.join(held_medals, ["numin", "medal"], "left")
            conflict_reason = coalesce("given", "held")
        return awards.withColumn("taken", conflict_reason)


def load_into(
    target: Snapshot,
    sheets: Tables,
    ranges: IdRanges,
    *,
    on_violation: OnViolation = "quarantine",
    strict_sizes: bool = False,
    seed: Tables | None = None,
    reports: Tables | None = None,
    targets: Collection[str] = tuple(TABLES),
    retry_of: Load | None = None,
) -> tuple[Snapshot, Load]:
    """Merge ``sheets`` into the database at ``target`` and publish it atomically.

    Loads are append-only and idempotent: reloading a delivery inserts nothing. A new database is
    initialized from the ``seed`` tables, if given. The load's own reports and any extra ``reports``
    are appended to those of earlier loads, with a ``run_no`` that increments on each load.
    ``retry_of`` is an aborted load of the same sheets, from before their entries were changed.
    """
    if on_violation not in ("quarantine", "abort"):
        raise ValueError(
            f"on_violation must be quarantine or abort, not {on_violation}"
        )
    db_exists = has_database_tables(target)
    load = Load(
        sheets,
        get_snapshot_tables(target) if db_exists else seed,
        ranges,
        strict_sizes,
        targets,
    )
    if retry_of:
        load.take_over(retry_of)
    if on_violation == "abort":
        load.require_eligible()
    run_no = target.notes.get(RUN_NO, 0) + 1
    manifests = _write_outputs(
        target, load, load.added if db_exists else load.merged, reports or {}, run_no
    )
    return target.publish(append=manifests, notes={RUN_NO: run_no}), load


def _write_outputs(
    target: Snapshot, load: Load, tables: Tables, reports: Tables, run_no: int
) -> dict[str, TableManifest]:
    """Write the database ``tables`` and all reports.

    Each output is computed in its own writer thread and starts as soon as its inputs are staged.
    """
    layout_names = [
        name for name, table in model.LAYOUT.items() if table.source in tables
    ]
    report_parts = load.report_parts()

    def build_output(name: str) -> DataFrame:
        if name in layout_names:
            return build_layout_table(tables, name)
        if name in tables:
            return tables[name]
        report = reports[name] if name in reports else report_parts[name]()
        return report.withColumn(RUN_NO, lit(run_no))

    output_names = [*layout_names, model.UNKNOWN_PARTICIPANTS, *reports, *report_parts]
    return merge_report_parts(target.write(LazyTables(output_names, build_output)))


def merge_report_parts(manifests: dict[str, TableManifest]) -> dict[str, TableManifest]:
    """Merge the manifests of each multi-part report into a single table manifest."""
    for report in (LOST_MEDALS, REJECTED_ROWS):
        parts = [
            manifests.pop(name)
            for name in list(manifests)
            if name.startswith(f"{report}/")
        ]
        manifests[report] = reduce(add, parts)
    return manifests


def nullify_ineligible_participants(
    sheets: Tables, ineligible_entries: DataFrame
) -> Tables:
    """Return the sheets with participant cells that match ``ineligible_entries`` set to null."""
    ineligible_keys = stage(
        ineligible_entries.select(*PARTICIPANT_EVENT_KEY).distinct()
    ).selectExpr("*", "true")
    participant_cells = {
        REGISTRATION_SHEET.name: ("numin",),
        RESULT_SHEET.name: tuple(PODIUM_CELLS.values()),
    }

    def nullify_cells(name: str) -> DataFrame:
        raw_df = entries.repartition_sheet(sheets[name])
        cells = participant_cells[name]
        participant_exprs = {
            f"_who_{cell}": normalize_participant(cell) for cell in cells
        }
        df = raw_df.selectExpr(
            "*",
            select_without_inlining(_event=as_integer("numep"), **participant_exprs),
        )
        lookups = [
            (ineligible_keys.toDF(key, "_event", f"{key}_out"), ["_event", key])
            for key in participant_exprs
        ]
        df = (
            selective_lookup_join(df, *lookups[0])
            if len(lookups) == 1
            else lookup_join_all(df, lookups)
        )
        cleaned_cols = {
            cell: when(isnull(f"_who_{cell}_out"), col(cell)) for cell in cells
        }
        return stage(df.withColumns(cleaned_cols).select(*raw_df.columns))

    cleaned_sheets = map_concurrently(
        ineligible_entries.sparkSession, nullify_cells, participant_cells
    )
    return {sheet.name: sheets[sheet.name] for sheet in model.SHEETS} | cleaned_sheets


def classify_insert_outcomes(
    stored: DataFrame, incoming: DataFrame, table: model.Table
) -> DataFrame:
    """Return the table after an insert-or-ignore, with each row's outcome in ``origin``.

    The outcome is ``inserted`` for a new key, ``stored`` if the key is not in the batch, ``resent``
    if the incoming values equal the stored ones, or ``change_ignored`` if they differ.
    """
    key_cols = list(table.key)
    values = struct(*(column for column in table.columns if column not in key_cols))
    origin = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "stored")
        .when(col("old") == col("new"), "resent")
        .otherwise("change_ignored")
    )
    return (
        stored.select(*key_cols, values.alias("old"))
        .join(incoming.select(*key_cols, values.alias("new")), key_cols, "full")
        .select(*key_cols, coalesce("old", "new").alias("row"), origin.alias("origin"))
        .select(*key_cols, "row.*", "origin")
    )
