"""Column checks and primary key constraints, applied to a batch of sheet rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from palmares.functions.cells import (
    cast_to_declared_type,
    select_without_inlining,
    is_missing,
)
from palmares.model import POSITION, Table, column_type
from palmares.operators.joins import (
    prefilter_by_keys,
    apply_bloom_filter,
    apply_bloom_anti_filter,
)
from palmares.operators.ordering import first_per_key, positions_except
from palmares.sources.scratch import stage

RAW_CELLS = "written"


def parse_rows(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to their declared types, keeping the raw text in the ``written`` struct.

    Missing or unparseable values become null. Other columns pass through. A sheet that is already
    typed isn't parsed again.
    """
    if RAW_CELLS in sheet.columns:
        text_columns = ", ".join(f"{RAW_CELLS}.{name}" for name in columns)
        return sheet.selectExpr(
            f"* EXCEPT ({RAW_CELLS})", f"struct({text_columns}) AS {RAW_CELLS}"
        )
    text_columns = [name for name in columns if column_type(name) == "string"]
    cast_exprs = {
        name: cast_to_declared_type(name)
        for name in columns
        if name not in text_columns
    }
    return sheet.selectExpr(
        *(f"`{name}`" for name in sheet.columns if name.lower() not in columns),
        *(f"{cast_to_declared_type(name)} AS {name}" for name in text_columns),
        *([select_without_inlining(**cast_exprs)] if cast_exprs else []),
        f"struct({', '.join(columns)}) AS {RAW_CELLS}",
    )


def stage_typed_rows(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse a raw sheet once and stage the result for reuse.

    Raw text is stored only in the rare cases where it can't be recovered from the typed value.
    """
    overrides = (
        f"nullif({RAW_CELLS}.{name}, string({name})) AS unusual_{name}"
        for name in columns
    )
    staged_df = stage(
        parse_rows(raw_df, columns).selectExpr(*POSITION, *columns, *overrides)
    )
    raw_fields = ", ".join(
        f"coalesce(unusual_{name}, string({name})) AS {name}" for name in columns
    )
    return staged_df.selectExpr(
        *POSITION, *columns, f"struct({raw_fields}) AS {RAW_CELLS}"
    )


@dataclass(frozen=True)
class Check:
    """A column constraint. A row fails only if ``broken`` is true; as in SQL, null passes."""

    column: str
    rule: str
    broken: str


def required_checks(*columns: str) -> list[Check]:
    return [
        Check(
            name, "missing", f"{name} IS NULL AND {is_missing(f'{RAW_CELLS}.{name}')}"
        )
        for name in columns
    ]


def type_checks(*columns: str) -> list[Check]:
    """Build checks that each non-missing value parses as its column's declared type."""
    return [
        Check(
            name,
            "unreadable",
            f"{name} IS NULL AND NOT {is_missing(f'{RAW_CELLS}.{name}')}",
        )
        for name in columns
    ]


def domain_check(column: str, values: Sequence[str]) -> Check:
    return Check(column, "domain", f"{column} NOT IN ({', '.join(map(repr, values))})")


def within(column: str, bounds: tuple[int, int]) -> Check:
    return Check(column, "range", f"{column} NOT BETWEEN {bounds[0]} AND {bounds[1]}")


def fails_any_check(checks: Sequence[Check]) -> str:
    """Build a SQL predicate that is true if any check fails. It never evaluates to null."""
    return f"coalesce({' OR '.join(f'({check.broken})' for check in checks)}, false)"


def find_violations(
    typed_df: DataFrame, checks: Sequence[Check], id_columns: Sequence[str] = POSITION
) -> DataFrame:
    """Return one row per invalid cell, with the first check it fails."""
    cases_by_column: dict[str, str] = defaultdict(str)
    for check in checks:
        cases_by_column[check.column] += f"WHEN {check.broken} THEN '{check.rule}' "
    violation_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', CASE {when_clauses} END,"
        f" 'cell_text', {RAW_CELLS}.{column})"
        for column, when_clauses in cases_by_column.items()
    )
    return (
        typed_df.filter(fails_any_check(checks))
        .selectExpr(*id_columns, f"inline(array({violation_structs}))")
        .filter("rule IS NOT NULL")
    )


@dataclass(frozen=True, eq=False)
class Batch:
    """Typed sheet rows to load into a table with insert-or-ignore semantics.

    Rows that fail a check are skipped. The first valid row per key is inserted, unless the table
    already contains that key. Set ``repeats_keys=False`` to avoid the deduplication shuffle when
    keys are known to be unique.
    """

    rows: DataFrame
    table: Table
    checks: Sequence[Check]
    repeats_keys: bool = True

    @cached_property
    def valid(self) -> DataFrame:
        return self.rows.filter(f"NOT {fails_any_check(self.checks)}")

    @cached_property
    def winners(self) -> DataFrame:
        """The first valid row per key, with the table's columns and its source position."""
        return self._first_rows(self.table.columns)

    def winning(self, *columns: str) -> DataFrame:
        """Return ``winners`` pruned to ``columns`` before the shuffle. The key must be included."""
        return self._first_rows(columns).drop(*POSITION)

    def carrying(self, columns: Sequence[str]) -> Batch:
        """Return a batch with the same rows and checks, with its table limited to ``columns``."""
        return replace(self, table=Table(tuple(columns), self.table.key))

    def sifted_winners(self) -> DataFrame:
        """Compute ``winners`` with a Bloom filter, so most unique-key rows shuffle only their key.

        The rows are read more than once, so they should be staged.
        """
        key = self.table.key
        duplicate_keys = (
            self.valid.groupBy(*key).count().filter("count > 1").select(*key)
        )
        possible_duplicates = replace(
            self, rows=apply_bloom_filter(self.rows, duplicate_keys)
        )
        known_unique = replace(
            self,
            rows=apply_bloom_anti_filter(self.rows, duplicate_keys),
            repeats_keys=False,
        )
        return possible_duplicates.winners.union(known_unique.winners)

    def offer_to(self, target_df: DataFrame | None) -> DataFrame:
        """Return ``winners`` with an ``is_new`` flag for keys not yet in ``target_df``."""
        if target_df is None:
            return self.winners.selectExpr("*", "true AS is_new")
        key = list(self.table.key)
        existing_keys = prefilter_by_keys(
            target_df, self.rows.selectExpr(*key)
        ).selectExpr(*key, "false AS is_new")
        return self.winners.join(existing_keys, key, "left").fillna(True, ["is_new"])

    def skipped(self, flagged_df: DataFrame) -> DataFrame:
        """Report the ``reason`` each skipped row was not inserted, given ``offer_to``'s output.

        The reason is the failed check, once per invalid cell; ``duplicate`` if an earlier valid
        row has the same key; or ``already_stored``.
        """
        skipped_by_reason = {"already_stored": flagged_df.filter("NOT is_new")}
        if self.repeats_keys:
            skipped_by_reason["duplicate"] = positions_except(self.valid, flagged_df)
        key = ", ".join(self.table.key)
        report = find_violations(self.rows, self.checks).withColumnRenamed(
            "rule", "reason"
        )
        for reason, rows in skipped_by_reason.items():
            report = report.union(
                rows.selectExpr(*POSITION, f"'{key}'", f"'{reason}'", "NULL")
            )
        return report

    def _first_rows(self, columns: Sequence[str]) -> DataFrame:
        rows = self.valid.selectExpr(*columns, *POSITION)
        return first_per_key(rows, self.table.key) if self.repeats_keys else rows
