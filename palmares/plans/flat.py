"""Load a sheet as is into a single typed table whose only constraint is its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from palmares.model import POSITION, Sheet, Table
from palmares.operators.constraints import (
    Batch,
    fails_any_check,
    type_checks,
    required_checks,
    parse_rows,
)
from palmares.operators.ordering import positions_except


def build_flat_batch(raw_df: DataFrame, sheet: Sheet, key: Sequence[str]) -> Batch:
    """Build a batch with all columns of a sheet, keyed by ``key``.

    Only the first key column is required. The others are nullable and use null-safe equality,
    so an athlete without a team is loaded once.
    """
    checks = [*type_checks(*sheet.cells), *required_checks(key[0])]
    return Batch(
        parse_rows(raw_df, sheet.cells), Table(sheet.cells, tuple(key)), checks
    )


def find_rejected_rows(batch: Batch, loaded_df: DataFrame) -> DataFrame:
    """Return the position and ``outcome`` of each flat batch row missing from ``loaded_df``."""
    has_type_error = fails_any_check(type_checks(*batch.table.columns))
    invalid_df = batch.rows.filter(fails_any_check(batch.checks)).selectExpr(
        *POSITION, f"IF({has_type_error}, 'unreadable', 'missing_key') AS outcome"
    )
    return invalid_df.union(
        positions_except(batch.valid, loaded_df).selectExpr("*", "'duplicate'")
    )
