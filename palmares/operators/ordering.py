"""Order-dependent operators that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    when,
)

from palmares.model import POSITION
from palmares.operators.joins import lookup_join
from palmares.sources.scratch import stage

SLOT = "_slot"

# Spark's monotonic IDs store the row offset in this many low bits and the partition ID above them.
_PARTITION_SHIFT = 33
# A block of source positions spans this many bits of the row number, more than any workbook needs.
_BLOCK_BITS = 22
_MOST_BLOCKS_TO_BROADCAST = 500_000
# The block key avoids nulls, which never match in a join, and sorts a null src or row_no first.
_BLOCK = (
    "src IS NOT NULL AS _has_src",
    "coalesce(src, '') AS _src",
    "row_no IS NOT NULL AS _has_row_no",
    f"coalesce(shiftright(bigint(row_no), {_BLOCK_BITS}), 0) AS _block",
)


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = POSITION,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key, with optional ``aggregates`` over all rows of that key.

    ``order`` must be unique within a key. Partial aggregation keeps one row per key in each task,
    so hot keys cost no more than others. Null keys are treated as equal.
    """
    struct_fields = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    first_row = expr(f"min(struct({', '.join(struct_fields)})) AS _first")
    output_columns = (
        name if name in key else f"_first.{name}" for name in rows.columns
    )
    return (
        rows.groupBy(*key)
        .agg(first_row, *(column.alias(name) for name, column in aggregates.items()))
        .selectExpr(*output_columns, *aggregates)
    )


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], id_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``id_column``, sorted by ``order`` and starting at ``start``.

    The rows are range partitioned, sorted and staged, so the numbers stay stable even if an
    executor is lost later.
    """
    return to_consecutive_ids(
        stage(with_monotonic_ids(rows.orderBy(*order))), id_column, start
    )


def number_rows_excluding(
    rows: DataFrame,
    order: Sequence[str],
    id_column: str,
    start: int,
    used_ids: DataFrame,
) -> DataFrame:
    """Number rows like ``number_rows``, skipping the IDs in the single-column ``used_ids``.

    A used ID with ``n`` free IDs below it sorts just before the row with zero-based rank ``n``.
    Sorting and numbering the union of the two therefore avoids a join.
    """
    used_ids = stage(used_ids.toDF("_taken").filter(col("_taken") >= start).distinct())
    if used_ids.isEmpty():
        return number_rows(rows, order, id_column, start)
    gaps_df = number_rows(used_ids, ["_taken"], id_column, start)
    gaps_df = gaps_df.selectExpr("_taken", f"_taken - {id_column} AS _rank")
    merged_df = number_rows(rows, order, "_rank", 0).unionByName(
        gaps_df, allowMissingColumns=True
    )
    numbered_df = number_rows(
        merged_df, ["_rank", asc_nulls_last("_taken")], id_column, start
    )
    return numbered_df.filter("_taken IS NULL").select(*rows.columns, id_column)


def with_monotonic_ids(sorted_df: DataFrame) -> DataFrame:
    """Add IDs that increase in row order, with gaps between partitions."""
    return sorted_df.withColumn(SLOT, monotonically_increasing_id())


def to_consecutive_ids(
    indexed_df: DataFrame, id_column: str, start: int = 1
) -> DataFrame:
    """Convert the monotonic IDs of a staged or checkpointed DataFrame to consecutive IDs.

    Only one row count per sort partition is collected to the driver.
    """
    partition_id = shiftright(SLOT, _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    start_ids = ", ".join(
        f"{start_id}L" for start_id in accumulate(preceding_sizes, initial=start)
    )
    row_offset = col(SLOT).bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    return indexed_df.withColumn(
        id_column, get(expr(f"array({start_ids})"), partition_id) + row_offset
    ).drop(SLOT)


class PositionEncoder:
    """Encodes source positions as order-preserving integers below 2**60.

    An integer is much cheaper to shuffle and compare than a workbook name and a row number.
    """

    def __init__(self, rows: DataFrame):
        blocks = rows.selectExpr(*_BLOCK).distinct()
        self._key = blocks.columns
        self._blocks = number_rows(blocks, self._key, "_block_no", 0)
        self._are_few = self._blocks.count() <= _MOST_BLOCKS_TO_BROADCAST

    def encode(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Replace the source position columns with their encoded value in ``output_column``."""
        row_offset = expr(f"coalesce(pmod(row_no, {1 << _BLOCK_BITS}), 0)")
        encoded = shiftleft("_block_no", _BLOCK_BITS) + row_offset
        with_block_no = self._with_blocks(rows.selectExpr("*", *_BLOCK), self._key)
        return with_block_no.select(*rows.columns, encoded.alias(output_column)).drop(
            *POSITION
        )

    def decode(self, rows: DataFrame, encoded: Column) -> DataFrame:
        """Restore the source position columns from ``encoded``."""
        with_block_no = rows.withColumn("_block_no", shiftright(encoded, _BLOCK_BITS))
        row_no = shiftleft("_block", _BLOCK_BITS) + pmod(encoded, lit(1 << _BLOCK_BITS))
        return self._with_blocks(with_block_no, ["_block_no"]).select(
            *rows.columns,
            when(col("_has_src"), col("_src")).alias("src"),
            when(col("_has_row_no"), row_no).alias("row_no"),
        )

    def _with_blocks(self, rows: DataFrame, on: list[str]) -> DataFrame:
        if self._are_few:
            return rows.join(broadcast(self._blocks), on)
        return lookup_join(rows, self._blocks, on, "inner")


def positions_except(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the source positions that occur in ``rows`` but not in ``other``.

    Tasks pack 64 consecutive positions into one bitmap before the shuffle, so far less data is
    shuffled than in an anti join.
    """
    bitmask = "shiftleft(1L, CAST(row_no & 63 AS int))"
    block = "shiftright(row_no, 6) AS block"
    return (
        rows.selectExpr("src", block, f"{bitmask} AS seen", "0L AS kept")
        .union(other.selectExpr("src", block, "0L AS seen", f"{bitmask} AS kept"))
        .groupBy("src", "block")
        .agg(expr("bit_or(seen) & ~bit_or(kept) AS lost"))
        .filter("lost != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(lost, bit) = 1")
        .selectExpr("src", "shiftleft(block, 6) + bit AS row_no")
    )
