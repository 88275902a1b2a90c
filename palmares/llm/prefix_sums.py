"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)

from palmares.llm.columns import unique_column_name, hash_uniform
from palmares.operators.joins import shuffle_partitions
from palmares.operators.ordering import SLOT, number_rows
from palmares.sources.scratch import stage

_BLOCKS_PER_TASK = 8
# A block of up to this many rows is never worth splitting.
_SMALL_BLOCK_ROWS = 4096
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class BlockOrder:
    """A row ordering split into task-sized blocks. Rows sort by ``block``, then by ``within``."""

    block: Column
    within: Sequence[Column | str]

    @classmethod
    def shuffled(
        cls, spark: SparkSession, *columns: Column | str, seed: int = 0
    ) -> BlockOrder:
        """Build a pseudorandom order from ``columns`` and ``seed``, independent of cluster size."""
        uniform_hash = hash_uniform(lit(f"order {seed}"), *columns)
        return cls(
            floor(uniform_hash * shuffle_partitions(spark) * _BLOCKS_PER_TASK),
            [uniform_hash, *columns],
        )


def running_totals(
    rows: DataFrame,
    into: str,
    group: str,
    order: BlockOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a struct column ``into`` with the sums of ``amounts`` within each ``group``.

    The ``before`` field holds the exclusive prefix sums and ``total`` holds the group totals.
    No task has to process a whole group: rows are summed within their block, and the sum across
    blocks uses only one row per block. Null is treated as a regular group.

    ``rows`` is scanned twice; the first scan prunes the pass-through columns.
    """
    block_key_col = unique_column_name(rows, "cell")
    offsets_col = unique_column_name(rows, "offsets")
    rows = rows.withColumn(
        block_key_col, struct(col(group).alias("owner"), order.block.alias("block"))
    )
    group_window = Window.partitionBy(f"{block_key_col}.owner")
    preceding_blocks = group_window.orderBy(f"{block_key_col}.block").rowsBetween(
        *_PRECEDING_ROWS
    )
    preceding_rows = (
        Window.partitionBy(block_key_col)
        .orderBy(*order.within)
        .rowsBetween(*_PRECEDING_ROWS)
    )

    block_sums_df = rows.groupBy(block_key_col).agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    cross_block_sums = (
        struct(*(F.sum(name).over(window).alias(name) for name in amounts)).alias(field)
        for field, window in (("before", preceding_blocks), ("total", group_window))
    )

    def build_prefix_sum(name: str) -> Column:
        in_block_sum = coalesce(F.sum(amounts[name]).over(preceding_rows), lit(0))
        return (coalesce(f"{offsets_col}.before.{name}", lit(0)) + in_block_sum).alias(
            name
        )

    sums = struct(
        struct(*map(build_prefix_sum, amounts)).alias("before"),
        col(f"{offsets_col}.total").alias("total"),
    )
    return (
        rows.join(
            block_sums_df.select(
                block_key_col, struct(*cross_block_sums).alias(offsets_col)
            ),
            block_key_col,
        )
        .withColumn(into, sums)
        .drop(block_key_col, offsets_col)
    )


def tied_running_totals(
    rows: DataFrame,
    into: str,
    group: str,
    order: BlockOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for an ordering whose block sizes may be skewed.

    Block sizes are checked first. If one exceeds a task's share of the rows, a range sort ranks all
    rows in the same order and the ranks are bucketed into even blocks. The sums are unchanged.
    """
    block_sizes_df = rows.groupBy(struct(group, order.block).alias("cell")).count()
    max_block_rows, total_rows = (
        n or 0 for n in block_sizes_df.agg(F.max("count"), F.sum("count")).first()
    )
    if max_block_rows <= max(
        _SMALL_BLOCK_ROWS, total_rows / shuffle_partitions(rows.sparkSession)
    ):
        return running_totals(rows, into, group, order, amounts)

    rank_col = unique_column_name(rows, "rank")
    slot_backup_col = unique_column_name(rows, "set_aside")
    # The sort needs a tiebreaker to split duplicates. Staging keeps the ids stable across retries.
    with_ids_df = stage(rows.withColumn(rank_col, monotonically_increasing_id()))
    sort_key = [group, order.block, *order.within, rank_col]
    ranked_df = number_rows(
        with_ids_df.withColumnRenamed(SLOT, slot_backup_col), sort_key, rank_col
    )
    ranked_df = ranked_df.withColumnRenamed(slot_backup_col, SLOT)
    rank_order = BlockOrder(floor(col(rank_col) / _SMALL_BLOCK_ROWS), [rank_col])
    return running_totals(ranked_df, into, group, rank_order, amounts).drop(rank_col)


def small_group_totals(
    rows: DataFrame,
    into: str,
    group: str,
    order: BlockOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for groups that fit in a task. Output is partitioned by group."""
    group_window = Window.partitionBy(group)
    preceding_rows = group_window.orderBy(order.block, *order.within).rowsBetween(
        *_PRECEDING_ROWS
    )

    def sum_over(window: WindowSpec) -> Column:
        totals = (
            coalesce(F.sum(value).over(window), lit(0)) for value in amounts.values()
        )
        return struct(*(total.alias(name) for name, total in zip(amounts, totals)))

    sums = struct(
        sum_over(preceding_rows).alias("before"), sum_over(group_window).alias("total")
    )
    return rows.withColumn(into, sums)
