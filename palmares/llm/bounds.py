"""Size limits for broadcast joins and training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, try_divide

from palmares.llm.columns import unique_column_name, hash_uniform
from palmares.operators.frames import estimated_bytes
from palmares.sources.scratch import stage

# These limits keep a broadcast join's hash table under 100 MB.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_FILE_BYTES = 16 * 2**20

_OVERSAMPLING = 2.0


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a staged DataFrame is small enough; otherwise let the join shuffle."""
    within_byte_limit = estimated_bytes(staged_df) <= MAX_BROADCAST_FILE_BYTES
    return (
        broadcast(staged_df)
        if within_byte_limit and staged_df.count() <= MAX_BROADCAST_ROWS
        else staged_df
    )


def sample_per_class(
    rows: DataFrame, label: Column, budget: int, cost: Column | None = None
) -> DataFrame:
    """Sample distinct rows per non-null ``label`` by hash until their cost reaches ``budget``.

    ``cost`` defaults to 1 per row, and only the last sampled row can exceed the budget. Every
    class keeps at least one row. Rows are prefiltered during the scan, so about twice the
    budget is shuffled regardless of class size.
    """
    cost = lit(1) if cost is None else cost
    class_col, cutoff_col, prior_cost_col = (
        unique_column_name(rows, base_name)
        for base_name in ("class", "cutoff", "spent")
    )
    sample_key = hash_uniform(*rows.columns)
    labelled = rows.withColumn(class_col, label).filter(col(class_col).isNotNull())
    fraction = try_divide(lit(_OVERSAMPLING * budget), F.sum(cost))
    cutoffs = stage(
        labelled.groupBy(class_col).agg(
            greatest(fraction, F.min(sample_key)).alias(cutoff_col)
        )
    )
    cumulative_window = (
        Window.partitionBy(class_col)
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        labelled.join(broadcast_if_small(cutoffs), class_col)
        .filter(sample_key <= col(cutoff_col))
        .distinct()
        .withColumn(prior_cost_col, F.sum(cost).over(cumulative_window) - cost)
        .filter(col(prior_cost_col) < budget)
        .drop(class_col, cutoff_col, prior_cost_col)
    )
