"""Single-pass heavy hitter detection in fixed memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

_MERGE_GROUPS = 512


def heavy_hitters(frame: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find the values of ``column`` that make up at least ``1 / one_in`` of its non-null rows.

    Returns ``column``, ``n_rows`` and ``total_rows``, in at most ``2 * one_in`` rows, with no false
    negatives. ``n_rows`` never underestimates, and overestimates by less than a third of the
    threshold, so values within that margin below the threshold may also be returned.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    task has to read them all.
    """
    max_tracked = 8 * one_in
    total_rows = F.sum("total_rows").alias("total_rows")
    sketch = expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {2 * one_in})"
    )
    return (
        frame.filter(col(column).isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch, count("*").alias("total_rows"))
        # Spark can't combine zero sketches. Grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), total_rows)
        .select(inline("top").alias(column, "n_rows"), "total_rows")
        .filter(col("n_rows") * one_in >= col("total_rows"))
    )
