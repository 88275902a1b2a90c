"""Sharding by weighted rendezvous hashing.

Each record is assigned to the shard with the highest hash score for its key. A score depends only
on the key and the shard's id and weight (Schindelhauer and Schomaker, "Weighted distributed hash
tables", 2005). Adding a shard or raising its weight therefore only moves records into that shard,
and removing a shard or lowering its weight only moves records out of it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    floor,
    lit,
    log,
    regexp_extract,
    struct,
    xxhash64,
    zip_with,
)

from palmares.llm.columns import let, unique_column_name, hash_uniform
from palmares.llm.prefix_sums import BlockOrder, running_totals, tied_running_totals

# A mapping from shard id to weight, or a count of equally weighted shards with ids from 0.
Shards = Mapping[int, float] | int

_ROWS_PER_BLOCK = 2**16


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for ``key``, chosen with probability proportional to shard weight.

    Keys are cast to strings before hashing, so their type doesn't matter. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    active_weights = {
        shard: float(weight) for shard, weight in weights.items() if weight
    }

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            return struct(
                weight / -log(hash_uniform(key_hash, shard)), shard.alias("shard")
            )

        scores = zip_with(
            lit(list(active_weights)), lit(list(active_weights.values())), score_shard
        )
        return array_max(scores)["shard"]

    return let(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, key_col: str, shards: Shards, order: BlockOrder | None = None
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its 0-based row number within the shard.

    Slots follow ``order``, which defaults to a pseudorandom order by key. Records with the same
    key, including null, get the same shard and distinct slots. Numbering is spread across tasks
    regardless of shard size or key skew. A custom ``order`` must keep its own blocks small.
    """
    totals_fn = running_totals if order else tied_running_totals
    order = order or BlockOrder.shuffled(df.sparkSession, key_col)
    sort_key_col = unique_column_name(df, "place")
    sums_col = unique_column_name(df, "sums")
    # Capture the sort key first, in case it references a ``shard`` column that gets overwritten.
    sort_key = struct(order.block.alias("block"), struct(*order.within).alias("within"))
    sharded_df = df.withColumns(
        {sort_key_col: sort_key, "shard": shard_for_key(col(key_col), shards)}
    )
    order = BlockOrder(col(sort_key_col)["block"], [col(sort_key_col)["within"]])
    return (
        totals_fn(sharded_df, sums_col, "shard", order, {"records": lit(1)})
        .withColumn("slot", col(f"{sums_col}.before.records"))
        .drop(sort_key_col, sums_col)
    )


def infer_write_order(df: DataFrame) -> BlockOrder | None:
    """Return the order in which Spark wrote the Parquet files ``df`` scans, or None without any.

    Assigning slots in this order preserves the curriculum order within every shard.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return None
    file_name = metadata["file_name"]
    row_index = metadata["row_index"]
    partition_id = regexp_extract(file_name, r"^part-(\d{1,18})", 1).try_cast("long")
    return BlockOrder(
        struct(partition_id, file_name, floor(row_index / _ROWS_PER_BLOCK)), [row_index]
    )


def plan_moves(
    df: DataFrame, key_col: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the records that resharding would move, with ``from_shard`` and ``to_shard``."""
    assignments = {
        "from_shard": shard_for_key(col(key_col), old_shards),
        "to_shard": shard_for_key(col(key_col), new_shards),
    }
    return df.withColumns(assignments).filter("from_shard != to_shard")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write sharded records as Parquet to a new ``path``, partitioned by shard.

    Each file holds a sorted range of slots. Returns the manifest: ``shard``, ``file``,
    ``first_slot`` and ``n_records``.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema("slot long, shard int").parquet(
        path
    )
    return written_df.groupBy("shard", col("_metadata.file_path").alias("file")).agg(
        F.min("slot").alias("first_slot"), count("*").alias("n_records")
    )
