"""Utilities for creating and combining DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def small_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return small_frame(spark, [], schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within a ``with`` block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is based on file sizes."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def needs_shuffle(frame: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle, which each consumer would repeat."""
    return bool(
        re.search(r"\bExchange ", frame._jdf.queryExecution().executedPlan().toString())
    )


def repartition_small_scan(scan: DataFrame, *partition_by: Column | str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Spark's minimum split size is a few megabytes, which can hold a million cells when compressed.
    Larger inputs already have enough splits and aren't shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(scan)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        scan.repartition(num_tasks, *partition_by)
        if num_tasks >= 4 * num_splits
        else scan
    )
