"""Insert-or-ignore with multiple unique keys, equivalent to inserting rows sequentially.

Deduplicating one key at a time is incorrect, because an ignored row must not block later rows:
given (1, a), (2, a) and (2, b), the first and third are inserted. A row's outcome can depend on a
chain of earlier rows.

Joins resolve most rows: a row that is first on every key is inserted, and rows that conflict with
it are ignored. This repeats as long as it at least halves the pending rows. The remaining rows form
long dependency chains. They are sorted into fixed-size range partitions, and each task scans its
partition in order, resolving every row that doesn't depend on a pending row in an earlier
partition. The first partition is always fully resolved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join_all
from palmares.operators.ordering import SLOT, with_monotonic_ids
from palmares.sources.scratch import stage, stage_result

INSERTED = "inserted"


def insert_in_order(
    rows: DataFrame,
    unique_keys: Mapping[str, Sequence[str]],
    order: Sequence[str],
    range_rows: int = 250_000,
) -> DataFrame:
    """Add an ``outcome`` to every row: ``inserted``, or the name of the unique key it violates.

    ``unique_keys`` maps a name to the key's columns, which must not be null. A row that conflicts
    with earlier inserted rows on several keys is reported under the first of them. ``range_rows``
    is the approximate maximum number of rows a task scans sequentially. It bounds memory use and
    doesn't affect the result.
    """
    indexed_df = stage(with_monotonic_ids(rows.orderBy(*order)))
    inserted_ids = stage_result(
        rows.sparkSession,
        lambda: _find_inserted_row_ids(indexed_df, unique_keys.values(), range_rows),
    )
    inserted_df = indexed_df.join(inserted_ids, SLOT, "left_semi")
    key_lookups, conflicts = [], []
    for index, (name, columns) in enumerate(unique_keys.items()):
        inserted_id_column = f"_holder_{index}"
        key_lookups.append(
            (inserted_df.select(*columns, col(SLOT).alias(inserted_id_column)), columns)
        )
        conflicts.append(when(col(inserted_id_column) < col(SLOT), name))
    outcome = coalesce(*conflicts, lit(INSERTED)).alias("outcome")
    return lookup_join_all(indexed_df, key_lookups).select(*rows.columns, outcome)


def _find_inserted_row_ids(
    rows: DataFrame, unique_keys: Iterable[Sequence[str]], range_rows: int
) -> DataFrame:
    keys = {
        f"_key_{index}": struct(*columns) for index, columns in enumerate(unique_keys)
    }
    pending_df = rows.withColumns(keys).select(SLOT, *keys)
    schema = ", ".join(
        [*(f"{name} bigint" for name in pending_df.columns), f"{INSERTED} boolean"]
    )
    is_first_on_all_keys = expr(" AND ".join(f"{key} = {SLOT}" for key in keys))
    num_pending = rows.count()
    use_sequential_scan = False
    inserted_id_dfs = [rows.select(SLOT).filter("false")]
    while num_pending:
        encoded_df = _encode_keys_by_first_row_id(pending_df, list(keys))
        if use_sequential_scan:
            partitioned_df = encoded_df.repartitionByRange(
                ceil(num_pending / range_rows), SLOT
            )
            flagged_df = stage(
                partitioned_df.sortWithinPartitions(SLOT).mapInArrow(
                    _walk_range, schema
                )
            )
        else:
            flagged_df = stage(
                encoded_df.withColumn(INSERTED, when(is_first_on_all_keys, True))
            )
        inserted_df = flagged_df.filter(INSERTED)
        inserted_id_dfs.append(inserted_df.select(SLOT))
        inserted_keys = [(inserted_df.select(key), key) for key in keys]
        unresolved_df = flagged_df.filter(isnull(INSERTED)).drop(INSERTED)
        pending_df = stage(lookup_join_all(unresolved_df, inserted_keys, "left_anti"))
        prev_num_pending = num_pending
        num_pending = pending_df.count()
        use_sequential_scan |= 2 * num_pending > prev_num_pending
    return union_all(inserted_id_dfs)


def _encode_keys_by_first_row_id(
    pending_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each key value with the ID of the first pending row that has it.

    This is a compact encoding, and tells a task whether the value occurs in an earlier partition.
    """
    first_id_lookups = [
        (pending_df.groupBy(key).agg(F.min(SLOT).alias(f"{key}_first")), key)
        for key in keys
    ]
    joined_df = lookup_join_all(pending_df, first_id_lookups, "inner")
    return joined_df.select(SLOT, *(col(f"{key}_first").alias(key) for key in keys))


def _walk_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag each row of a sorted partition as inserted (true), ignored (false) or pending (null)."""
    range_start = None
    inserted_keys: set[tuple[int, int]] = set()
    pending_keys: set[tuple[int, int]] = set()
    for batch in batches:
        inserted_flags = []
        for row_id, *first_row_ids in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            if range_start is None:
                range_start = row_id
            keys = list(enumerate(first_row_ids))
            if not inserted_keys.isdisjoint(keys):
                inserted_flags.append(False)
            elif min(first_row_ids) < range_start or not pending_keys.isdisjoint(keys):
                pending_keys.update(keys)
                inserted_flags.append(None)
            else:
                inserted_keys.update(keys)
                inserted_flags.append(True)
        yield batch.append_column(INSERTED, pa.array(inserted_flags, pa.bool_()))
