"""Equi-joins that use salting to handle data skew from hot or null keys.

If Spark estimates one side to be under the broadcast threshold, skew is harmless and the join isn't
salted. Otherwise one pass detects the hot keys. The rows of each hot key are distributed across
several salt buckets, and the other side's rows for that key are replicated to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from palmares.operators.frames import estimated_bytes
from palmares.operators.sketches import heavy_hitters
from palmares.sources.scratch import stage

JoinKey = str | Sequence[str]

SALT_COLUMN = "_lane"

# Keys and salt buckets are hash partitioned, so several large ones can land in the same task. A key
# is therefore hot at one eighth of a task's rows, and a salt bucket is smaller still. Keys rarer
# than one row in 10,000 are left to adaptive query execution, which bounds the number of hot keys.
_HOT_KEYS_PER_TASK = 8
_SALT_BUCKETS_PER_TASK = 32
_HOT_KEY_MAX_ONE_IN = 10_000
# Minimum table-to-keys size ratio at which prefiltering is worth an extra pass over the keys.
_PREFILTER_MIN_SIZE_RATIO = 10
# The Bloom filter has at most 2**20 64-bit words. Its false positive rate is 0.5% at two million
# keys and 20% at twenty million, with diminishing benefit beyond that.
_BLOOM_WORD_INDEX_BITS = 20

_hot_key_search_enabled: ContextVar[bool] = ContextVar(
    "searching_hot_keys", default=True
)


@contextmanager
def without_hot_key_search() -> Iterator[None]:
    """Disable hot key detection so joins are built without a scan. Only null keys are salted."""
    token = _hot_key_search_enabled.set(False)
    try:
        yield
    finally:
        _hot_key_search_enabled.reset(token)


def shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``frame`` is within the broadcast threshold."""
    return estimated_bytes(frame) <= max(_broadcast_threshold(frame.sparkSession), 0)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key. ``lanes`` maps each value's hash to its salt bucket count.

    ``hash`` is the SQL expression that hashes the key. It casts to fixed types so that both sides
    of a join produce the same hash even if, for example, one has integers and the other bigints.
    """

    columns: Sequence[str]
    hash: str
    lanes: Mapping[int, int]

    @classmethod
    def find(cls, frame: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
        """Detect the hot values of each of ``keys`` in a single pass over ``frame``."""
        hash_exprs = []
        for index, key in enumerate(keys):
            cast_exprs = (
                f"try_cast({name} AS {dtype})"
                for name, dtype in frame.select(*key).dtypes
            )
            hash_exprs.append(f"xxhash64({index}, {', '.join(cast_exprs)})")
        if not _hot_key_search_enabled.get():
            return [cls(key, sql, {}) for key, sql in zip(keys, hash_exprs)]
        values = ", ".join(
            f"IF({_any_null_sql(key)}, NULL, {sql})"
            for key, sql in zip(keys, hash_exprs)
        )
        # Each row is counted once per join key, so scale the task count to match.
        num_tasks = shuffle_partitions(frame.sparkSession) * len(keys)
        hot_values = heavy_hitters(
            frame.selectExpr(f"stack({len(keys)}, {values}) AS value"),
            "value",
            one_in=min(num_tasks * _HOT_KEYS_PER_TASK, _HOT_KEY_MAX_ONE_IN * len(keys)),
        ).collect()
        bucket_counts = {
            value: ceil(n / total * num_tasks * _SALT_BUCKETS_PER_TASK)
            for value, n, total in hot_values
        }
        return [cls(key, sql, bucket_counts) for key, sql in zip(keys, hash_exprs)]

    def deal(
        self,
        frame: DataFrame,
        salt_column: str = SALT_COLUMN,
        hash_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Assign each row to one salt bucket. Null keys never match, so they can take any salt.

        The salt is derived from the row's values, so it is deterministic across task retries. Rows
        with equal ``hash_columns`` (all columns by default) share a bucket.
        """
        row_hash = xxhash64(lit(salt_column), *(hash_columns or frame.columns))
        has_null_key = expr(_any_null_sql(self.columns))
        num_buckets = self._lane_count()
        return frame.withColumn(
            salt_column,
            when(has_null_key, row_hash)
            .when(num_buckets > 1, pmod(row_hash, num_buckets))
            .otherwise(0),
        )

    def copy(self, frame: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return frame.withColumn(
            salt_column, explode(sequence(lit(0), self._lane_count() - 1))
        )

    def is_dealt(self) -> Column:
        """Return a predicate for rows whose key is salted across multiple buckets."""
        return expr(_any_null_sql(self.columns)) | (self._lane_count() > 1)

    def _lane_count(self) -> Column:
        if not self.lanes:
            return lit(1).cast("bigint")
        hot_hashes = ", ".join(f"{value}L" for value in self.lanes)
        map_entries = ", ".join(
            f"{value}L, {count}L" for value, count in self.lanes.items()
        )
        return expr(
            f"IF({self.hash} IN ({hot_hashes}), map({map_entries})[{self.hash}], 1L)"
        )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: JoinKey,
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. Rows of ``facts`` should be distinct, since
    identical rows share a salt bucket. If ``facts`` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as ``keys_like`` to use for hot key detection. This
    affects only partition balance, never the result.
    """
    return lookup_join_all(facts, [(table, on)], how, keys_like=keys_like)


def lookup_join_all(
    facts: DataFrame,
    tables: Iterable[tuple[DataFrame, JoinKey]],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    stage_facts: bool = False,
) -> DataFrame:
    """Apply ``lookup_join`` to each table on its join key, detecting all hot keys in one pass.

    Set ``stage_facts`` when ``facts`` is expensive and no cheaper DataFrame has its keys. If hot
    key detection is needed, ``facts`` is then staged first so that it is computed only once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    small_tables, large_tables = [], []
    for table, on in tables:
        (small_tables if is_broadcastable(table) else large_tables).append(
            (table, _columns(on))
        )

    def join_small_tables(rows: DataFrame) -> DataFrame:
        for table, on in small_tables:
            rows = rows.join(table, on, how)
        return rows

    def join_large_tables(rows: DataFrame) -> DataFrame:
        hot_keys_per_table = HotKeys.find(
            facts if keys_like is None else keys_like, *(on for _, on in large_tables)
        )
        for (table, on), hot_keys in zip(large_tables, hot_keys_per_table):
            rows = (
                hot_keys.deal(rows)
                .join(hot_keys.copy(table), [*on, SALT_COLUMN], how)
                .drop(SALT_COLUMN)
            )
        return rows

    if not large_tables or is_broadcastable(facts):
        # Spark can't broadcast a join's preserved side, so prefilter large tables before shuffling.
        small_tables += [
            (table.join(facts.select(*on), on, "left_semi"), on)
            for table, on in large_tables
        ]
        return join_small_tables(facts)
    if stage_facts:
        facts = stage(facts)
    # To shuffle less data, join small tables first if they can filter rows out, and last otherwise.
    return (
        join_small_tables(join_large_tables(facts))
        if how == "left"
        else join_large_tables(join_small_tables(facts))
    )


def selective_lookup_join(
    facts: DataFrame, table: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` with few matches, using a Bloom filter so most facts skip the shuffle.

    Both sides are read more than once, so they should be scans or staged.
    """
    if is_broadcastable(table) or not _should_use_bloom_filter(facts):
        return lookup_join(facts, table, on, how)
    bloom_filter, might_match = _build_bloom_filter(facts, table.select(*_columns(on)))
    joined_df = lookup_join(
        facts.join(bloom_filter, might_match, "left_semi"), table, on, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        facts.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def sparse_lookup_join(
    facts: DataFrame,
    tables: Sequence[tuple[DataFrame, JoinKey]],
    sparse_column: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup_join_all`` where rows with a null ``sparse_column`` skip joins on it."""
    other_tables = [
        (table, on) for table, on in tables if sparse_column not in _columns(on)
    ]
    if all(
        is_broadcastable(table) for table, on in tables if sparse_column in _columns(on)
    ):
        return lookup_join_all(facts, tables, keys_like=keys_like)
    key_source = facts if keys_like is None else keys_like
    is_not_null = isnotnull(sparse_column)
    non_null_df = lookup_join_all(
        facts.filter(is_not_null), tables, keys_like=key_source.filter(is_not_null)
    )
    null_df = lookup_join_all(
        facts.filter(~is_not_null),
        other_tables,
        keys_like=key_source.filter(~is_not_null),
    )
    return non_null_df.unionByName(null_df, allowMissingColumns=True)


def aggregate_and_lookup(
    facts: DataFrame,
    group_by: Sequence[str],
    aggregates: Sequence[Column],
    table: DataFrame,
    on: JoinKey,
) -> DataFrame:
    """Aggregate ``facts`` and left join ``table`` on a subset of ``group_by``, in one shuffle.

    ``aggregates`` must keep their input column's name and support re-aggregation, as a minimum
    does. Rows with a hot or null key are pre-aggregated so that no task receives all rows of a
    large group.
    """
    if is_broadcastable(table):
        return (
            facts.groupBy(*group_by).agg(*aggregates).join(table, _columns(on), "left")
        )
    (hot_keys,), salted_key = HotKeys.find(facts, _columns(on)), [
        *_columns(on),
        SALT_COLUMN,
    ]
    preaggregated_df = (
        facts.filter(hot_keys.is_dealt()).groupBy(*group_by).agg(*aggregates)
    )
    salted_df = hot_keys.deal(
        facts.filter(~hot_keys.is_dealt()).unionByName(preaggregated_df),
        SALT_COLUMN,
        group_by,
    )
    partitioned_df = salted_df.repartition(
        shuffle_partitions(facts.sparkSession), *salted_key
    )
    return (
        partitioned_df.groupBy(*group_by, SALT_COLUMN)
        .agg(*aggregates)
        .join(hot_keys.copy(table), salted_key, "left")
        .drop(SALT_COLUMN)
    )


def join_many_to_many(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Inner join two possibly skewed sides. Keys hot on both are salted in two dimensions."""
    on = _columns(on)
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, on)
    (hot_left,), (hot_right,) = HotKeys.find(left, on), HotKeys.find(right, on)
    salt_columns = ["_left_lane", "_right_lane"]
    left = hot_right.copy(hot_left.deal(left, salt_columns[0]), salt_columns[1])
    right = hot_left.copy(hot_right.deal(right, salt_columns[1]), salt_columns[0])
    return left.join(right, on + salt_columns).drop(*salt_columns)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``table`` for a join, keeping at least the rows that match ``keys``.

    If the keys are much smaller than the table and broadcastable once deduplicated, unmatched rows
    are dropped during the scan. This avoids shuffling a whole table to join a small incoming batch.
    """
    if is_broadcastable(table) or estimated_bytes(
        table
    ) < _PREFILTER_MIN_SIZE_RATIO * estimated_bytes(keys):
        return table
    keys = stage(keys.distinct())
    return (
        table.join(keys, keys.columns, "left_semi") if is_broadcastable(keys) else table
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` during the scan, keeping all matches for ``keys`` plus false positives.

    Unlike ``prefilter_by_keys``, this is lazy and supports key sets too large to broadcast.
    """
    return (
        rows.join(*_build_bloom_filter(rows, keys), "left_semi")
        if _should_use_bloom_filter(rows)
        else rows
    )


def apply_bloom_anti_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the ``rows`` that ``apply_bloom_filter`` drops. None matches ``keys``."""
    return (
        rows.join(*_build_bloom_filter(rows, keys), "left_anti")
        if _should_use_bloom_filter(rows)
        else rows.limit(0)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether ``rows`` is large and the session allows broadcasting a Bloom filter."""
    return _broadcast_threshold(rows.sparkSession) >= 0 and not is_broadcastable(rows)


def _build_bloom_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a bounded-size Bloom filter table of ``keys`` and its join condition for ``rows``."""
    cast_exprs = (
        f"try_cast({name} AS {dtype})"
        for name, dtype in rows.select(*keys.columns).dtypes
    )
    key_hash = f"xxhash64({', '.join(cast_exprs)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_WORD_INDEX_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return broadcast(bloom_filter), expr(
        f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"
    )


def _columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _any_null_sql(key: Sequence[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in key)
