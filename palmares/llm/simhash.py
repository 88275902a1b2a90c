"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into blocks. Two fingerprints that differ in at most ``k`` bits differ in
at most ``k`` blocks, so they share a bucket keyed by the remaining blocks (Manku, Jain and Das
Sarma, "Detecting near-duplicates for web crawling", 2007). Candidate pairs are then verified by
Hamming distance within each bucket.

Exact duplicates add no cost, since only distinct fingerprints are bucketed. Oversized buckets are
split by applying the same principle to the bits that still vary within them, so no match is lost
and the number of fingerprints per bucket in a task is bounded. Each bucket emits only enough edges
to connect its matching members, rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from palmares.llm.bounds import broadcast_if_small
from palmares.llm.columns import let, null_to_empty, row_key, unique_column_name
from palmares.llm.pieces import chunk_text
from palmares.operators.components import connected_components, merge_components
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join
from palmares.sources.scratch import stage, stage_result

_BITS = 64
_HASH_SEED = 42
_BUCKET_KEYS = ["mask", "shared"]
_BATCHES_IN_MEMORY = 50


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``blocks`` and ``max_bucket`` affect only performance. Six blocks give each fingerprint 20 keys
    of about 32 bits, which keeps random collisions rare up to tens of billions of texts.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= _BITS:
            raise ValueError(
                "Shingles need a word, and there must be more blocks than bits apart"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "A bucket must have room for 2 ** max_distance fingerprints"
            )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle is treated as a single shingle, and a text that
    is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [_fingerprint(value.as_py(), shingle_words) for value in texts]
        return pa.array(values, pa.int64())

    return arrow_udf(fingerprint_batch, "long")(null_to_empty(text))


def group_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``documents``.

    ``component_id`` is the smallest id in the row's connected component. Rows with a null id are
    matched like any other; ``component_id`` is null only if every id in the component is null.
    """
    return _with_representatives(documents, method, id_column, text).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id.

    Null ids sort last and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Texts that are null or have no words are mutual duplicates.
    """
    key = unique_column_name(documents, "key")

    def find_duplicate_keys() -> DataFrame:
        return (
            _with_representatives(documents, method, id_column, text)
            .groupBy(
                col("key").alias(key), (col("key") == col("leader")).alias("leads")
            )
            .count()
            .filter("NOT leads OR count > 1")
        )

    duplicate_keys = stage_result(documents.sparkSession, find_duplicate_keys)
    keyed = documents.withColumn(key, row_key(id_column, text))
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select(key)), key, "left_anti"
    )
    repeated_representatives = duplicate_keys.filter("leads").select(key)
    if not repeated_representatives.isEmpty():
        repeated_rows = keyed.join(
            broadcast_if_small(repeated_representatives), key, "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates([key]))
    return deduplicated.drop(key)


def link_fingerprints(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each component of matching distinct fingerprints."""
    blocks = [
        sum(1 << bit for bit in range(n, _BITS, method.blocks))
        for n in range(method.blocks)
    ]
    masks = [
        sum(subset)
        for subset in combinations(blocks, method.blocks - method.max_distance)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    members = _assign_buckets(fingerprints, lit(signed_masks).cast("array<long>"))
    bounded_buckets = []
    while not (oversized := stage(_find_oversized_buckets(members, method))).isEmpty():
        bounded_buckets.append(
            lookup_join(members, oversized, _BUCKET_KEYS, "left_anti")
        )
        to_rebucket = lookup_join(members, oversized, _BUCKET_KEYS, "inner")
        members = stage(_assign_buckets(to_rebucket, col("finer_masks")).distinct())
    bounded_buckets.append(members)

    # A single integer key sorts fastest. A hash collision only verifies two buckets together.
    return (
        union_all(bounded_buckets)
        .select(xxhash64(*_BUCKET_KEYS).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_verify_buckets, max_distance=method.max_distance), "a long, b long"
        )
    )


def _with_representatives(
    documents: DataFrame, method: SimHash, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component representative key (``leader``)."""
    fingerprints = stage(
        documents.select(
            row_key(id_column, text).alias("key"),
            fingerprint(text, method.shingle_words).alias("fingerprint"),
        )
    )

    def select_representatives() -> DataFrame:
        min_key = F.min(struct(isnull("key.id"), "key")).alias("first")
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(min_key, count("*").alias("n"))
        )
        labels = connected_components(link_fingerprints(distinct, method))
        components = labels.select(col("node").alias("fingerprint"), "component")
        grouped = stage(
            distinct.join(components, "fingerprint", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives = grouped.groupBy("component").agg(
            F.min("first")["key"].alias("leader")
        )
        members = grouped.select("fingerprint", "component")
        return lookup_join(members, representatives, "component", "inner").drop(
            "component"
        )

    representatives = stage_result(documents.sparkSession, select_representatives)
    return lookup_join(fingerprints, representatives, "fingerprint").withColumn(
        "leader", coalesce("leader", "key")
    )


def _fingerprint(text: str, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for _, chunk in chunk_text(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int(
            np.uint64(xxh64_intdigest(b" ".join(words), _HASH_SEED)).view(np.int64)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Return one row per fingerprint and ``mask``, with the masked bits in ``shared``."""
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("shared", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(members: DataFrame, method: SimHash) -> DataFrame:
    """Return the buckets larger than ``max_bucket``, each with the ``finer_masks`` that split it.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` blocks.
    Each finer mask covers one of these blocks plus all the constant bits.
    """
    n_blocks = method.max_distance + 1
    varying = col("varying")
    all_bits = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )

    def build_masks(bits: Column) -> Column:
        def build_mask(block_index: Column) -> Column:
            block = F.filter(bits, lambda _, i: i % n_blocks == block_index)
            return aggregate(
                block, bitwise_not(varying), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return transform(lit(list(range(n_blocks))), build_mask)

    varying_bits = F.filter(all_bits, lambda bit: varying.bitwiseAND(bit) != 0)
    return (
        members.groupBy(_BUCKET_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) varying"),
        )
        .filter(col("n") > method.max_bucket)
        .select(*_BUCKET_KEYS, let(varying_bits, build_masks).alias("finer_masks"))
    )


def _verify_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in bounded chunks. Input rows must be sorted by ``bucket``.

    A chunk's last bucket may continue in the next chunk, so it is carried over and verified again.
    """
    carryover = np.empty((2, 0), np.int64)
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        rows = np.hstack(
            [carryover, [column.to_numpy() for column in pa.Table.from_batches(chunk)]]
        )
        buckets, members = rows
        sizes = np.diff(np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]))
        carryover = rows[:, -sizes[-1] :]
        sizes = np.repeat(sizes, sizes)
        largest_first = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]
        yield _build_component_edges(
            members[largest_first], sizes[largest_first], max_distance
        )


def _build_component_edges(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Connect each of ``members`` to the smallest fingerprint reachable through verified matches.

    Buckets must be contiguous and ordered largest first. Each iteration compares members ``offset``
    positions apart in all buckets that are large enough; a close pair that crosses a bucket
    boundary is still a valid match. A fingerprint gets one edge, however many buckets it is in.
    """
    nodes, node_indices = np.unique(members, return_inverse=True)
    offsets = np.arange(1, bucket_sizes.max(initial=0))
    bits = members.view(np.uint64)
    roots = np.arange(len(nodes))
    edges, n_buffered = [], 0
    for offset, stop in zip(offsets, np.searchsorted(-bucket_sizes, -offsets)):
        matches = np.flatnonzero(
            np.bitwise_count(bits[: stop - offset] ^ bits[offset:stop]) <= max_distance
        )
        edges.append(node_indices[np.array([matches, matches + offset])])
        n_buffered += len(matches)
        if n_buffered >= len(members) or offset == offsets[-1]:
            roots = merge_components(roots, np.hstack(edges))
            edges = []
            n_buffered = 0
    non_root = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[roots[non_root]], nodes[non_root]], names=["a", "b"])
