import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from palmares.llm import jobs, sharding
from palmares.session import temporary_settings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    with_conflicting_columns,
)

WEIGHTS = {0: 1, 3: 2, 7: 5.0, 9: 0}


def reference_shard(key, weights):
    key_hash = xxh64_intdigest(
        xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little"), 42
    )

    def score_shard(shard):
        bits = xxh64_intdigest(shard.to_bytes(4, "little"), key_hash) >> 12
        return weights[shard] / -math.log((bits + 0.5) / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_rendezvous_hashing_assigns_shards_in_proportion_to_weight(spark):
    sharded_df = sharding.assign_shards(spark.range(16_000), "id", WEIGHTS)
    assert_native_plan(sharded_df)
    rows = sharded_df.collect()
    assert all(row.shard == reference_shard(row.id, WEIGHTS) for row in rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert shard_sizes == pytest.approx({0: 2_000, 3: 4_000, 7: 10_000}, rel=0.06)
    assert_contiguous_slots(rows)


@pytest.mark.parametrize(
    ("change", "end", "share"),
    [
        ({9: 2}, "to_shard", 0.2),
        ({3: 0}, "from_shard", 0.25),
        ({0: 3}, "to_shard", 0.175),
    ],
)
def test_weight_change_causes_minimal_data_movement(spark, change, end, share):
    moves = sharding.plan_moves(
        spark.range(20_000), "id", WEIGHTS, WEIGHTS | change
    ).collect()
    assert {row[end] for row in moves} == set(change)
    assert len(moves) / 20_000 == pytest.approx(share, abs=0.01)


def test_slots_do_not_depend_on_partitioning(spark):
    expected = sorted(sharding.assign_shards(spark.range(500), "id", 3).collect())
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        actual_df = sharding.assign_shards(spark.range(500).repartition(3), "id", 3)
        assert sorted(actual_df.collect()) == expected


def test_null_and_duplicate_keys_share_shard_with_distinct_slots(
    spark, as_on_a_cluster
):
    rows = [
        (None, None),
        (None, ""),
        (1, "a" * 2_000_000),
        (1, "b"),
        (2, "c"),
        (2, "c"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "shard", "slot", "_sums"
    )
    actual = sharding.assign_shards(df, "doc_id", 4).collect()
    assert (
        len(actual) == 6
        and len({(row.doc_id, row.shard, row._sums) for row in actual}) == 3
    )
    assert_contiguous_slots(actual)
    assert sharding.assign_shards(df.limit(0), "doc_id", 4).collect() == []


def test_skewed_key_preserves_order_of_other_keys(spark, as_on_a_cluster):
    def collect_keys_in_slot_order(df):
        rows = sharding.assign_shards(df, "id", 3).orderBy("shard", "slot").collect()
        assert len(rows) == df.count()
        assert_contiguous_slots(rows)
        return list(dict.fromkeys((row.id, row._slot) for row in rows))

    uniform_df = spark.range(2_000)
    skewed_df = uniform_df.union(spark.range(9_000).selectExpr("5L"))
    uniform_df, skewed_df = (
        with_conflicting_columns(df, "_slot", "count") for df in (uniform_df, skewed_df)
    )
    assert collect_keys_in_slot_order(skewed_df) == collect_keys_in_slot_order(
        uniform_df
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key(lit(1), shards)


def test_written_shards_preserve_source_order(spark, tmp_path):
    assert sharding.infer_write_order(spark.range(3)) is None
    spark.range(3_000, numPartitions=12).write.parquet(str(tmp_path / "ordered"))
    source_df = spark.read.parquet(str(tmp_path / "ordered"))
    sharded_df = sharding.assign_shards(
        source_df, "id", 4, sharding.infer_write_order(source_df)
    )
    assert sharded_df.columns == ["id", "shard", "slot"]
    manifest_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    ids_by_shard = defaultdict(list)
    for entry in manifest_df.orderBy("first_slot").collect():
        assert entry.first_slot == len(ids_by_shard[entry.shard])
        ids_by_shard[entry.shard] += [
            row.id for row in spark.read.parquet(entry.file).collect()
        ]
    assert sum(map(len, ids_by_shard.values())) == 3_000
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())


def test_shard_documents_includes_every_document(spark, sample_dir):
    documents_df = jobs.read_table(spark, sample_dir, "documents")
    rows = (
        jobs.shard_documents(spark, sample_dir).join(documents_df, "doc_id").collect()
    )
    assert len(rows) == documents_df.count()
    assert_contiguous_slots(rows)
    for row in rows:
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, jobs.SHARD_COUNT)
