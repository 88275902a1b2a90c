import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from palmares.llm import jobs, simhash
from palmares.llm.simhash import SimHash
from palmares.session import temporary_settings
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


def reference_simhash(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hash_counts = Counter(
        xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in shingle_starts
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingle_starts)
    )


def reference_connected_components(num_nodes, edges):
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def find_pairs_within_distance(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é\xa0x \x1c y z\0 😀",
    ]
    texts += [f"{generate_text(50, 1)} " * 3_000 + f"{generate_text(50, 2)} " * 3_000]
    texts += ["a" + " " * 600_000 + "b"]
    df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    actual = [
        row[0] % 2**64
        for row in df.select(simhash.fingerprint("text", width)).collect()
    ]
    assert actual == [reference_simhash(text, width) for text in texts]


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(blocks=4, max_bucket=40),
        SimHash(max_distance=1, blocks=2, max_bucket=8),
    ],
)
def test_oversized_buckets_preserve_connected_components(
    spark, as_on_a_cluster, method
):
    rng, fingerprints = random.Random(5), set()
    for cluster_size, max_flips in [(900, 7), (60, 4), *[(4, 4)] * 80]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_flips)))
            )
    fingerprints = sorted(fingerprints)
    signed_hashes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed_hashes], "fingerprint long"
    )
    index = {value: i for i, value in enumerate(signed_hashes)}
    edges = [
        (index[a], index[b]) for a, b in simhash.link_fingerprints(df, method).collect()
    ]
    expected = reference_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, method.max_distance)
    )
    assert 100 < len(set(expected)) < len(fingerprints)
    assert reference_connected_components(len(fingerprints), edges) == expected


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_dense_cluster_components_do_not_depend_on_arrow_batch_size(spark, batch_rows):
    rng = np.random.default_rng(3)
    bit_weights = rng.normal(size=64) + 0.25 * rng.normal(size=(3_000, 64))
    signed_hashes = np.unique(np.packbits(bit_weights > 0, axis=1).view(np.int64))
    df = spark.createDataFrame(signed_hashes[:, None].tolist(), "fingerprint long")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        edges = np.searchsorted(
            signed_hashes, simhash.link_fingerprints(df).collect()
        ).tolist()
    expected = reference_connected_components(
        len(signed_hashes), find_pairs_within_distance(signed_hashes.view(np.uint64))
    )
    assert len(set(expected)) > 20 and max(Counter(expected).values()) > 1_000
    assert reference_connected_components(len(signed_hashes), edges) == expected


def test_components_match_reference_on_sample_with_edited_copies(
    spark, sample_dir, tmp_path
):
    original_df = jobs.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    edited_df = original_df.selectExpr("-1 - doc_id", "text || ' and an afterthought'")
    original_df.union(edited_df).write.parquet(str(tmp_path / "documents.parquet"))
    documents = sorted(original_df.union(edited_df).collect())
    fingerprints = [reference_simhash(row.text) for row in documents]
    roots = reference_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints)
    )
    assert len(set(roots)) < len(set(fingerprints))
    assert sorted(jobs.group_near_duplicates(spark, str(tmp_path)).collect()) == [
        (row.doc_id, f"{value:016x}", documents[root].doc_id)
        for row, value, root in zip(documents, fingerprints, roots)
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, as_on_a_cluster
):
    frequent_text, duplicate_text, null_id_text, unique_text = (
        generate_text(2_000, seed) for seed in range(4)
    )
    rows = [(n, frequent_text + " tail" * (n % 3)) for n in range(10, 310)] + [
        (None, frequent_text)
    ]
    rows += [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "_key", "fingerprint"
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [
            (10, frequent_text + " tail"),
            (1, duplicate_text),
            (1, unique_text),
            (None, null_id_text),
            (2, None),
        ]
    )
    groups = simhash.group_near_duplicates(df).collect()
    assert Counter(row.component_id for row in groups) == {10: 301, 1: 3, 2: 3, None: 1}
    assert simhash.drop_near_duplicates(df.limit(0)).collect() == []
