import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from palmares.llm import decontamination, jobs, jobs_sql
from palmares.llm.decontamination import Benchmark
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, ngram_size):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        n = min(ngram_size, len(item_words))
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams
        ):
            hit_positions.update(range(start + 1, start + n + 1))
            matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000])
def test_single_and_multi_pass_hits_match_brute_force(
    spark, as_on_a_cluster, broadcast_bytes
):
    rng = random.Random(3)

    def random_text(count):
        return "".join(
            rng.choice("aAbcéÉ7") + rng.choice(" _,\n\0") for _ in range(count)
        )

    items = [(n, random_text(size)) for n, size in enumerate([2, 3, 3, 4, 5, 9, 30])]
    items += [(7, None), (8, " ,"), (None, "lone"), (9, items[5][1]), items[4]]
    rows = list(
        enumerate(
            [None, "", "Lone!", *(random_text(rng.randint(1, 60)) for _ in range(120))]
        )
    )
    benchmark = Benchmark(spark.createDataFrame(items, ITEM_SCHEMA), 4, broadcast_bytes)
    report_df = decontamination.find_contamination(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), benchmark
    )
    assert_native_plan(report_df)
    for row, (_, document) in zip(
        report_df.orderBy("doc_id").collect(), rows, strict=True
    ):
        hit_positions = [
            pos for span in row.spans for pos in range(span.first, span.last + 1)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            document, items, 4
        )
        assert row.n_hit == len(hit_positions)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: original_hash(value) % 2)
    benchmark = Benchmark(spark.createDataFrame([(1, "x y z")], ITEM_SCHEMA))
    df = spark.createDataFrame(
        [(1, generate_text(200, 0)), (2, "w x y z")], DOCUMENT_SCHEMA
    )
    report_df = decontamination.find_contamination(df, benchmark)
    assert sorted(report_df.select("doc_id", "n_hit").collect()) == [(1, 0), (2, 3)]


def test_drop_and_redact_handle_edge_cases(spark, as_on_a_cluster):
    benchmark = Benchmark(
        spark.createDataFrame([(1, "one two three four")], ITEM_SCHEMA), 3
    )
    padding = "filler " * 300_000
    cases = [
        (1, "  Keep: ONE, two; three four. This too", "  Keep: … This too"),
        (1, "one two and three", "one two and three"),
        *[(None, "one one two three two three", "one … two three")] * 2,
        (None, None, None),
        (2, "", ""),
        (3, padding + "two three four", padding + "… "),
    ]
    df = spark.createDataFrame(cases, f"{DOCUMENT_SCHEMA}, expected string")
    df = with_conflicting_columns(df, "key", "_key", "spans", "words", "first")
    redacted_df = decontamination.redact_contaminated(df, benchmark)
    clean_df = decontamination.drop_contaminated(df, benchmark)
    assert redacted_df.columns == clean_df.columns == df.columns
    assert [row.text == row.expected for row in redacted_df.collect()] == [True] * len(
        cases
    )
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "",
        "None",
        "one two and three",
    ]
    assert decontamination.find_contamination(df, benchmark).count() == len(cases) - 1


def test_empty_tables(spark):
    documents_df = spark.createDataFrame([(1, "a b")], DOCUMENT_SCHEMA)
    items_df = documents_df.toDF("item_id", "text")
    assert (
        decontamination.drop_contaminated(
            documents_df, Benchmark(items_df.limit(0))
        ).count()
        == 1
    )
    assert (
        decontamination.find_contamination(
            documents_df.limit(0), Benchmark(items_df)
        ).count()
        == 0
    )


def test_report_matches_reference_sql(spark, larger_sample_dir):
    report_df = jobs.find_benchmark_leaks(spark, larger_sample_dir)
    assert report_df.filter("contaminated").count() > 0
    assert_matches_sql(report_df, larger_sample_dir, jobs_sql.FIND_BENCHMARK_LEAKS)
