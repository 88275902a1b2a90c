import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from palmares.llm import jobs, quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    assert_no_shuffle,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "a ", "b\n", "A\t", "😀# ", "\n", " \n", "\xa0\x0b", "<|>\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 70))) for _ in range(300)]
    texts += [None, "", "a " * 5, "a " * 6, "a " * 6, "ab c d e f a bc d e f"]
    texts += [" ".join(map(str, [*range(150_000), *range(7)]))]
    df = spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA)
    metrics_df = quality.compute_text_metrics(
        with_conflicting_columns(df, "n_words", "_counts")
    )
    assert_native_plan(metrics_df)
    assert_no_shuffle(metrics_df)
    assert metrics_df.select(*COUNT_COLUMNS).collect() == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert metrics_df.select("_counts").first() == ("mine",)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(4)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "noise": 0.5}

    def simulate_votes(label):
        return [
            (label if rng.random() < a else -label) * (rng.random() < 0.8)
            for a in accuracy_values
        ]

    accuracy_values = accuracies.values()
    true_labels = rng.choices([quality.GOOD, quality.BAD], [3, 1], k=20_000)
    df = spark.createDataFrame(
        [(label, *simulate_votes(label)) for label in true_labels],
        ["truth", *accuracies],
    )
    model = quality.fit_label_model(df, {name: col(name) for name in accuracies})
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    rows = quality.score_quality(df, model).collect()
    assert [row.quality for row in rows] == pytest.approx(
        [model.posterior(r[1:6]) for r in rows]
    )
    posterior_accuracy = np.mean(
        [(row.quality >= 0.5) == (row.truth > 0) for row in rows]
    )
    baseline_accuracy = np.mean([(not row.objected) == (row.truth > 0) for row in rows])
    assert posterior_accuracy > 0.94 > 0.6 > baseline_accuracy


def test_label_model_handles_empty_input_and_uses_prior_for_null_votes(spark):
    metrics_df = quality.compute_text_metrics(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    )
    assert (
        quality.score_quality(metrics_df, quality.fit_label_model(metrics_df)).collect()
        == []
    )
    model = quality.fit_label_model(spark.range(3), {"silent": lit(None)})
    assert quality.score_quality(
        spark.range(1), model
    ).first().quality == pytest.approx(0.8)


def test_quality_filter_matches_labels_and_retains_clean_corpus(
    spark, larger_sample_dir
):
    labels_df = jobs.read_table(spark, larger_sample_dir, "labels").withColumnRenamed(
        "quality", "good"
    )
    rows = (
        jobs.judge_quality(spark, larger_sample_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert np.mean([row.kept for row in rows if row.good]) > 0.95
    assert (
        np.mean([row.kept for row in rows if not row.good and not row.base_failed])
        < 0.1
    )
    documents_df = jobs.read_table(spark, larger_sample_dir, "documents")
    clean_df = quality.compute_text_metrics(
        documents_df.join(labels_df.filter("good = 1"), "doc_id")
    )
    scored_rows = quality.score_quality(
        clean_df, quality.fit_label_model(clean_df)
    ).collect()
    assert np.mean([row.quality >= 0.5 for row in scored_rows]) > 0.98
