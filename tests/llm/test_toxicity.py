import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from palmares.llm import jobs, toxicity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_no_shuffle,
    generate_text,
    generate_words,
    with_conflicting_columns,
)

# Synthetic toxic terms.
INSULTS = ["zork", "grublet", "fnördy"]
EXAMPLE_SCHEMA = "toxic int, text string"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_words(100, seed)
    for i in rng.sample(range(0, 100, 2), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, generate_toxic_text(n)) for n in range(60)]
    rows += [(0, generate_text(100, n)) for n in range(60, 400)]
    rows += [(1, f"{generate_toxic_text(0)} bystander {n}") for n in range(50)]
    rows += [(None, "zork"), (1, None), (0, ""), (7, "zork")]
    return toxicity.fit_toxicity(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


def collect_toxicity_scores(spark, model, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    return toxicity.score_toxicity(df, model).collect()


def test_lexicon_contains_only_toxic_terms_despite_near_duplicate_examples(model):
    assert set(model.lexicon.log_odds) == {*INSULTS, "grubl*", "fnörd*"}
    assert -0.1 < model.lexicon.background < 0


def test_finds_all_toxic_passage_offsets_in_long_text(spark, model):
    passages = ["Zork, you GRUBLETS", "fnördy ka lo zork", "grublet mi fnördy nu zork"]
    text = "😀 " + "".join(
        f"{generate_text(60_000, 1)} {passage}. " for passage in passages
    )
    (row,) = collect_toxicity_scores(spark, model, text)
    assert [
        text[span.start : span.start + span.length] for span in row.passages
    ] == passages
    assert row.score > 0.7 and all(span.p_value < 0.01 for span in row.passages)


def test_same_toxic_term_scores_lower_in_longer_text(spark, model):
    texts = ("zork kalo mika", "zork " + "ka lo " * 9000, "zork zork zork")
    short_doc, long_doc, repeated_term_doc = collect_toxicity_scores(
        spark, model, *texts
    )
    assert long_doc.score < short_doc.score == repeated_term_doc.score


def test_handles_edge_case_rows_without_shuffle(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(80, 999)),
        *[(3, generate_toxic_text(999))] * 2,
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "_scan", "row"
    )
    scored_df = toxicity.score_toxicity(df, model)
    assert [round(row.score) for row in scored_df.collect()] == [0, 0, 0, 1, 1]
    non_toxic_df = toxicity.drop_toxic(df, model)
    assert_no_shuffle(non_toxic_df)
    assert (
        non_toxic_df.collect() == df.collect()[:3]
        and non_toxic_df.columns == df.columns
    )
    assert toxicity.drop_toxic(df.limit(0), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "zork")], [(0, "ka"), (1, None)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert [
        (row.score, row.passages)
        for row in collect_toxicity_scores(spark, model, "zork", None)
    ] == [(0, [])] * 2


def test_predicts_held_out_labels_without_leakage(spark, larger_sample_dir):
    documents_df, labels_df = (
        jobs.read_table(spark, larger_sample_dir, t) for t in ("documents", "labels")
    )
    scores_df = jobs.score_toxicity(spark, larger_sample_dir)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
    flipped_label = when(jobs.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    assert jobs.train_toxicity_model(
        documents_df, labels_df.withColumn("toxic", flipped_label)
    ).lexicon == (jobs.train_toxicity_model(documents_df, labels_df).lexicon)
