import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from palmares.llm import jobs, language
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_no_shuffle,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "sch ü ung ter ß", "cc": "да не ко 語 ka"}
EXAMPLES = [
    (lang, generate_text(60, seed, syllables=syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]
ORDER = 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, *EXAMPLES, (None, "no label"), ("dd", None), ("dd", "123")]
    return language.fit_languages(
        spark.createDataFrame(rows, "lang string, text string"), order=ORDER
    )


def reference_ppm_bits(training_texts, text):
    """Return the byte-level PPM code length in bits, with context escapes and symbol exclusion."""

    def get_context_byte_pairs(raw_text):
        data = b" " * ORDER + language.normalize_to_bytes(raw_text)
        return [(data[i - ORDER : i], data[i]) for i in range(ORDER, len(data))]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for start in range(ORDER + 1):
            next_byte_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (next_byte_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = ["kalomi Nupe!", "Üung, 12 schter", "語да xyz ka", "q", "", EXAMPLES[7][1]]
    expected = [
        [
            reference_ppm_bits([t for label, t in EXAMPLES if label == lang], text)
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b" ka", b"zka", b"zzz", b"lom"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    bits_one, bits_two, bits_many = model.code_lengths(
        pa.array(["kalo " * n for n in (1, 2, 500_000)])
    )
    np.testing.assert_allclose(bits_many, bits_one + (bits_two - bits_one) * 499_999)


def test_handles_edge_cases_without_shuffle(spark, model):
    mixed_text = "kalo " * 2_000 + "schung " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + €!"),
        (None, "Kalomi"),
        (None, "Kalomi"),
        (4, mixed_text),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "_verdict"
    )
    predictions_df = language.identify_languages(df, model)
    assert_no_shuffle(predictions_df)
    actual = predictions_df.collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "aa", "aa", "bb"]
    assert [round(row.score, 2) for row in actual] == [0, 0, 0, 1, 1, 1]
    assert {row._verdict for row in actual} == {"mine"}
    assert language.identify_languages(df.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    for training_df, expected in (
        (tied_df, ("a", 0.5)),
        (tied_df.limit(0), ("und", 0)),
    ):
        row = language.identify_languages(
            tied_df, language.fit_languages(training_df)
        ).first()
        assert (row.lang_pred, row.score) == expected
    with pytest.raises(ValueError, match="limit"):
        language.fit_languages(tied_df, max_grams=3)


def test_held_out_accuracy(spark, larger_sample_dir):
    documents_df = jobs.read_table(spark, larger_sample_dir, "documents")
    rows = (
        jobs.identify_languages(spark, larger_sample_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert len(rows) == documents_df.count()
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
