"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for every longer one (escape method C with exclusions; Moffat,
"Implementing the PPM data compression scheme", 1990). The statistics are frozen after training, and
the predicted language is the one that encodes the text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from palmares.llm.bounds import sample_per_class
from palmares.llm.columns import unique_column_name
from palmares.sources.scratch import stage, staging_scope

UNDETERMINED = "und"

# An n-gram is a byte and its context, packed into the low bytes of one integer.
_GRAM_BYTES = 8
_MAX_GRAMS_PER_BATCH = 2**20
_SPACE = ord(" ")
_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length. ``grams`` and ``contexts`` are sorted."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, ordered from the empty context to the longest."""

    levels: Sequence[_ContextLevel]

    @classmethod
    def from_counts(
        cls, longest_grams: np.ndarray, occurrences: np.ndarray, order: int
    ) -> ContextTree:
        """Build the tree from the highest-order n-gram counts, deriving all lower orders."""
        levels, lower_order_probs = [], None
        for length in range(order + 1):
            grams, gram_idx = np.unique(
                _last_bytes(longest_grams, length + 1), return_inverse=True
            )
            counts = np.bincount(gram_idx, occurrences)
            contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
            escapes = np.bincount(context_idx)
            totals = np.bincount(context_idx, counts) + escapes
            probs = counts / totals[context_idx]
            # An escape excludes the bytes observed in this context. The next shorter context is
            # renormalized over the remaining bytes, which is applied here as a lower escape cost.
            if levels:
                excluded_probs = lower_order_probs[
                    np.searchsorted(levels[-1].grams, _last_bytes(grams, length))
                ]
            else:
                excluded_probs = np.full(len(grams), 1 / 256)
            escape_probs = (
                escapes / totals / (1 - np.bincount(context_idx, excluded_probs))
            )
            levels.append(
                _ContextLevel(grams, -np.log2(probs), contexts, -np.log2(escape_probs))
            )
            lower_order_probs = probs
        return cls(levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            idx, found = _search_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[idx[found]]
            pending = pending[~found]
            idx, found = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[idx[found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each text (row) and language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for row_indices, chunks in _gram_batches(texts, self.order):
            grams = pa.array(np.concatenate(chunks)).dictionary_encode()
            unique_grams = grams.dictionary.to_numpy()
            gram_idx = grams.indices.to_numpy().astype(np.intp)
            offsets = np.cumsum([0, *map(len, chunks[:-1])])
            for lang_idx, tree in enumerate(self.trees.values()):
                chunk_bits = np.add.reduceat(
                    tree.code_lengths(unique_grams)[gram_idx], offsets
                )
                np.add.at(bits[:, lang_idx], row_indices, chunk_bits)
        return bits


def fit_languages(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    order: int = 4,
    bytes_per_language: int = 2 * 2**20,
    max_grams: int = 5_000_000,
) -> LanguageModel:
    """Fit a PPM model on labelled texts, with contexts of up to ``order`` bytes.

    Whole, deduplicated texts are sampled by hash until a language reaches ``bytes_per_language``.
    Rows with no label or no letters are ignored. The model is shipped to every task, so exceeding
    ``max_grams`` highest-order n-grams raises ``ValueError`` instead of pruning. In that case,
    reduce the order or the sample size.
    """
    if not 0 <= order < _GRAM_BYTES - 1:
        raise ValueError(f"The order must be between 0 and {_GRAM_BYTES - 2}")
    df = examples.select(
        col(label_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    df = df.filter(col("text").rlike(r"\p{L}"))
    with staging_scope(examples.sparkSession):
        counts = stage(
            sample_per_class(df, col("label"), bytes_per_language, octet_length("text"))
            .mapInArrow(
                partial(_count_grams, order=order), "label string, gram long, n long"
            )
            .groupBy("label", "gram")
            .agg(F.sum("n").alias("n"))
        )
        if (num_grams := counts.count()) > max_grams:
            raise ValueError(
                f"The model would hold {num_grams} grams; the limit is {max_grams}"
            )
        table = counts.toArrow()
    trees = {
        lang: ContextTree.from_counts(
            group["gram"].to_numpy(), group["n"].to_numpy(), order
        )
        for lang, group in _group_by_label(table)
    }
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the prediction ``lang_pred``, its probability ``score`` and code length ``code_bits``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties are broken by language name. Rows are scored independently with no
    shuffle, regardless of text length or duplicates.
    """
    languages = np.array(list(model.trees) or [UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        fields = {
            "lang_pred": pa.array(
                np.where(is_scorable, languages[bits.argmin(axis=1)], UNDETERMINED)
            ),
            "score": pa.array(
                is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "code_bits": pa.array(min_bits, mask=~is_scorable),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    pred_col = unique_column_name(documents, "verdict")
    predictions = documents.withColumn(
        pred_col,
        arrow_udf(predict_batch, _PREDICTION_SCHEMA)(col(text_col).cast("string")),
    )
    fields = predictions.schema[pred_col].dataType.names
    return predictions.withColumns({name: col(pred_col)[name] for name in fields}).drop(
        pred_col
    )


def normalize_to_bytes(text: str) -> bytes:
    """Normalize text to lowercase UTF-8 words, each followed by a single space.

    ASCII digits and punctuation are treated as separators, as they signal genre more than language.
    """
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACE), np.uint8
    )
    in_word = data != _SPACE
    return data[1:][in_word[1:] | in_word[:-1]].tobytes()


def _gram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield the byte n-grams of ``texts`` in bounded batches of chunks, with their row indices."""
    row_indices, chunks, buffered_grams = [], [], 0
    for row_idx, text in enumerate(texts):
        data = normalize_to_bytes(text.as_py() or "")
        windows = np.ndarray(
            len(data), ">i8", b" " * (_GRAM_BYTES - 1) + data, strides=1
        )
        for start in range(0, len(windows), _MAX_GRAMS_PER_BATCH):
            row_indices.append(row_idx)
            chunks.append(
                _last_bytes(windows[start : start + _MAX_GRAMS_PER_BATCH], order + 1)
            )
            buffered_grams += len(chunks[-1])
            if buffered_grams >= _MAX_GRAMS_PER_BATCH:
                yield row_indices, chunks
                row_indices, chunks, buffered_grams = [], [], 0
    if row_indices:
        yield row_indices, chunks


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, group in _group_by_label(batch):
            for _, chunks in _gram_batches(group["text"], order):
                grams, counts = np.unique(np.concatenate(chunks), return_counts=True)
                labels = pa.repeat(label, len(grams))
                yield pa.record_batch(
                    [labels, grams, counts], names=["label", "gram", "n"]
                )


def _group_by_label[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[str, Rows]]:
    for label in sorted(pc.unique(rows["label"]).to_pylist()):
        yield label, rows.filter(pc.equal(rows["label"], label))


def _last_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return idx, sorted_values[idx] == keys
