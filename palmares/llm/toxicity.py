"""Toxic passage detection using maximal-scoring segments of word log-odds.

1. Estimate the log-odds of each word and stem occurring in toxic rather than clean text, under a
   Dirichlet prior. Significantly toxic terms form the lexicon. All other words share one slightly
   negative background score.
2. Find all maximal-scoring segments of a text in one linear scan.
3. Assign each segment a p-value adjusted for text length. In clean text such segments occur by
   chance, at a constant rate and with exponentially distributed scores, so the maximum score
   follows an extreme-value distribution (Karlin and Altschul, 1990).
4. Combine the p-values of a text's passages and convert them to a probability by Platt scaling.

Steps 3 and 4 are fitted on leave-one-out scores, as if each example had been excluded from step 1.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import chain, groupby, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from palmares.llm.columns import (
    inclusive_range,
    let,
    null_to_empty,
    unique_column_name,
    extract_words,
)
from palmares.llm.pieces import chunk_text
from palmares.llm.segments import Segment, maximal_segments
from palmares.sources.scratch import stage, staging_scope

DEFAULT_THRESHOLD = 0.7
STEM_LETTERS = 5

# A term enters the lexicon if it is at least about seven times as frequent in toxic text and a
# G-test of its counts gives p < 0.0001.
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 15.0

_WORD = re.compile(r"\w+")
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_chars": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)}
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems (ending in ``*``), plus a background score for the rest."""

    log_odds: Mapping[str, float] = field(default_factory=dict)
    background: float = -1.0

    def scanner(self) -> Callable[[str], dict]:
        """Build a function that returns a text's ``n_chars`` and maximal ``segments``.

        Most texts contain no lexicon term, so none of their words scores above zero. A single
        Aho-Corasick pass detects this much faster than scoring word by word.
        """
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.log_odds:
            automaton.add_word(term.removesuffix("*"))
        automaton.make_automaton()

        @lru_cache(maxsize=2**17)
        def score_word(word: str) -> float:
            return max(
                map(self.log_odds.get, _word_and_stem(word), repeat(self.background))
            )

        def scan(text: str) -> dict:
            scores, spans, n_background = [], [], 0
            chunks = (
                chunk.casefold() for _, chunk in chunk_text(text) if self.log_odds
            )
            if any(chain.from_iterable(map(automaton.iter, chunks))):
                # Count consecutive repeats of a word only once.
                for word, matches in groupby(_WORD.finditer(text), itemgetter(0)):
                    if (log_odds := score_word(word)) <= 0:
                        n_background += 1
                        continue
                    # Collapse the preceding run of background words into one negative score.
                    scores += [n_background * self.background, log_odds]
                    spans += [None, next(matches).span()]
                    n_background = 0
            segments = [
                _to_text_span(segment, spans) for segment in maximal_segments(scores)
            ]
            return {"n_chars": len(text), "segments": segments}

        return scan


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration. The default model is untrained and scores every text 0."""

    lexicon: Lexicon = Lexicon()
    # Null distribution: segments per character of clean text, and the decay rate of their scores.
    chance_rate: float = 1.0
    decay: float = 1.0
    significance: float = 0.01
    intercept: float = -math.inf
    slope: float = 0.0

    def p_value(self, log_odds: Column, n_chars: Column) -> Column:
        """Return the probability that a clean text this long has a segment reaching this score."""
        return -expm1(-exp(self._log_expected(log_odds, n_chars)))

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the total surprisal of significant segments, or the top one if none."""

        def compute_surprisal(segment: Column) -> Column:
            # A tiny p-value approximates the expected count, whose logarithm doesn't underflow.
            log_expected = self._log_expected(segment["log_odds"], scan["n_chars"])
            p_value = self.p_value(segment["log_odds"], scan["n_chars"])
            return when(log_expected < -30, -log_expected).otherwise(-log(p_value))

        def combine_surprisals(surprisals: Column) -> Column:
            significant = F.filter(
                surprisals, lambda x: x >= -math.log(self.significance)
            )
            total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
            return log1p(greatest(total, array_max(surprisals)))

        return let(transform(scan["segments"], compute_surprisal), combine_surprisals)

    def probability(self, scan: Column) -> Column:
        return 1 / (1 + exp(-(self.evidence(scan) * self.slope + self.intercept)))

    def _log_expected(self, log_odds: Column, n_chars: Column) -> Column:
        return log(n_chars * self.chance_rate) - (log_odds - _MIN_LOG_ODDS) * self.decay


def fit_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    prior_strength: float = 1.0,
    max_terms: int = 100_000,
    significance: float = 0.01,
    toxic_share: float | None = None,
) -> ToxicityModel:
    """Fit a model on all ``examples`` whose ``label`` is 1 (toxic) or 0 (clean).

    ``prior_strength`` is the Dirichlet pseudo-count per term. The lexicon is shipped to every task,
    so it is capped at the ``max_terms`` most discriminative terms. A segment is a passage if its
    p-value is at most ``significance``. If the classes were sampled at different rates, set
    ``toxic_share`` to the true proportion of toxic texts.

    Each term counts once per text. Exact duplicates and most near-duplicates are dropped first.
    Returns an untrained model if either class has no words.
    """
    with staging_scope(examples.sparkSession):
        texts = stage(_drop_near_duplicates(examples, text, label))
        counts = stage(_count_terms(texts))
        totals = np.array(
            [n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()]
        )
        if not totals.all():
            return ToxicityModel()
        terms, term_counts = _select_candidate_terms(counts, totals, max_terms)
        lexicon, toxic_holdout_lexicon, clean_holdout_lexicon = (
            _build_lexicon(
                terms, np.maximum(term_counts - held_out, 0), totals, prior_strength
            )
            for held_out in ([0, 0], [1, 0], [0, 1])
        )
        scans = stage(
            _scan_leave_one_out(texts, toxic_holdout_lexicon, clean_holdout_lexicon)
        )
        model = ToxicityModel(lexicon, *_fit_null_distribution(scans), significance)
        evidence = F.round(model.evidence(col("scan")), 2)
        histogram = scans.groupBy(evidence, col("toxic").cast("int")).count().collect()
    intercept, slope = _fit_logistic(*np.array(sorted(histogram)).T, toxic_share)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of being toxic, and all significant ``passages``.

    Each passage has a zero-based ``start`` and a ``length`` in code points, plus its ``log_odds``
    and ``p_value``. Null or empty texts get no passages and the minimum score. Rows are scored
    independently and without a shuffle, regardless of length or duplication.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = model.lexicon.scanner()
        return pa.array([scanner(value.as_py()) for value in texts], _SCAN_RESULT_TYPE)

    scan_column = unique_column_name(documents, "scan")
    scan = col(scan_column)
    scored_segments = transform(
        scan["segments"],
        lambda seg: seg.withField(
            "p_value", model.p_value(seg["log_odds"], scan["n_chars"])
        ),
    )
    passages = F.filter(
        scored_segments, lambda seg: seg["p_value"] <= model.significance
    )
    return (
        documents.withColumn(
            scan_column,
            arrow_udf(scan_batch, from_arrow_type(_SCAN_RESULT_TYPE))(
                null_to_empty(text)
            ),
        )
        .withColumns({"score": model.probability(scan), "passages": passages})
        .drop(scan_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    packed = documents.select(struct("*").alias("row"), col(text).alias("text"))
    return score_toxicity(packed, model).where(col("score") < threshold).select("row.*")


def _word_and_stem(word: str) -> tuple[str, ...]:
    """Return the case-folded word and its stem, if any. Stems let rare word forms share counts."""
    word = word.casefold()
    return (word, f"{word[:STEM_LETTERS]}*") if len(word) >= STEM_LETTERS else (word,)


def _to_text_span(
    segment: Segment, spans: Sequence[tuple[int, int] | None]
) -> tuple[int, int, float]:
    start = spans[segment.start][0]
    stop = spans[segment.stop - 1][1]
    return start, stop - start, segment.score


def _drop_near_duplicates(examples: DataFrame, text: str, label: str) -> DataFrame:
    """Keep one text per label and word-trigram MinHash, which near-duplicates tend to share.

    Otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """

    def compute_minhash(words: Column) -> Column:
        starts = inclusive_range(1, greatest(size(words) - 2, lit(1)))
        return array_min(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 3)))
        )

    toxic = col(label).cast("int")
    return (
        examples.where(toxic.isin(0, 1))
        .select((toxic == 1).alias("toxic"), null_to_empty(text).alias("text"))
        .withColumn("family", let(extract_words("text"), compute_minhash))
        .groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``term`` in ``toxic`` and ``clean`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                terms = pa.array(
                    map(_extract_terms, rows["text"].to_pylist()), pa.list_(pa.string())
                )
                labels = rows["toxic"].take(terms.value_parent_indices())
                pairs = pa.table({"term": terms.flatten(), "toxic": labels})
                grouped = pairs.group_by(["term", "toxic"], use_threads=False)
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count_all")).otherwise(0))

    is_toxic = col("toxic")
    return (
        texts.mapInArrow(count_partition, "term string, toxic boolean, count_all long")
        .groupBy("term")
        .agg(
            sum_counts_if(is_toxic).alias("toxic"),
            sum_counts_if(~is_toxic).alias("clean"),
        )
    )


def _extract_terms(text: str) -> list[str]:
    words = set(
        chain.from_iterable(_WORD.findall(chunk) for _, chunk in chunk_text(text))
    )
    return list(set(chain.from_iterable(map(_word_and_stem, words))))


def _select_candidate_terms(
    counts: DataFrame, totals: np.ndarray, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return candidate lexicon terms and their counts, allowing for one held-out clean text."""
    toxic_share, clean_share = (totals / totals.sum()).tolist()
    toxic = col("toxic")
    clean = greatest(col("clean") - 1, lit(0))

    def deviance(observed: Column, share: float) -> Column:
        return coalesce(
            2 * observed * log(observed / (toxic + clean) / share), lit(0.0)
        )

    g_statistic = deviance(toxic, toxic_share) + deviance(clean, clean_share)
    exceeds_min_odds = toxic / toxic_share > clean / clean_share * math.exp(
        _MIN_LOG_ODDS
    )
    rows = (
        counts.where(when(exceeds_min_odds, g_statistic >= _MIN_G_STATISTIC))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [row.term for row in rows], np.array([row[1:] for row in rows]).reshape(
        -1, 2
    )


def _build_lexicon(
    terms: list[str], counts: np.ndarray, totals: np.ndarray, prior: float
) -> Lexicon:
    """Build a lexicon from ``counts``, which has one (toxic, clean) row per term."""
    shares = totals / totals.sum()
    # Split the pseudo-count by class proportion so that an unseen term favours neither class.
    rates = (counts + prior * shares) / totals
    log_odds = np.log(rates[:, 0] / rates[:, 1])
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * shares
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    selected = np.flatnonzero(
        (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_G_STATISTIC)
    )
    toxic_background, clean_background = (
        totals - counts[selected].sum(axis=0) + prior * shares
    ) / totals
    return Lexicon(
        {terms[i]: float(log_odds[i]) for i in selected},
        math.log(toxic_background / clean_background),
    )


def _scan_leave_one_out(
    texts: DataFrame, toxic_holdout_lexicon: Lexicon, clean_holdout_lexicon: Lexicon
) -> DataFrame:
    """Scan each example with a lexicon that excludes its own contribution to the term counts."""

    def scan_batch(texts: pa.Array, labels: pa.Array) -> pa.Array:
        scanners = {
            True: toxic_holdout_lexicon.scanner(),
            False: clean_holdout_lexicon.scanner(),
        }
        pairs = zip(labels.to_pylist(), texts)
        return pa.array(
            [scanners[label](text.as_py()) for label, text in pairs], _SCAN_RESULT_TYPE
        )

    scan = arrow_udf(scan_batch, from_arrow_type(_SCAN_RESULT_TYPE))("text", "toxic")
    return texts.select("toxic", scan.alias("scan"))


def _fit_null_distribution(scans: DataFrame) -> tuple[float, float]:
    """Estimate the segment rate and score decay in clean text.

    Add-one smoothing keeps both finite and shrinks the decay towards its theoretical value of 1.
    """
    scores = col("scan.segments.log_odds")
    excess = aggregate(scores, lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS)
    clean = scans.where(~col("toxic"))
    n_chars, n_segments, excess = clean.agg(
        *map(F.sum, ("scan.n_chars", size(scores), excess))
    ).first()
    return (n_segments + 1) / (n_chars + 1), (n_segments + 1) / (excess + 1)


def _fit_logistic(
    evidence: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    toxic_share: float | None,
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram using Newton's method. The slope is never negative."""
    n_toxic = counts[labels == 1].sum()
    n_clean = counts[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    weights, ridge = np.zeros(2), 1e-3 * np.eye(2)
    for _ in range(100):
        fitted = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (counts * (fitted - targets)) + ridge @ weights
        step = np.linalg.solve(
            inputs.T * (counts * fitted * (1 - fitted)) @ inputs + ridge, gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
    sample_log_odds = math.log(n_toxic / n_clean)
    intercept, slope = weights.tolist() if weights[1] > 0 else (sample_log_odds, 0.0)
    if toxic_share is not None:
        intercept += math.log(toxic_share / (1 - toxic_share)) - sample_log_odds
    return intercept, slope
