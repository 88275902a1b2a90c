"""Text quality scoring with weak supervision.

Rules (labeling functions) vote a text good or bad, or abstain. No labels are needed:
expectation-maximisation estimates each rule's accuracy from rule agreement over the whole corpus
(Ratner et al., "Data programming", 2016). Texts are scored by their posterior probability of being
good, so a single unreliable rule can't reject one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    desc,
    exp,
    explode_outer,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from palmares.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    inclusive_range,
    let,
    null_to_empty,
    unique_column_name,
    extract_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW_WORDS = 5
MAX_VOTE_PATTERNS = 100_000

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by "
    "der die das und den von zu mit ist ein eine nicht sich auf für "
    "le la les de des du et un une en que qui est dans pour "
    "el los las del y se por con para no es una"
).split()

# Prior for each rule's accuracy and the fraction of good texts, with a pseudocount of ten texts.
_PRIOR_RATE, _PRIOR_TEXTS = 0.8, 10.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9

# A full-width terminator, or an ASCII one after a letter and before whitespace or the end of text.
_SENTENCE_END = r"[.!?。！？](?:(?<=[。！？])|(?<=\p{L}.)(?!\S))"


def compute_text_metrics(
    documents: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full text without a shuffle.

    Words are split on ASCII whitespace, and null text is treated as empty.

    - ``n_words``, and ``word_chars``, their total length in code points
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once
    - ``n_distinct_words``, and ``n_stop_words``, the number of words found in ``stop_words``
    - ``n_letters``, ``n_capitals`` and ``n_sentences``
    """
    text = null_to_empty(text_col)

    def build_metrics(words: Column, lines: Column, residual_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(residual_chars) - length(
                regexp_replace(residual_chars, f"{char_class}+", "")
            )

        word_chars = length(array_join(words, ""))
        fields = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
            "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_sentences": regexp_count(text, lit(_SENTENCE_END)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    # Text is mostly lowercase letters and spaces, so strip those before counting characters.
    text_parts = struct(
        extract_words(text).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
        ).alias("lines"),
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    metrics = let(
        text_parts,
        lambda parts: build_metrics(parts["words"], parts["lines"], parts["unusual"]),
    )
    metrics_col = unique_column_name(documents, "counts")
    # Explode a single-element array so the optimiser doesn't recompute the struct for every field.
    metrics_df = documents.withColumn(metrics_col, explode_outer(array(metrics)))
    fields = metrics_df.schema[metrics_col].dataType.names
    return metrics_df.withColumns(
        {field: col(metrics_col)[field] for field in fields}
    ).drop(metrics_col)


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a rule's vote expression. It abstains if both conditions are false or null."""
    good, bad = (
        lit(False) if condition is None else condition for condition in (good, bad)
    )
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default rules for prose, based on the columns from ``compute_text_metrics``.

    A rule that checks for a single defect never votes good, since other kinds of junk pass it too.
    """

    def ratio(numerator_col: str, denominator_col: str, min_denominator: int) -> Column:
        return when(
            col(denominator_col) >= min_denominator,
            col(numerator_col) / col(denominator_col),
        )

    letter_ratio = ratio("n_letters", "word_chars", 20)
    stop_word_ratio = ratio("n_stop_words", "n_words", 10)
    sentence_ratio = ratio("n_sentences", "n_words", 10)
    is_long = col("n_words") >= 30
    return {
        "letters": vote(good=letter_ratio > 0.92, bad=letter_ratio < 0.88),
        "stop_words": vote(
            good=stop_word_ratio.between(0.15, 0.7),
            bad=is_long & (stop_word_ratio < 0.08),
        ),
        "sentences": vote(
            good=sentence_ratio.between(0.04, 0.3),
            bad=is_long & (sentence_ratio < 0.02),
        ),
        "length": vote(bad=col("n_words") < 10),
        "symbols": vote(bad=ratio("n_symbols", "n_words", 5) > 0.2),
        "capitals": vote(bad=ratio("n_capitals", "n_letters", 20) > 0.4),
        "word_length": vote(bad=~ratio("word_chars", "n_words", 10).between(3, 10)),
        "variety": vote(bad=ratio("n_distinct_words", "n_words", 20) < 0.15),
        "repeats": vote(bad=ratio("n_repeat_words", "n_words", 10) > 0.2),
        "copied_lines": vote(bad=ratio("n_dup_lines", "n_lines", 3) > 0.3),
    }


@dataclass(frozen=True)
class LabelModel:
    """Rules, their accuracies when not abstaining, and the class prior for good texts."""

    rules: Mapping[str, Column]
    accuracies: Mapping[str, float]
    good_share: float = _PRIOR_RATE

    @cached_property
    def weights(self) -> list[float]:
        """The log-odds weight of each rule's vote. Rules no better than chance get zero weight."""
        return [max(_logit(self.accuracies[name]), 0.0) for name in self.rules]

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = _logit(self.good_share) + math.sumprod(self.weights, votes)
        return 0.5 + 0.5 * math.tanh(log_odds / 2)


def fit_label_model(
    metrics_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all rows, without any labels.

    A single aggregation counts the rows per vote pattern, and EM iterates on those counts. The
    default rules produce at most 3,456 patterns at any corpus size; more than ``MAX_VOTE_PATTERNS``
    raises ``ValueError``. Duplicate rows are each counted. Empty input returns the prior.
    """
    rules = default_rules() if rules is None else rules
    counts_df = metrics_df.groupBy(array(*map(_normalize_vote, rules.values()))).count()
    pattern_counts = sorted(
        counts_df.orderBy(desc("count")).limit(MAX_VOTE_PATTERNS + 1).collect()
    )
    if len(pattern_counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The rules vote in more than {MAX_VOTE_PATTERNS} patterns; use fewer"
        )

    model = LabelModel(rules, dict.fromkeys(rules, _PRIOR_RATE))
    for _ in range(_MAX_ITERATIONS):
        previous = model
        model = _em_step(model, pattern_counts)
        if math.dist(model.weights, previous.weights) < _TOLERANCE:
            break
    return model


def score_quality(metrics_df: DataFrame, model: LabelModel) -> DataFrame:
    """Add ``quality``, the probability of being good, and ``objected``, the rules that voted bad.

    If every rule abstains, the score is the class prior.
    """
    votes = {name: _normalize_vote(rule) for name, rule in model.rules.items()}
    evidence = sum(
        rule_vote * weight for rule_vote, weight in zip(votes.values(), model.weights)
    )
    failed_rules = (when(rule_vote == BAD, name) for name, rule_vote in votes.items())
    return metrics_df.withColumns(
        {
            "quality": 1 / (1 + exp(-evidence - _logit(model.good_share))),
            "objected": array_compact(array(*failed_rules)),
        }
    )


def _normalize_vote(rule: Column) -> Column:
    return coalesce(signum(rule).cast("int"), lit(ABSTAIN))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[list[int], int]]
) -> LabelModel:
    """Run one EM step: compute each pattern's posterior, then re-estimate the model parameters."""
    posteriors = [(votes, n, model.posterior(votes)) for votes, n in pattern_counts]

    def estimate_rate(outcomes: Sequence[tuple[int, float]]) -> float:
        successes = (
            sum(n * probability for n, probability in outcomes)
            + _PRIOR_RATE * _PRIOR_TEXTS
        )
        return successes / (sum(n for n, _ in outcomes) + _PRIOR_TEXTS)

    def estimate_accuracy(rule: int) -> float:
        rule_votes = (
            (votes[rule], n, p_good)
            for votes, n, p_good in posteriors
            if votes[rule] != ABSTAIN
        )
        return estimate_rate(
            [
                (n, p_good if label == GOOD else 1 - p_good)
                for label, n, p_good in rule_votes
            ]
        )

    accuracies = {
        name: estimate_accuracy(rule) for rule, name in enumerate(model.rules)
    }
    return LabelModel(
        model.rules,
        accuracies,
        estimate_rate([(n, p_good) for _, n, p_good in posteriors]),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Short-circuits to 0 if all n-gram hashes are distinct. Otherwise sorts to find the duplicates.
    """
    ngram_size = REPEAT_WINDOW_WORDS
    starts = inclusive_range(1, size(words) - ngram_size + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, ngram_size), " ").alias("text"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(duplicate_starts, index - 1), lit(ngram_size))

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    all_distinct = size(array_distinct(hashes)) >= size(words) - ngram_size + 1
    duplicate_starts = let(
        sort_array(transform(starts, build_ngram)), find_duplicate_starts
    )
    return when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))
