"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash table and probed with every document n-gram
during the scan. Hash matches are verified word by word, and only verified matches are shuffled.

Texts are compared as words, with A to Z lowercased. An item shorter than the n-gram size is treated
as a single n-gram. Text that is null or has no words produces no n-grams and never matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from palmares.llm.bounds import broadcast_if_small
from palmares.llm.columns import (
    inclusive_range,
    let,
    lower_ascii,
    row_key,
    unique_column_name,
    extract_words,
)
from palmares.operators.frames import union_all
from palmares.sources.scratch import stage, stage_result

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
# Overhead per n-gram in the broadcast table, excluding its text and item ids.
_ENTRY_BYTES = 96


@dataclass(frozen=True)
class Benchmark:
    """Test ``items`` (``item_id``, ``text``) and the n-gram size that counts as contamination.

    If the n-grams exceed ``max_broadcast_bytes``, they are split into hash partitions of that
    size and the documents are scanned once per partition. This doesn't affect the result.
    """

    items: DataFrame
    window_words: int = 10
    max_broadcast_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("A window needs at least one word")


def find_contamination(
    documents: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: its id, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``spans`` are the runs of matched words, as 1-based ``first`` and ``last`` word positions. Items
    with a null id still match but are omitted from ``item_ids``. Rows with the same id and text are
    reported once; null document ids are preserved.
    """
    scan_results = _scan(documents, benchmark, id_column, text_column)
    return scan_results.select(
        col("key.id").alias(id_column), "n_words", "n_hit", "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows with no benchmark n-gram, regardless of their ids and including duplicates."""
    key_col = unique_column_name(documents, "key")
    contaminated = _find_contaminated_spans(
        documents, benchmark, id_column, text_column
    ).select(col("key").alias(key_col))
    keyed = documents.withColumn(key_col, row_key(id_column, text_column))
    return keyed.join(broadcast_if_small(contaminated), key_col, "left_anti").drop(
        key_col
    )


def redact_contaminated(
    documents: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
    placeholder: str = "… ",
) -> DataFrame:
    """Replace each run of matched words and its trailing punctuation with ``placeholder``.

    All rows are kept and the remaining text is unchanged. The default placeholder counts as a word,
    so the words on either side of it can't combine into a new matching n-gram.
    """
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    contaminated = _find_contaminated_spans(
        documents, benchmark, id_column, text_column
    ).toDF(key_col, spans_col)

    def redact_spans(tokens: Column) -> Column:
        span_ends = array_prepend(col(spans_col)["last"], 0)
        span_starts = array_append(col(spans_col)["first"], size(tokens) + 1)
        clean_runs = zip_with(
            span_ends, span_starts, lambda a, b: F.slice(tokens, a + 1, b - a - 1)
        )
        return array_join(
            transform(clean_runs, lambda run: array_join(run, "")), placeholder
        )

    prefix = regexp_extract(text_column, f"^[{_SEPARATORS}]*", 0)
    redacted = let(extract_words(text_column, f"{_WORD}[{_SEPARATORS}]*"), redact_spans)
    return (
        documents.withColumn(key_col, row_key(id_column, text_column))
        .join(broadcast_if_small(contaminated), key_col, "left")
        .withColumn(
            text_column,
            when(isnull(spans_col), col(text_column)).otherwise(
                concat(prefix, redacted)
            ),
        )
        .drop(key_col, spans_col)
    )


def _find_contaminated_spans(
    documents: DataFrame, benchmark: Benchmark, id_column: str, text_column: str
) -> DataFrame:
    """Stage and return the ``key`` and ``spans`` of contaminated documents."""

    def build() -> DataFrame:
        scan_results = _scan(
            documents, benchmark, id_column, text_column, with_clean=False
        )
        return scan_results.select("key", "spans")

    return stage_result(documents.sparkSession, build)


def _scan(
    documents: DataFrame,
    benchmark: Benchmark,
    id_column: str,
    text_column: str,
    with_clean: bool = True,
) -> DataFrame:
    benchmark_ngrams = stage(_benchmark_ngrams(benchmark))
    entry_bytes = octet_length(concat_ws("", "phrase", "item_id")) + _ENTRY_BYTES
    total_bytes, lengths = benchmark_ngrams.agg(
        F.sum(entry_bytes), collect_set("n")
    ).first()
    n_partitions = ceil((total_bytes or 1) / benchmark.max_broadcast_bytes)
    tokenized = documents.select(
        row_key(id_column, text_column).alias("key"),
        _tokenize(text_column).alias("words"),
    )
    document_ngrams = _document_ngrams(
        tokenized, sorted(lengths) or [benchmark.window_words]
    )

    def match_partition(partition: int) -> DataFrame:
        return _match_ngrams(
            document_ngrams,
            benchmark_ngrams.filter(pmod("hash", lit(n_partitions)) == partition),
            with_clean,
        )

    # Staging runs the passes sequentially, so only one partition is broadcast at a time.
    hits = (
        match_partition(0)
        if n_partitions == 1
        else union_all(
            stage(match_partition(partition)) for partition in range(n_partitions)
        )
    )
    matched_positions = flatten(
        transform("hits", lambda hit: sequence(hit["first"], hit["last"]))
    )
    return (
        hits.groupBy("key", "n_words")
        .agg(
            collect_set("hit").alias("hits"), collect_set("item_ids").alias("item_ids")
        )
        .withColumn("covered", sort_array(array_distinct(matched_positions)))
        .select(
            "key",
            col("n_words").cast("long"),
            size("covered").cast("long").alias("n_hit"),
            let(col("covered"), _consecutive_runs).alias("spans"),
            sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
        )
    )


def _tokenize(text_column: str) -> Column:
    return extract_words(lower_ascii(text_column), _WORD)


def _benchmark_ngrams(benchmark: Benchmark) -> DataFrame:
    """Return ``hash``, ``phrase``, ``n`` (word count) and ``item_id`` for each item's n-grams."""
    length = least(size("words"), lit(benchmark.window_words))
    ngram = F.slice("words", col("first"), length)
    return (
        benchmark.items.select("item_id", _tokenize("text").alias("words"))
        .filter(size("words") > 0)
        .withColumn("first", explode(inclusive_range(1, size("words") - length + 1)))
        .select(
            xxhash64(ngram).alias("hash"),
            array_join(ngram, " ").alias("phrase"),
            length.alias("n"),
            "item_id",
        )
        .distinct()
    )


def _document_ngrams(tokenized: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Generate one row per start position and n-gram length, and at least one per document.

    These rows are never materialized. Near the end of a document, ``window`` is truncated but may
    still match a short item.
    """
    starts = sequence(lit(1), greatest(size("words") - lengths[0] + 1, lit(1)))
    return (
        tokenized.withColumn("first", explode_outer(starts))
        .withColumn("length", explode_outer(lit(list(lengths))))
        .select(
            "key",
            "first",
            size("words").alias("n_words"),
            F.slice("words", col("first"), col("length")).alias("window"),
        )
    )


def _match_ngrams(
    document_ngrams: DataFrame, benchmark_ngrams: DataFrame, with_clean: bool
) -> DataFrame:
    """Return verified matches and, if ``with_clean``, unmatched rows at each document's start."""
    lookup = benchmark_ngrams.groupBy("hash", "phrase").agg(
        collect_set("item_id").alias("item_ids")
    )
    # Compare the words with a non-equi condition so the join key stays a single integer hash.
    # An n-gram's phrase is then only built when its hash matches.
    phrase_matches = (
        when(array_join("window", " ") != col("phrase"), 0).otherwise(1) > 0
    )
    join_condition = (xxhash64("window") == col("hash")) & phrase_matches
    is_hit = col("phrase").isNotNull()
    hit = struct("first", (col("first") + size("window") - 1).alias("last"))
    return (
        document_ngrams.join(
            broadcast(lookup), join_condition, "left" if with_clean else "inner"
        )
        .filter(is_hit | (col("first") == 1))
        .select("key", "n_words", when(is_hit, hit).alias("hit"), "item_ids")
    )


def _consecutive_runs(numbers: Column) -> Column:
    """Return the ``first`` and ``last`` of each run of consecutive values in a sorted array."""
    run_starts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    run_ends = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        run_starts, run_ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
    )
