"""Corpus jobs. Each takes a session and a directory of Parquet tables and reads its inputs in full.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). Models are trained on two thirds of the documents, leaving the ``held_out`` third for
evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from palmares.llm import (
    chat,
    decontamination,
    derivatives,
    language,
    main_text,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from palmares.llm.bounds import broadcast_if_small, sample_per_class
from palmares.llm.columns import null_to_empty
from palmares.sources.scratch import stage, staging_scope

SHARD_COUNT = 16
NEAR_DUPLICATES = simhash.SimHash(shingle_words=3, max_distance=3)
# Mean weights of 5, 2 and 1. Training shifts from the high-weight to the low-weight sources.
CURRICULUM = mixing.Curriculum(
    mixing.round_robin([6, 5, 4], [1.5, 2, 2.5], [0.5, 1, 1.5]),
    budget=1.0,
    max_epochs=3,
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def format_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    documents = read_table(spark, sf_dir, "documents")
    model = language.fit_languages(documents.filter(~held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "code_bits")


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    overlap = decontamination.find_contamination(
        read_table(spark, sf_dir, "documents"), benchmark
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 20_000
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on up to ``examples_per_class`` training-split documents per class.

    Labels are sampled before the join, so only the sampled documents are shuffled.
    """
    train_labels = labels.filter(~held_out() & col("toxic").isin(0, 1)).select(
        "doc_id", "toxic"
    )
    (toxic_share,) = train_labels.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()
    with staging_scope(documents.sparkSession):
        sampled_labels = stage(
            sample_per_class(train_labels, col("toxic"), examples_per_class)
        )
        examples = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        return toxicity.fit_toxicity(examples, toxic_share=toxic_share)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's toxicity probability and count its toxic passages."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, plus its shard under ``SHARD_COUNT + 1`` shards."""
    content = null_to_empty("text").cast("binary")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), SHARD_COUNT + 1)
    return sharding.assign_shards(records, "doc_id", SHARD_COUNT).withColumn(
        "grown_shard", shard_after_resize
    )


def extract_articles(
    spark: SparkSession, sf_dir: str, training_pages: int = 1_000
) -> DataFrame:
    """Extract the main text of every page.

    Token weights are fitted on a sample of ``training_pages`` pages, labelled by article markup.
    """
    pages = read_table(spark, sf_dir, "pages")
    with staging_scope(spark):
        sample = sample_per_class(pages.select("html"), lit("page"), training_pages)
        weights = main_text.fit_token_weights(main_text.label_by_markup(sample))
    articles = main_text.extract_main_text(pages, weights)
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate cluster."""
    groups = simhash.group_near_duplicates(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text metrics and flag documents with a quality score of at least 0.5 as ``kept``.

    Documents with fewer than 10 words or more than 20% repeated words fail regardless of score.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    metrics = stage(quality.compute_text_metrics(documents).drop("text"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return quality.score_quality(metrics, quality.fit_label_model(metrics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
        array_join("objected", ",").alias("objected"),
    )


def plan_curriculum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first use."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"), CURRICULUM)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def derive_from_archives(spark: SparkSession, archives: str) -> DataFrame:
    """Build metadata and plain-text records for the responses in a directory of WARC files."""
    return derivatives.build_derivatives(warc.read_archives(spark, archives))
