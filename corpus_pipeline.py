"""Turn raw documents into sharded training data in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory.
``spark-submit corpus_pipeline.py TABLES OUTPUT`` runs them all and writes one directory per shard.

Stages preserve their input columns, and the last adds ``shard`` and ``slot``. Empty input produces
empty output. See the operators' docstrings for tie-breaking and duplicate row handling.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from palmares.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from palmares.session import build_session
from palmares.sources.scratch import stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts are non-toxic. Nothing is dropped unless the labels cover both classes.
    """
    training_dfs = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, jobs.NEAR_DUPLICATES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = decontamination.Benchmark(jobs.read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight, in training order. Texts with no words are dropped."""
    return mixing.mix(docs, jobs.CURRICULUM, position=None)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard by ``doc_id`` and a slot that preserves the stored row order."""
    return sharding.assign_shards(
        docs, "doc_id", jobs.SHARD_COUNT, sharding.infer_write_order(docs)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each result is materialised as Parquet in the shared directory, so losing an executor recomputes
    at most part of one stage. A stage's input is released as soon as its output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return jobs.read_table(spark, sf_dir, "documents")
        _, transform = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: transform(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    sharding.write_shards(run(build_session(), options.tables), options.output).show(
        truncate=False
    )
