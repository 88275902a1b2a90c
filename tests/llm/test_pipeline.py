from collections import Counter

import pytest

import corpus_pipeline
from palmares.llm import jobs
from palmares.sources.scratch import stage
from tests.llm.support import generate_text, with_conflicting_columns


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run each stage in order, check its output columns and return the rows by stage name."""
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, stage(
            transform(spark, docs_df, data_dir)
        )
        added_columns = [
            c
            for c in ("shard", "slot")
            if name == "sharding" and c not in input_columns
        ]
        assert docs_df.columns == input_columns + added_columns
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, larger_sample_dir):
    def collect_doc_ids(job, condition):
        return {
            row.doc_id
            for row in job(spark, larger_sample_dir).filter(condition).collect()
        }

    documents_df = jobs.read_table(spark, larger_sample_dir, "documents")
    results = run_pipeline_stages(spark, documents_df, larger_sample_dir)
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in results.values()
    )
    assert set(non_toxic) == collect_doc_ids(jobs.score_toxicity, "predicted = 0")
    assert set(non_toxic) & collect_doc_ids(
        jobs.group_near_duplicates, "doc_id = component_id"
    ) <= set(deduplicated)
    assert len({row.text for row in results["near_duplicates"]}) == len(deduplicated)
    assert set(decontaminated) == set(deduplicated) - collect_doc_ids(
        jobs.find_benchmark_leaks, "contaminated"
    )
    assert set(mixed) < set(decontaminated) < set(deduplicated) < set(non_toxic)
    assert 1 < max(mixed.values()) <= 3 and sharded == mixed
    assert sorted(corpus_pipeline.run(spark, larger_sample_dir).collect()) == sorted(
        results["sharding"]
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows(spark, sample_dir, as_on_a_cluster, is_empty):
    rows = [
        (None,) * 5,
        (1, "", None, "a", 0),
        (2, generate_text(100_000, 1), "xx", None, None),
    ]
    rows += [(3, "said twice over", "en", "a", 15)] * 2 + [
        (None, "has no id", "en", "b", 9)
    ]
    schema = jobs.read_table(spark, sample_dir, "documents").schema
    docs_df = spark.createDataFrame([] if is_empty else rows, schema)
    docs_df = with_conflicting_columns(
        docs_df, "score", "key", "fingerprint", "position", "size", "shard"
    )
    results = run_pipeline_stages(spark, docs_df, sample_dir)
    assert [len(stage_rows) for stage_rows in results.values()] == (
        [0] * 5 if is_empty else [6, 4, 4, 7, 7]
    )
    assert all(row.score == row.position == "mine" for row in results["sharding"])
