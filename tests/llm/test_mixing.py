import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from palmares.llm import jobs, mixing
from palmares.llm.mixing import CorpusColumns, Curriculum, by_name, round_robin
from palmares.session import temporary_settings
from tests.llm.support import assert_native_plan, with_conflicting_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_capped_allocation(sizes, weights, total, max_epochs):
    """Allocate ``total`` by weight, iteratively capping sources and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = total - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("budget", [0.3, 1.0, 5.0])
def test_targets_are_capped_redistributed_and_met(spark, as_on_a_cluster, budget):
    rng = random.Random(6)
    counts = {"Z": 4, "a": 900, "b": 30, "é": 100, "😀": 1, None: 60}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(0, 40), name) for n, name in enumerate(sources)]
    curriculum = Curriculum(jobs.CURRICULUM.schedules, budget)
    plan_df = mixing.plan_mix(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA), curriculum
    )
    assert_native_plan(plan_df)
    sizes = Counter()
    sampled_tokens = Counter()
    actual = plan_df.collect()
    for _, text, name in rows:
        sizes[name] += len(text.split())
    targets = reference_capped_allocation(
        sizes, dict(zip(counts, [5, 2, 1] * 2)), budget * sizes.total(), 3
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert len(row.positions) <= 3 and row.positions == sorted(row.positions)
        sampled_tokens[row.source] += row.size * len(row.positions)
    assert all(
        abs(sampled_tokens[name] - target) <= 20 for name, target in targets.items()
    )


def test_mix_follows_weight_schedules_over_time(spark):
    schedules = {"early": [4, 0, 0], "steady": [1], "late": [0, 1, 0, 3]}
    rows = [(n, None, [*schedules, "unnamed"][n % 4], 5 + n % 7) for n in range(8_000)]
    df = spark.createDataFrame(rows, f"{SOURCED_DOCUMENT_SCHEMA}, n int")
    mixed_rows = mixing.mix(
        df, Curriculum(by_name(schedules)), CorpusColumns(tokens="n")
    ).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert {row.source for row in mixed_rows} == set(schedules)
    positions = np.linspace(0, 1, 10_001)
    cumulative_weights = {
        name: np.interp(positions, np.linspace(0, 1, len(weights)), weights).cumsum()
        for name, weights in schedules.items()
    }
    scale = sum(row[3] for row in rows) / sum(
        curve[-1] for curve in cumulative_weights.values()
    )
    for name in schedules:
        for i in (500, 2_500, 5_000, 7_000, 10_000):
            sampled_tokens = sum(
                r.n
                for r in mixed_rows
                if r.source == name and r.position <= positions[i]
            )
            assert sampled_tokens == pytest.approx(
                cumulative_weights[name][i] * scale, abs=20
            )


def test_handles_edge_cases_and_preserves_columns(spark, as_on_a_cluster):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, "w " * 300_000, None),
        *[(3, "x y", "a")] * 2,
    ]
    rows += [(3, "x y", "b")]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA), "size", "_key", "position"
    )
    curriculum = Curriculum(round_robin([1]))
    mixed_df = mixing.mix(df, curriculum, position=None)
    assert mixed_df.columns == df.columns
    assert Counter(
        (row.doc_id, row.source, row.position) for row in mixed_df.collect()
    ) == {
        (None, None, "mine"): 1,
        (3, "a", "mine"): 6,
        (3, "b", "mine"): 3,
    }
    assert mixing.plan_mix(df, curriculum).count() == len(rows)
    assert mixing.mix(df.limit(0), curriculum).collect() == []
    assert mixing.mix(df.filter("doc_id < 3"), curriculum).collect() == []


@pytest.mark.parametrize("schedule", [[], [1, -1], [float("nan")]])
def test_rejects_invalid_schedules(schedule):
    with pytest.raises(ValueError):
        round_robin(schedule)


def test_job_is_deterministic_across_partition_counts(spark, larger_sample_dir):
    baseline = jobs.plan_curriculum(spark, larger_sample_dir).collect()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert jobs.plan_curriculum(spark, larger_sample_dir).collect() == baseline
    by_source = defaultdict(list)
    for row in baseline:
        by_source[row.source].append(row)
    for rows in by_source.values():
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2
