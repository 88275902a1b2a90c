from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from palmares.jobs.databases import compact_tables
from palmares.session import computed_once, map_concurrently
from palmares.sources.scratch import (
    SHARED_FOLDER_SETTING,
    shared_folder,
    stage,
    staging_scope,
)
from palmares.sources.snapshots import Snapshot, StaleSnapshot
from palmares.sources.tables import LazyTables


def count_table_rows(snapshot: Snapshot) -> dict[str, int]:
    return {name: df.count() for name, df in snapshot.items()}


def test_publish_replaces_appends_and_drops_in_one_version(spark, location):
    initial = Snapshot.latest(spark, location).publish(
        dict.fromkeys("abcd", spark.range(2))
    )
    replacement = initial["a"].limit(1)
    initial.publish(
        {"a": replacement}, append={"b": spark.range(3)}, drop=["c"], notes={"n": 1}
    )
    latest = Snapshot.latest(spark, location)
    assert (count_table_rows(latest), latest.notes) == (
        {"a": 1, "b": 5, "d": 2},
        {"n": 1},
    )
    assert count_table_rows(Snapshot.at(spark, location, 1)) == dict.fromkeys("abcd", 2)


def test_publish_from_stale_snapshot_is_rejected(spark, location):
    base_snapshot = Snapshot.latest(spark, location)
    base_snapshot.publish({"a": spark.range(1)})
    with pytest.raises(StaleSnapshot):
        base_snapshot.publish({"a": spark.range(2)})
    assert count_table_rows(Snapshot.latest(spark, location)) == {"a": 1}


def test_compaction_preserves_rows_and_metadata(spark, location):
    snapshot = Snapshot.latest(spark, location).publish(
        {"whole": spark.range(1)}, notes={"n": 1}
    )
    for _ in range(3):
        snapshot = snapshot.publish(append={"scattered": spark.range(2)})
    assert compact_tables(spark, location, max_pieces=2).collect() == [("scattered", 3)]
    latest = Snapshot.latest(spark, location)
    assert (count_table_rows(latest), latest.notes) == (
        {"whole": 1, "scattered": 6},
        {"n": 1},
    )
    assert len(latest["scattered"].inputFiles()) == 1


def test_write_split_routes_rows_by_first_matching_predicate(spark, location):
    target = Snapshot.latest(spark, location)
    splits = target.write_split(
        spark.range(9), {"low": "id < 3", "none": "id < 2", "rest": "true"}
    )
    assert count_table_rows(target.publish(splits)) == {"low": 3, "none": 0, "rest": 6}


def test_staging_scope_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    unscoped_df = stage(spark.range(2))
    paths_before = set(shared_dir.iterdir())
    with staging_scope(spark):
        scoped_df = map_concurrently(spark, lambda n: stage(spark.range(n)), [3])[3]
        assert Path(urlparse(scoped_df.inputFiles()[0]).path).is_relative_to(shared_dir)
    assert set(shared_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 2


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_computed_once_caches_failure_across_threads(spark):
    attempts = []

    class Plan:
        @computed_once
        def part(self):
            attempts.append(self)
            raise LookupError

    plan = Plan()
    with pytest.raises(LookupError):
        map_concurrently(spark, lambda _: plan.part, range(4))
    assert attempts == [plan]


def test_lazy_tables_are_built_once_each_and_concurrently(spark):
    built, barrier = [], Barrier(2, timeout=30)

    def build(name: str):
        built.append(name)
        barrier.wait()
        return spark.range(1)

    tables = LazyTables(["a", "b"], build)
    map_concurrently(spark, lambda n: tables["ab"[n % 2]], range(6))
    assert sorted(built) == ["a", "b"]
