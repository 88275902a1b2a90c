"""Test the shuffle behaviour of jobs when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from palmares.cli import JOBS
from palmares.session import temporary_settings
from palmares.sources.tables import prefilter_registrations
from tests.support import CLUSTER_SETTINGS, assert_matches_sql
from tests.test_jobs_match_sql import get_reference_sql

BROADCAST_SEMI_JOIN = r"BroadcastHashJoin LeftSemi"


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch, capsys):
    """Yield a function that runs a job and checks it against its reference SQL, if any.

    That function returns a lookup for the physical plans of the written and returned
    DataFrames that contain the given columns.
    """
    captured_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: captured_dfs.append(self._df) or write_parquet(self, path),
    )

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    def get_plans(*columns: str) -> list[str]:
        plans = [explain(df) for df in captured_dfs if set(columns) <= set(df.columns)]
        assert plans, columns
        return plans

    def run_job(job: str):
        captured_dfs.append(result := JOBS[job](spark, odd_dir))
        if get_reference_sql(job):
            assert_matches_sql(result, odd_dir, get_reference_sql(job))
        return get_plans

    settings = {**CLUSTER_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "1"}
    with temporary_settings(spark, settings):
        yield run_job


def shuffled(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in a plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns.lower())) for columns in inputs]


def get_shuffle_payload_columns(plan: str) -> set[str]:
    """Return the names of the payload columns shuffled to select the first row per key."""
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"partial_min\(struct\(.*", plan)))
    )


def assert_entries_shuffled_as_numbers(get_plans) -> None:
    for plan in get_plans("claimed", "_slot"):
        entry_shuffles = [columns for columns in shuffled(plan) if "claimed" in columns]
        assert entry_shuffles and not any(
            {"src", "participant"} & columns for columns in entry_shuffles
        )


def test_database_changes_prefilter_registration_tables_before_joining(plans_of):
    get_plans = plans_of("views_after_changes")
    assert_entries_shuffled_as_numbers(get_plans)
    assert all(re.search(BROADCAST_SEMI_JOIN, plan) for plan in get_plans("view_name"))
    assert all(
        plan.count(") SortMergeJoin") <= 1 for plan in get_plans("numin", "outcome")
    )


def test_ranking_after_merge_shuffles_encoded_entries_and_prefilters_registrations(
    plans_of,
):
    get_plans = plans_of("ranking_movement")
    assert_entries_shuffled_as_numbers(get_plans)
    assert all(
        re.search(BROADCAST_SEMI_JOIN, plan) for plan in get_plans("places_gained")
    )


def test_individual_entries_skip_team_history_joins(plans_of):
    for plan in plans_of("medal_chance_model")("athlete_form"):
        assert "IsNull(numeq)" in plan and "IsNotNull(numeq)" in plan


def test_dry_run_shuffles_encoded_entries_and_only_conflicting_claims(plans_of):
    get_plans = plans_of("load_rejects")
    assert_entries_shuffled_as_numbers(get_plans)
    assert all(
        re.search(BROADCAST_SEMI_JOIN, plan) for plan in get_plans("target", "reason")
    )


def test_ranking_after_merge_prunes_names_and_avoids_extra_shuffle_for_existing_medals(
    plans_of,
):
    get_plans = plans_of("ranking_movement")
    (athletes_plan,), (winners_plan,) = get_plans("categoriesp", "is_new"), get_plans(
        "n_claims"
    )
    assert get_shuffle_payload_columns(athletes_plan) == {
        "src",
        "row_no",
        "pays",
        "categoriesp",
    }
    assert (
        winners_plan.count(") SortMergeJoin") == 1 and len(shuffled(winners_plan)) == 2
    )


def test_large_batch_prefilters_registrations_by_event(spark):
    stored = spark.range(4_000).selectExpr("id AS numin", "id % 2000 AS numep")
    events = spark.range(1_900, 6_000).toDF("numep")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered_rows = prefilter_registrations(
            events, {"registrations": stored}
        ).collect()
    assert (
        sum(row.numep >= 1_900 for row in filtered_rows) == 200
        and len(filtered_rows) < 220
    )


def test_dry_run_shuffles_only_columns_needed_for_validation(plans_of):
    get_plans = plans_of("load_rejects")
    (athletes_plan,), (events_plan,) = get_plans("categoriesp", "is_new"), get_plans(
        "formeep", "is_new"
    )
    assert get_shuffle_payload_columns(athletes_plan) == {
        "src",
        "row_no",
        "categoriesp",
    }
    assert get_shuffle_payload_columns(events_plan) == {
        "src",
        "row_no",
        "formeep",
        "categorieep",
        "nbsportifsep",
    }
