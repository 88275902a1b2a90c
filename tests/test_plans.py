"""Test physical plan properties that cannot be verified from results on small tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from palmares.jobs import audits, extracts, reports, sheet_checks
from palmares.operators.joins import HotKeys
from palmares.plans import database, participation
from palmares.session import temporary_settings
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_tables
from tests.support import collect_row_counts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        audits.audit_individual_registrations,
        audits.foreign_key_orphans,
        audits.team_composition_audit,
        extracts.load_athletes,
        reports.athlete_medal_leaders,
        reports.event_field_summary,
        reports.gold_team_mean_age,
        reports.medal_countries,
        sheet_checks.dropped_medal_claims,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_nodes(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python", plan_of(job(spark, odd_dir))
    )


def test_ranking_prunes_columns_and_pushes_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(reports.medal_ranking(spark, odd_dir))
    assert "ReadSchema: struct<numsp:bigint,pays:string>" in plan
    assert re.search(r"PushedFilters: .*In\(medal", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_database_ranking_join_order_starts_with_medals(
    spark, odd_dir, location, plan_of
):
    database.create(Snapshot.latest(spark, location), open_tables(spark, odd_dir))
    last_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    plan = plan_of(reports.medal_ranking(spark, location))
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == last_job_id
    assert re.findall(r"Join type: (\w+)", plan) == ["Inner", *["LeftOuter"] * 4]
    assert len(re.findall(r"\) Scan parquet", plan)) == 8


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ranking_reads_parsed_copies_of_large_sheets(spark, odd_dir):
    files = " ".join(extracts.sheets_to_medal_ranking(spark, odd_dir).inputFiles())
    assert re.findall(r"sheet_\w+", files) == ["sheet_events"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_athlete_in_many_teams_is_salted_across_partitions(spark, odd_dir, monkeypatch):
    teams = spark.range(6_000).toDF("numeq")
    db = {
        **open_tables(spark, odd_dir),
        "memberships": teams.selectExpr(
            "explode(array(0, 1 + numeq, -1 - numeq)) numsp", "numeq"
        ),
        "registrations": teams.selectExpr(
            "numeq numin", "numeq numep", "bigint(NULL) numsp", "*"
        ),
    }
    salted_dfs, add_salt = [], HotKeys.deal
    monkeypatch.setattr(
        HotKeys,
        "deal",
        lambda *args: salted_dfs.append(add_salt(*args)) or salted_dfs[-1],
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        participation.summarise_event_participation(db)
    partition_sizes = collect_row_counts(
        salted_dfs[-1].repartition(16, "numsp", "_lane").select(spark_partition_id())
    )
    assert (
        partition_sizes.total() == 18_000
        and max(partition_sizes.values()) < 2 * 18_000 / 16
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(extracts.load_athletes(spark, odd_dir))
    assert "partial_min" in plan
    assert plan.count("hashpartitioning") == 1


def test_each_cell_is_parsed_once(spark, odd_dir, plan_of):
    assert plan_of(extracts.load_athletes(spark, odd_dir)).count("RLIKE") == 2


def test_medal_leaders_apply_top_n_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        reports.athlete_medal_leaders(spark, odd_dir)
    )
