from datetime import date
from pathlib import Path

import pytest

from palmares.jobs import databases
from palmares.model import LAYOUT, MEDALS, TABLES
from palmares.plans import database
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_tables
from tests.support import collect_row_counts


@pytest.fixture
def created(spark, odd_dir, location):
    return database.create(
        Snapshot.latest(spark, location), open_tables(spark, odd_dir)
    )


def test_rows_round_trip_unchanged(spark, odd_dir, created):
    source_tables = open_tables(spark, odd_dir)
    stored_tables = dict(open_tables(spark, created.location))
    assert "sheet_athletes" not in stored_tables
    for name in TABLES:
        expected_df = (
            source_tables[name].filter(f"medal IN {MEDALS}")
            if name == "medals"
            else source_tables[name]
        )
        assert collect_row_counts(stored_tables[name]) == collect_row_counts(
            expected_df
        ), name


def test_create_fails_without_side_effects_if_database_exists(spark, odd_dir, created):
    files_before = set(Path(created.location).rglob("*"))
    with pytest.raises(database.DatabaseExists):
        databases.create_database(spark, odd_dir, created.location)
    assert set(Path(created.location).rglob("*")) == files_before


def test_query_resolves_tables_and_views_with_current_ages(spark, created):
    sql = """
        SELECT (SELECT count(*) FROM `Or`) >= (SELECT sum(nbOr) FROM ClassementPaysMedaille),
            (SELECT max(ageSp) FROM LesAgesSportifs WHERE dateNaisSp = DATE '2001-01-01')
    """
    is_consistent, age = databases.query_database(spark, created.location, sql).first()
    assert is_consistent
    assert date.today().year - 2001 - age in (0, 1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_registering_and_refreshing_views_triggers_no_spark_job(spark, created):
    tracker = spark.sparkContext.statusTracker()
    staged_tables = created.write({"Or": created["Or"].limit(1)})
    last_job_id = max(tracker.getJobIdsForGroup())
    database.register_relations(created)
    created.publish(staged_tables)
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    assert spark.table("`Or`").count() == 1


def test_drop_is_idempotent_and_preserves_files_and_unrelated_tables(spark, created):
    created = created.publish({"visitors": spark.range(3)})
    database.register_relations(created)
    files_before = set(Path(created.location).rglob("*"))

    dropped = databases.drop_database(spark, created.location).collect()

    assert [row.kind for row in dropped] == ["view"] * 4 + ["table"] * 11
    assert [row.relation for row in dropped[4:]] == list(LAYOUT)
    assert not any(row.still_exists for row in dropped)
    assert not any(spark.catalog.tableExists(f"`{row.relation}`") for row in dropped)
    assert list(Snapshot.latest(spark, created.location)) == ["visitors"]
    assert files_before <= set(Path(created.location).rglob("*"))
    assert databases.drop_database(spark, created.location).isEmpty()
    recreated_df = databases.create_empty_database(spark, created.location)
    assert collect_row_counts(recreated_df.select("n_rows")) == {(0,): 49}


def test_interrupted_drop_can_be_resumed(spark, created):
    created.publish(drop=list(LAYOUT)[:9])
    dropped = databases.drop_database(spark, created.location).collect()
    assert [row.relation for row in dropped] == ["LesEpreuves", "Discipline"]


def test_drop_preserves_views_of_another_database(spark, created, tmp_path):
    databases.create_empty_database(spark, str(tmp_path / "other"))
    databases.drop_database(spark, created.location)
    assert spark.table("LesNbsEquipiers").count() == 0
