"""Jobs that create, query, compact and drop a database."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from palmares.jobs import loads, maintenance
from palmares.jobs.reports import REPORTING_MOMENT
from palmares.model import FEDERATION_IDS, LAYOUT, IdRanges
from palmares.operators.frames import small_frame, union_all
from palmares.plans import database, views
from palmares.sources import sql_names
from palmares.sources.scratch import staging_scope
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_output, open_tables

_VIEW_COLUMNS = "numsp numeq pays agesp nbequipierseq agemoyeqor nbor nbargent nbbronze totalmed rang".split()


def create_database(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: datetime | None = REPORTING_MOMENT,
) -> DataFrame:
    """Create a database from the stored tables and describe its columns.

    Registers its eleven tables and four views in the Spark session. If any of the tables already
    exists at ``location``, raises DatabaseExists without making changes.
    """
    snapshot = database.create(
        open_output(spark, location), open_tables(spark, data_dir)
    )
    return database.describe_relations(
        spark, database.register_relations(snapshot, as_of)
    )


def create_empty_database(spark: SparkSession, location: str) -> DataFrame:
    """Create an empty database and describe its columns."""
    snapshot = database.create(Snapshot.latest(spark, location))
    return database.describe_relations(spark, database.register_relations(snapshot))


def query_database(
    spark: SparkSession, location: str, sql: str, as_of: datetime | None = None
) -> DataFrame:
    """Run Spark SQL on a database's tables, views and reports, or on any job's output.

    Ages are computed at query time unless ``as_of`` is given.
    """
    snapshot = Snapshot.latest(spark, location)
    if not snapshot:
        raise FileNotFoundError(f"There are no tables in {location}")
    sql_names.bind(
        snapshot, lambda db: {name: db[name] for name in db if name not in LAYOUT}
    )
    database.register_relations(snapshot, as_of)
    return spark.sql(sql)


def views_after_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ranges: IdRanges = FEDERATION_IDS,
    before: date = date(2022, 1, 1),
    country: str = "Valdoranie",
    as_of: datetime | None = REPORTING_MOMENT,
) -> DataFrame:
    """Create a database, load it and delete rows, returning the view contents after each stage.

    The delete stage removes the registrations for events dated earlier than ``before``, then the
    participants from ``country``. The views are registered once and then only queried by name.
    """

    def read_views(stage: str) -> list[DataFrame]:
        return [
            spark.sql(
                f"SELECT '{stage}' AS stage, '{name}' AS view_name, * FROM {name}"
            )
            for name in views.VIEWS
        ]

    snapshot = database.create(open_output(spark, location))
    database.register_relations(snapshot, as_of)
    location = snapshot.location
    view_dfs = read_views("created")
    loads.load_sheets(spark, data_dir, location, ranges)
    view_dfs += read_views("loaded")
    with staging_scope(spark):
        maintenance.delete_registrations_cascade(spark, location, location, before)
        maintenance.delete_participants_cascade(spark, location, location, country)
    view_dfs += read_views("deleted")
    return union_all(view_dfs).select("stage", "view_name", *_VIEW_COLUMNS)


def compact_tables(
    spark: SparkSession, location: str, max_pieces: int = 16
) -> DataFrame:
    """Compact and list the tables left fragmented by loads or a stopped stream."""
    snapshot = Snapshot.latest(spark, location)
    folder_counts = {
        name: len(table.folders) for name, table in snapshot.contents.items()
    }
    fragmented = [
        (name, count) for name, count in folder_counts.items() if count > max_pieces
    ]
    if fragmented:
        snapshot.publish(
            {name: snapshot[name].hint("rebalance") for name, _ in fragmented}
        )
    return small_frame(spark, fragmented, "table_name string, n_pieces bigint")


def drop_database(spark: SparkSession, location: str) -> DataFrame:
    """Drop a database's views and tables, and list them. This operation is idempotent."""
    return database.drop(Snapshot.latest(spark, location))
