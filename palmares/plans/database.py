"""Create, describe and drop a database: eleven tables at one location and four views over them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from palmares.model import LAYOUT, UNKNOWN_PARTICIPANTS, Tables
from palmares.operators.frames import small_frame
from palmares.plans import views
from palmares.session import map_concurrently
from palmares.sources import sql_names
from palmares.sources.layout import to_layout
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import LazyTables, empty_tables, get_snapshot_tables

_DESCRIBE_SCHEMA = (
    "relation string, kind string, column_no bigint, column_name string, n_rows bigint,"
    " n_filled bigint"
)
_DROP_REPORT_SCHEMA = (
    "step_no bigint, relation string, kind string, n_rows bigint, still_exists boolean"
)


class DatabaseExists(FileExistsError):
    """Raised when the location already contains at least one of the eleven tables."""


def has_database_tables(snapshot: Snapshot) -> bool:
    return any(name in snapshot for name in LAYOUT)


def require_no_database(target: Snapshot) -> None:
    if existing := [name for name in LAYOUT if name in target]:
        raise DatabaseExists(f"{target.location} already holds {', '.join(existing)}")


def create(target: Snapshot, tables: Tables | None = None) -> Snapshot:
    """Create the eleven tables, either empty or populated from ``tables`` without validation."""
    require_no_database(target)
    tables = empty_tables(target.spark) if tables is None else tables
    auxiliary_tables = {
        name: tables[name] for name in [UNKNOWN_PARTICIPANTS] if name in tables
    }
    return target.publish({**to_layout(tables), **auxiliary_tables})


def to_target_layout(target: Snapshot, tables: Tables) -> Tables:
    """Convert working tables to the database layout only if ``target`` is a database."""
    return to_layout(tables) if has_database_tables(target) else tables


def get_relations(database: Snapshot, as_of: datetime | None = None) -> Tables:
    """Return the views, then the tables from child to parent. Views require all eleven tables."""
    table_names = [name for name in LAYOUT if name in database]
    view_dfs = (
        views.build_views(get_snapshot_tables(database), as_of)
        if len(table_names) == len(LAYOUT)
        else {}
    )
    return LazyTables(
        [*view_dfs, *table_names],
        lambda name: view_dfs[name] if name in view_dfs else database[name],
    )


def register_relations(database: Snapshot, as_of: datetime | None = None) -> Tables:
    """Register the tables and views as session temp views that reflect later changes."""
    return sql_names.bind(database, lambda snapshot: get_relations(snapshot, as_of))


def relation_kind(relation: str) -> str:
    return "view" if relation in views.VIEWS else "table"


def describe_relations(spark: SparkSession, relations: Tables) -> DataFrame:
    """Return the position, row count and non-null count for each column of each relation."""

    def profile_columns(name: str) -> list[tuple]:
        columns = [column.lower() for column in relations[name].columns]
        n_rows, *non_null_counts = (
            relations[name]
            .selectExpr(*(f"count({c})" for c in ["*", *columns]))
            .first()
        )
        return [
            (name, relation_kind(name), column_no, column, n_rows, n_non_null)
            for column_no, (column, n_non_null) in enumerate(
                zip(columns, non_null_counts), start=1
            )
        ]

    profiles = map_concurrently(spark, profile_columns, relations)
    return small_frame(
        spark, [row for rows in profiles.values() for row in rows], _DESCRIBE_SCHEMA
    )


def drop(database: Snapshot) -> DataFrame:
    """Drop the views, then the tables from child to parent, and report what was dropped.

    Each table is dropped in a separate commit, so an interrupted drop leaves no orphaned child
    table and can be resumed by rerunning it. As with external tables, no files are deleted.
    """
    spark = database.spark
    location = database.location
    relations = get_relations(database)
    row_counts = map_concurrently(
        spark, lambda name: relations[name].count(), relations
    )
    for name in [*views.VIEWS, *LAYOUT]:
        if sql_names.is_bound(spark, name, location):
            spark.catalog.dropTempView(name)
        if name in database:
            auxiliary_tables = [UNKNOWN_PARTICIPANTS] if name == "Inscription" else []
            database = database.publish(drop=[name, *auxiliary_tables])

    remaining = get_relations(Snapshot.latest(spark, location))

    def still_exists(name: str) -> bool:
        return name in remaining or sql_names.is_bound(spark, name, location)

    steps = [
        (step_no, name, relation_kind(name), row_counts[name], still_exists(name))
        for step_no, name in enumerate(relations, start=1)
    ]
    return small_frame(spark, steps, _DROP_REPORT_SCHEMA)
