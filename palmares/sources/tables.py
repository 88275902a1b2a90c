"""Read the tables and raw sheets at a path using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from palmares import model
from palmares.model import Tables
from palmares.operators.frames import empty_frame, union_all
from palmares.operators.joins import prefilter_by_keys, apply_bloom_filter
from palmares.sources import files
from palmares.sources.layout import (
    REGISTRATION_KEY,
    SUBTYPES,
    from_layout,
    with_subtypes,
)
from palmares.sources.scratch import output_location
from palmares.sources.snapshots import Snapshot

SCHEMAS = {
    **{name: model.typed_schema(table.columns) for name, table in model.TABLES.items()},
    **{sheet.name: sheet.schema for sheet in model.SHEETS},
    model.WORKBOOKS: model.WORKBOOK_SCHEMA,
    model.UNKNOWN_PARTICIPANTS: model.typed_schema(model.UNKNOWN_PARTICIPANT_COLUMNS),
}
_EMPTY_IF_ABSENT = {
    model.UNKNOWN_PARTICIPANTS,
    *(sheet.name for sheet in model.SHEETS if not sheet.tab_required),
}
# Match spreadsheet CSV exports: a header row, with quotes escaped by doubling.
_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
# Whether quoted cells may contain line breaks. If so, Spark can't split a file across tasks.
CSV_LINE_BREAKS_SETTING = "spark.palmares.csv.lineBreaksInCells"


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that builds each DataFrame on first access, so unused tables are never built.

    Locking is per table: threads requesting the same table wait for a single build, without
    blocking access to other tables.
    """

    def __init__(self, names: Collection[str], build: Callable[[str], DataFrame]):
        self._names = names
        self._build = build
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: RLock() for name in names}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
        return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class _ExistingTables(LazyTables):
    """A lazy mapping of existing tables. Accessing a missing table raises FileNotFoundError."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(SCHEMAS, partial(_read_table, snapshot))
        self.snapshot = snapshot

    def __contains__(self, name: object) -> bool:
        try:
            return self[name] is not None
        except (KeyError, FileNotFoundError):
            return False

    def __iter__(self) -> Iterator[str]:
        return (name for name in super().__iter__() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Return the working tables and raw sheets at ``path``.

    Published tables, such as those of a database, take precedence over plain ``<name>.parquet``
    or ``<name>.csv`` files. A missing registration or result sheet is read as an empty DataFrame.
    """
    return get_snapshot_tables(Snapshot.latest(spark, path))


def get_snapshot_tables(snapshot: Snapshot) -> Tables:
    """Return a location's working tables and raw sheets as of ``snapshot``."""
    return _ExistingTables(snapshot)


def join_registrations(df: DataFrame, db: Tables) -> DataFrame:
    """Inner join ``df`` to registrations on ``numin`` and ``numep``, adding athlete and team IDs.

    For a database, the parent table is joined first so that only matching rows reach the subtype
    joins. A Bloom filter drops most non-matching registrations during the scan.
    """
    return _select_registrations(
        db,
        lambda table: df.join(table, REGISTRATION_KEY),
        lambda table: apply_bloom_filter(table, df.select("numin")),
    )


def get_entrant_ids(db: Tables) -> DataFrame:
    """Return every registered ``numsp`` and ``numeq``, without a join if ``db`` is a database."""
    if (database := get_source_database(db)) is None:
        return db["registrations"].select(*SUBTYPES.values())
    return union_all(database[name].select(column) for name, column in SUBTYPES.items())


def get_source_database(db: Tables) -> Snapshot | None:
    """Return the database snapshot backing the registrations in ``db``, if any."""
    return (
        db.snapshot
        if isinstance(db, _ExistingTables) and "Inscription" in db.snapshot
        else None
    )


def prefilter_registrations(events_df: DataFrame, db: Tables) -> DataFrame:
    """Return a superset of the events' registrations, dropping most others during the scan."""
    return _select_registrations(
        db,
        lambda table: prefilter_by_keys(table, events_df),
        lambda table: apply_bloom_filter(table, events_df),
    )


def empty_tables(spark: SparkSession) -> Tables:
    return LazyTables(SCHEMAS, lambda name: empty_frame(spark, SCHEMAS[name]))


def open_output(spark: SparkSession, location: str | None) -> Snapshot:
    """Return the latest snapshot at ``location``, generating a new location if none is given."""
    return Snapshot.latest(spark, output_location(spark, location))


def _select_registrations(
    db: Tables,
    select_rows: Callable[[DataFrame], DataFrame],
    prefilter: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> DataFrame:
    if (database := get_source_database(db)) is None:
        return select_rows(prefilter(db["registrations"]))
    parent_df = prefilter(database["Inscription"].toDF(*REGISTRATION_KEY))
    return with_subtypes(
        select_rows(parent_df), {name: prefilter(database[name]) for name in SUBTYPES}
    )


def _read_table(snapshot: Snapshot, name: str) -> DataFrame:
    spark = snapshot.spark
    path = f"{snapshot.location}/{name}"
    if name in snapshot:
        return snapshot[name]
    if any(
        table.source == name and layout_name in snapshot
        for layout_name, table in model.LAYOUT.items()
    ):
        return from_layout(snapshot, name)
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        multiline = spark.conf.get(CSV_LINE_BREAKS_SETTING, "true")
        return spark.read.csv(
            f"{path}.csv", SCHEMAS[name], multiLine=multiline, **_CSV_OPTIONS
        )
    if name not in _EMPTY_IF_ABSENT:
        raise FileNotFoundError(f"There is no table {name} in {snapshot.location}")
    return empty_frame(spark, SCHEMAS[name])
