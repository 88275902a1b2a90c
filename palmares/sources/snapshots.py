"""Publish multiple Parquet tables atomically as versioned snapshots.

Tables are written to new folders under ``<location>/data``. A small manifest in
``<location>/versions`` then lists the folders that make up each table, and readers use the latest
manifest. Nothing is overwritten or deleted, so an interrupted job has no visible effect and a job
can safely read the tables it replaces.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from palmares.model import Tables
from palmares.session import map_concurrently
from palmares.sources import files

PARTITION_COLUMN = "part"


class StaleSnapshot(RuntimeError):
    """Raised on a write conflict, when another job has already published the next version."""


@dataclass(frozen=True)
class TableManifest:
    """A table's JSON schema and its data folders, relative to the snapshot location."""

    schema: str
    folders: Sequence[str]

    def __add__(self, other: TableManifest) -> TableManifest:
        return TableManifest(other.schema, [*self.folders, *other.folders])


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """The tables published at a location, as of one version. Version 0 has no tables."""

    spark: SparkSession
    location: str
    version: int = 0
    contents: Mapping[str, TableManifest] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        location = location.rstrip("/")
        latest_file = files.find_last_matching_name(
            spark, f"{location}/versions", "*.json"
        )
        if latest_file is None:
            return cls(spark, location)
        return cls.at(spark, location, int(latest_file.removesuffix(".json")))

    @classmethod
    def at(cls, spark: SparkSession, location: str, version: int) -> Snapshot:
        manifest = json.loads(files.read_text(spark, _version_file(location, version)))
        contents = {
            name: TableManifest(**table) for name, table in manifest["tables"].items()
        }
        return cls(spark, location, version, contents, manifest["notes"])

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.contents[name])

    def __contains__(self, name: object) -> bool:
        return name in self.contents

    def __iter__(self) -> Iterator[str]:
        return iter(self.contents)

    def __len__(self) -> int:
        return len(self.contents)

    def read(self, manifest: TableManifest) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest.schema))
        paths = [f"{self.location}/{folder}" for folder in manifest.folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, tables: Tables) -> dict[str, TableManifest]:
        """Write tables concurrently. They are not visible to readers until published."""

        def write_table(name: str) -> TableManifest:
            folder = f"data/{name}/{uuid4().hex}"
            files.parquet_writer(tables[name]).parquet(f"{self.location}/{folder}")
            return TableManifest(tables[name].schema.json(), [folder])

        return map_concurrently(self.spark, write_table, tables)

    def write_parts(
        self, tables: Tables, partitions: Sequence[int]
    ) -> dict[int, dict[str, TableManifest]]:
        """Write tables concurrently as separately publishable ``part`` partitions."""

        def write_table(name: str) -> dict[int, TableManifest]:
            parent = f"data/{name}/{uuid4().hex}"
            path = f"{self.location}/{parent}"
            df = tables[name].hint("rebalance", PARTITION_COLUMN)
            files.parquet_writer(df).partitionBy(PARTITION_COLUMN).parquet(path)
            partition_folders = {
                int(folder.removeprefix(f"{PARTITION_COLUMN}=")): [f"{parent}/{folder}"]
                for folder in files.names(self.spark, path, f"{PARTITION_COLUMN}=*")
            }
            schema = df.drop(PARTITION_COLUMN).schema.json()
            return {
                part: TableManifest(schema, partition_folders.get(part, []))
                for part in partitions
            }

        manifests = map_concurrently(self.spark, write_table, tables)
        return {
            part: {name: manifests[name][part] for name in manifests}
            for part in partitions
        }

    def write_split(
        self, df: DataFrame, conditions: Mapping[str, str]
    ) -> dict[str, TableManifest]:
        """In one pass, write each row to the first table whose SQL condition it meets."""
        cases = " ".join(
            f"WHEN {condition} THEN {part}"
            for part, condition in enumerate(conditions.values())
        )
        routed_df = df.selectExpr(
            "*",
            f"CASE {cases} ELSE raise_error('A row belongs to no table') END AS part",
        )
        parent = f"data/{'-'.join(conditions)}/{uuid4().hex}"
        files.parquet_writer(routed_df).partitionBy("part").parquet(
            f"{self.location}/{parent}"
        )

        def build_manifest(folder: str) -> TableManifest:
            has_rows = files.exists(self.spark, f"{self.location}/{folder}")
            return TableManifest(df.schema.json(), [folder] if has_rows else [])

        return {
            name: build_manifest(f"{parent}/part={part}")
            for part, name in enumerate(conditions)
        }

    def publish(
        self,
        replace: Mapping[str, DataFrame | TableManifest] | None = None,
        *,
        append: Mapping[str, DataFrame | TableManifest] | None = None,
        drop: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit the changes as the next version, carrying over unchanged tables.

        ``notes`` holds small JSON metadata values that are committed atomically with the tables.
        """
        changes = {**(replace or {}), **(append or {})}
        pending_writes = {
            name: data
            for name, data in changes.items()
            if not isinstance(data, TableManifest)
        }
        contents = {
            name: manifest
            for name, manifest in self.contents.items()
            if name not in drop
        }
        for name, manifest in {**changes, **self.write(pending_writes)}.items():
            is_append = name in contents and name in (append or {})
            contents[name] = contents[name] + manifest if is_append else manifest

        version = self.version + 1
        notes = {**self.notes, **(notes or {})}
        manifest_json = json.dumps({"tables": contents, "notes": notes}, default=asdict)
        try:
            files.create_text(
                self.spark, _version_file(self.location, version), manifest_json
            )
        except FileExistsError as error:
            raise StaleSnapshot(
                f"{self.location} is past version {self.version}"
            ) from error
        new_snapshot = Snapshot(self.spark, self.location, version, contents, notes)
        for listener in _listeners:
            listener(self, new_snapshot)
        return new_snapshot


Listener = Callable[[Snapshot, Snapshot], None]
_listeners: list[Listener] = []


def after_publish(listener: Listener) -> Listener:
    """Register ``listener`` to receive the old and new snapshots when this process publishes."""
    _listeners.append(listener)
    return listener


def _version_file(location: str, version: int) -> str:
    return f"{location}/versions/{version:010d}.json"
