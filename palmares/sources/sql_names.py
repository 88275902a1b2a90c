"""Register temporary views that track the latest snapshot of a location."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from palmares.model import Tables
from palmares.operators.joins import without_hot_key_search
from palmares.session import map_concurrently
from palmares.sources import files
from palmares.sources.snapshots import Snapshot, after_publish

# Maps a snapshot to the DataFrames to register, keyed by view name.
Definition = Callable[[Snapshot], Tables]


@dataclass(frozen=True)
class _Binding:
    origin: str
    define: Definition


_lock = Lock()
_bindings: WeakKeyDictionary[SparkSession, dict[str, _Binding]] = WeakKeyDictionary()


def bind(snapshot: Snapshot, define_views: Definition) -> Tables:
    """Create or replace temporary views from ``define_views(snapshot)`` and return the DataFrames.

    The views are refreshed whenever this process publishes to the location, from any session or
    stream. Refreshing reads no rows, so joins in the views rely on adaptive query execution to
    handle skew. Call ``bind`` again to pick up versions published by another process.
    """
    spark = snapshot.spark
    views = define_views(snapshot)
    with without_hot_key_search():
        map_concurrently(spark, lambda name: _offer(views, name), views)
    binding = _Binding(files.qualify_path(spark, snapshot.location), define_views)
    with _lock:
        _bindings[spark] = _bindings.get(spark, {}) | dict.fromkeys(views, binding)
    return views


def is_bound(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether the view ``name`` exists in the session and is bound to ``location``."""
    binding = _bindings.get(spark, {}).get(name)
    matches_location = binding is not None and binding.origin == files.qualify_path(
        spark, location
    )
    return matches_location and spark.catalog.tableExists(f"`{name}`")


@after_publish
def _refresh_on_publish(before: Snapshot, after: Snapshot) -> None:
    origin = files.qualify_path(after.spark, after.location)
    with _lock:
        sessions = list(_bindings.items())
    for spark, bindings in sessions:
        stale_views = {
            name: binding.define
            for name, binding in bindings.items()
            if binding.origin == origin
            and (name not in after or after.contents[name] != before.contents.get(name))
        }
        if stale_views:
            _refresh_bindings(replace(after, spark=spark), stale_views)


def _refresh_bindings(snapshot: Snapshot, stale_views: dict[str, Definition]) -> None:
    spark = snapshot.spark
    get_views = cache(lambda define_views: define_views(snapshot))

    def refresh_view(name: str) -> None:
        if name not in get_views(stale_views[name]):
            spark.catalog.dropTempView(name)
        elif spark.catalog.tableExists(f"`{name}`"):
            _offer(get_views(stale_views[name]), name)

    with without_hot_key_search():
        map_concurrently(spark, refresh_view, stale_views)


def _offer(views: Tables, name: str) -> None:
    views[name].createOrReplaceTempView(f"`{name}`")
