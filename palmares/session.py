"""Starting a Spark session, and running independent Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results don't depend on any of these, so jobs also run in a session built elsewhere.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew from adaptive
    # execution unless outliers are recorded exactly.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Join by hashing instead of sorting whenever the partitions turn out small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per discipline and year fit in memory; by default Spark sorts beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A write that splits its rows over a few tables then needn't sort them.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A load generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with the library's defaults. Leave ``master`` out under ``spark-submit``."""
    builder = SparkSession.builder.appName("palmares")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A session like ``spark`` but for ``settings``, which the caller's other queries don't see."""
    side = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - side.conf.getAll.items())
    for name, value in {**inherited, **settings}.items():
        if (
            name in settings
            or side.conf.isModifiable(name)
            or not name.startswith("spark.")
        ):
            side.conf.set(name, value)
    return side


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Change session settings for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` for all items at once, so that small Spark jobs fill the gaps of large ones.

    Waits for every action and then raises the first failure, if there was one.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        running = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in running.items()}


def computed_once(method: Callable[[Any], Result]) -> property:
    """A cached property that threads can share: one computes it while the others wait."""

    @wraps(method)
    def get(self: Any) -> Result:
        own: Future[Result] = Future()
        shared = vars(self).setdefault(f"{method.__name__}_future", own)
        if shared is own:
            try:
                own.set_result(method(self))
            except BaseException as error:
                own.set_exception(error)
        return shared.result()

    return property(get)
