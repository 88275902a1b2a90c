"""Stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import sys
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from palmares.sources.files import TransientFolder, parquet_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_lock = RLock()
_application_folders: dict[str, TransientFolder] = {}
_scope: ContextVar[TransientFolder | None] = ContextVar("staging_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    With neither, a local session gets a temporary folder and a cluster is refused: its executors
    couldn't read one another's files.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="palmares-"))
        return sc.getCheckpointDir()


def output_location(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a unique output path in the shared folder."""
    if location:
        return location
    location = f"{shared_folder(spark)}/output-{uuid4().hex}"
    _log.info("No location given; writing to %s", location)
    return location


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, in ``read_session`` or its own session.

    Downstream queries reuse the result and get column pruning and accurate size statistics for
    join planning. The files are kept until the enclosing ``staging_scope`` exits or, outside a
    scope, until the application ends.
    """
    return _stage_in(
        _current_folder(df.sparkSession), df, read_session or df.sparkSession
    )


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete any intermediate results it staged."""
    folder = _current_folder(spark)
    with staging_scope(spark):
        return _stage_in(folder, build(), spark)


@contextmanager
def staging_scope(spark: SparkSession, *keep_for: type[Exception]) -> Iterator[None]:
    """Delete the files staged in this block on exit, invalidating the DataFrames that read them.

    The files are kept if the block raises one of the ``keep_for`` types. Use this for exceptions
    that reference a staged DataFrame.
    """
    folder = TransientFolder(spark, shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        if not isinstance(sys.exception(), keep_for):
            folder.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and their order."""
    spark = df.sparkSession
    with _lock:
        folder = shared_folder(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def _stage_in(
    folder: TransientFolder, df: DataFrame, read_session: SparkSession
) -> DataFrame:
    path = f"{folder.path}/{uuid4().hex}"
    parquet_writer(df).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


def _current_folder(spark: SparkSession) -> TransientFolder:
    return _scope.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> TransientFolder:
    with _lock:
        parent = shared_folder(spark)
        if parent not in _application_folders:
            _application_folders[parent] = TransientFolder(spark, parent)
        return _application_folders[parent]
