"""Read input files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, now, regexp_replace, substring_index
from pyspark.sql.streaming import DataStreamReader

from palmares.model import WORKBOOKS
from palmares.operators.frames import empty_frame
from palmares.session import temporary_settings
from palmares.sources import files
from palmares.sources.scratch import staging_scope
from palmares.sources.snapshots import Snapshot, TableManifest
from palmares.sources.tables import SCHEMAS
from palmares.sources.workbooks import as_workbooks

Part = TypeVar("Part")

_LAST_BATCH = "last_batch"
_PARTS_DONE = "parts_of_next_batch"
# State grows with the data, so store it off-heap in RocksDB. Row count tracking is disabled because
# it costs an extra lookup per write. User settings take precedence over these defaults.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a stream.

    If ``every`` is set (e.g. "1 minute"), the stream keeps running at that interval. Otherwise it
    processes the available data and stops, and the next run resumes from the checkpoint. Batch size
    is limited by ``files_per_batch`` if set, and by ``bytes_per_batch`` otherwise.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30


CATCH_UP = Pace()


def read_input_stream(
    spark: SparkSession, input_dir: str, table_name: str, pace: Pace
) -> DataFrame:
    """Stream ``<input_dir>/<table_name>.parquet``, either a single file or a landing directory.

    If the workbooks table does not exist, fall back to the ``*.xlsx`` files in ``input_dir``.
    """
    if pace.files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", pace.files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", pace.bytes_per_batch)
    if table_name == WORKBOOKS and not files.exists(
        spark, f"{input_dir}/{table_name}.parquet"
    ):
        return as_workbooks(_read_xlsx_files(reader, input_dir))
    return _read_parquet_table(reader, input_dir, table_name)


def read_delivery_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream workbooks like ``read_input_stream``, adding ``delivery`` and ``arrived`` columns.

    A delivery is a top-level entry in the landing directory: one file, or a directory and all its
    files. Batch size is unlimited so that a size limit cannot split a delivery across batches.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    is_table = files.exists(spark, f"{input_dir}/{WORKBOOKS}.parquet")
    root = files.qualify_path(
        spark, f"{input_dir}/{WORKBOOKS}.parquet" if is_table else input_dir
    )
    relative_path = regexp_replace(
        "_metadata.file_path", f"^([^/]+(/+|$)){{{_path_depth(root)}}}", ""
    )
    delivery_columns = [
        substring_index(relative_path, "/", 1).alias("delivery"),
        col("_metadata.file_modification_time").alias("arrived"),
    ]
    if is_table:
        return _read_parquet_table(reader, input_dir, WORKBOOKS).select(
            "*", *delivery_columns
        )
    return as_workbooks(_read_xlsx_files(reader, input_dir), *delivery_columns)


def _read_xlsx_files(reader: DataStreamReader, input_dir: str) -> DataFrame:
    return reader.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.xlsx"
    )


def _read_parquet_table(
    reader: DataStreamReader, input_dir: str, table_name: str
) -> DataFrame:
    # The file source rejects a direct path to a file, but accepts a glob that matches one.
    return reader.schema(SCHEMAS[table_name]).parquet(
        f"{input_dir}/{{{table_name}.parquet}}"
    )


def _path_depth(path: str) -> int:
    return sum(map(bool, path.split("/")))


def aggregate_with_new_key_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, setting ``is_new`` in the batch where a key first appears.

    Unlike ``dropDuplicates``, this partially aggregates before the shuffle, so the duplicates of a
    hot key do not all go to one task. The batch timestamp is persisted in the offset log, so a
    replayed batch flags the same keys as new.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return df.withColumn("_batch_time", now()).groupBy(*keys).agg(is_new, *aggregates)


@dataclass(frozen=True)
class LiveTable:
    """A table that each micro-batch appends to, with optional merge-on-read.

    ``fold`` merges the appended rows into the table's current state, and must return the same
    result even if some rows were already merged. It is applied on read, so a batch writes only its
    own changes. Once the table has ``max_pieces`` data directories, the next batch compacts it.
    Setting ``max_pieces`` to 1 compacts on every write, which suits small tables.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    max_pieces: int = 16

    def pieces(self, snapshot: Snapshot) -> DataFrame:
        """Return the stored rows without merging them."""
        exists = self.name in snapshot
        return (
            snapshot[self.name] if exists else empty_frame(snapshot.spark, self.schema)
        )

    def piece_count(self, snapshot: Snapshot) -> int:
        return len(snapshot.contents[self.name].folders) if self.name in snapshot else 0

    def read(self, snapshot: Snapshot) -> DataFrame:
        df = self.pieces(snapshot)
        return self.fold(df) if self.fold and self.max_pieces > 1 else df


Changes = Mapping[LiveTable, DataFrame | TableManifest]


def run_stream(
    stream_df: DataFrame,
    location: str,
    compute_changes: Callable[[DataFrame, Snapshot], Changes],
    pace: Pace,
) -> Snapshot:
    """Publish ``compute_changes(batch_df, snapshot)`` for each batch until the stream stops."""

    def publish(batch_df: DataFrame, snapshot: Snapshot) -> None:
        _publish(snapshot, compute_changes(batch_df, snapshot))

    return run_batches(stream_df, location, publish, pace)


def run_batches(
    stream_df: DataFrame,
    location: str,
    publish: Callable[[Part, Snapshot], None],
    pace: Pace,
    split: Callable[[DataFrame], Sequence[Part]] = lambda batch_df: [batch_df],
) -> Snapshot:
    """Pass each batch to ``publish``, which must publish one version on top of the given snapshot.

    ``split`` may divide a batch into parts that are published sequentially, and must be
    deterministic. Each version records the stream's progress, so no batch or part is published
    twice after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        metadata = Snapshot.latest(session, location).notes
        last_batch_id = metadata.get(_LAST_BATCH, -1)
        parts_done = metadata.get(_PARTS_DONE, 0)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"The stream's progress in {location} is older than its tables"
            )
        if last_batch_id == batch_id:
            # Already published before the restart, but must be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with staging_scope(session):
            parts = split(batch_df)
            for part_number, part in enumerate(
                parts[parts_done:], start=parts_done + 1
            ):
                final_progress = {_LAST_BATCH: batch_id, _PARTS_DONE: 0}
                progress = (
                    final_progress
                    if part_number == len(parts)
                    else {_PARTS_DONE: part_number}
                )
                snapshot = Snapshot.latest(session, location)
                publish(part, replace(snapshot, notes={**snapshot.notes, **progress}))

    spark = stream_df.sparkSession
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_STORE_CONFIG.items()
    }
    with temporary_settings(spark, settings):
        query = writer.start(checkpointLocation=f"{location}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Snapshot.latest(spark, location)


def _publish(snapshot: Snapshot, changes: Changes) -> None:
    compacted, appended = {}, {}
    for table, updates in changes.items():
        if isinstance(updates, TableManifest):
            appended[table.name] = updates
            continue
        existing_df = table.pieces(snapshot)
        updates = updates.select(*existing_df.columns)
        needs_compaction = (
            table.max_pieces == 1 or table.piece_count(snapshot) >= table.max_pieces
        )
        if table.fold and needs_compaction:
            compacted[table.name] = table.fold(existing_df.union(updates)).select(
                *existing_df.columns
            )
        else:
            appended[table.name] = updates
    snapshot.publish(compacted, append=appended)
