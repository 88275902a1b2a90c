"""File utilities built on the Hadoop FileSystem API (HDFS, object stores and local paths)."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find_last_matching_name(
    spark: SparkSession, directory: str, pattern: str
) -> str | None:
    """Return the alphabetically last name in ``directory`` matching a glob pattern, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names in ``directory`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return [
        match.getPath().getName() for match in file_system.globStatus(hadoop_path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file, raising FileExistsError if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec, if one is set.

    Defaults to Zstandard, which compresses ids far better than Snappy.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


class TransientFolder:
    """A uniquely named temporary directory, deleted on ``discard`` or at application exit.

    This library never deletes anything else.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/staging-{uuid4().hex}"
        self._file_system, self._made = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
