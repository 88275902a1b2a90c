"""Parse XLSX workbooks into the four raw sheets.

A workbook is a zip archive and is not splittable, so Spark distributes whole files across tasks.
Each task streams out the parsed rows, and all downstream processing uses the DataFrame API.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substring_index, when

from palmares.model import POSITION, SHEETS, WORKBOOKS, Sheet, Tables
from palmares.operators.frames import union_all, repartition_small_scan
from palmares.sources import files
from palmares.sources.tables import open_tables
from palmares.sources.xlsx import Workbook

OK = "ok"
CORRUPT = "corrupt"
MISSING_TAB = "missing_tab"
MISSING_COLUMN = "missing_column"
QUARANTINE = "unusable_workbooks"
ROW_COUNTS = ("n_athlete_rows", "n_event_rows", "n_registration_rows", "n_result_rows")

_UNPACKED = "status string, tab string, row_no bigint, cells array<string>"
_CHUNK_ROWS = 10_000

TabRow = tuple[str, int, list[str | None]]


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``workbooks`` table under ``path``, falling back to the ``*.xlsx`` files there."""
    if files.exists(spark, f"{path}/{WORKBOOKS}.parquet"):
        return open_tables(spark, path)[WORKBOOKS]
    return as_workbooks(spark.read.load(path, "binaryFile", pathGlobFilter="*.xlsx"))


def as_workbooks(binary_files_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project rows read in Spark's ``binaryFile`` format to the workbooks table schema."""
    return binary_files_df.select(
        substring_index("path", "/", -1).alias("src"),
        col("modificationTime").alias("saved_at"),
        col("content").alias("xlsx"),
        *extra_columns,
    )


def unpack(workbooks: DataFrame, *carried: str) -> DataFrame:
    """Parse each workbook once, emitting a ``status`` row and, if it is usable, its data rows.

    This step is expensive. Stage or cache the result before deriving multiple tables from it.
    The ``carried`` columns are passed through from each workbook to all of its output rows.
    """
    input_df = workbooks.select("src", "saved_at", *carried, "xlsx")
    metadata_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in input_df.drop("xlsx").dtypes
    )
    return repartition_small_scan(input_df, "src").mapInArrow(
        _unpack_batches, f"{metadata_ddl}, {_UNPACKED}"
    )


def build_intake_report(unpacked_df: DataFrame) -> DataFrame:
    """Return each workbook's status and, if it is usable, the row counts of its four tabs."""
    is_usable = F.max("status") == OK
    row_counts = (
        when(is_usable, count_if(col("tab") == sheet.tab)).alias(name)
        for sheet, name in zip(SHEETS, ROW_COUNTS)
    )
    return unpacked_df.groupBy("src").agg(F.max("status").alias("status"), *row_counts)


def get_unusable_workbooks(unpacked_df: DataFrame, *carried: str) -> DataFrame:
    """Return the rejected workbooks, with the rejection reason in ``status``."""
    return unpacked_df.filter(col("status") != OK).select(
        "src", "saved_at", "status", *carried
    )


def extract_raw_sheets(unpacked_df: DataFrame, *carried: str) -> dict[str, DataFrame]:
    """Split the rows of usable workbooks into the four raw sheets."""
    return {
        sheet.name: unpacked_df.filter(col("tab") == sheet.tab).selectExpr(
            *POSITION,
            "saved_at",
            *(
                f"get(cells, {index}) AS {cell}"
                for index, cell in enumerate(sheet.cells)
            ),
            *carried,
        )
        for sheet in SHEETS
    }


def list_cells(sheets: Tables) -> DataFrame:
    """Unpivot the sheets to one row per non-empty cell, with its original tab and header."""
    return union_all(
        sheets[sheet.name]
        .select(*POSITION, *(col(header).alias(header) for header in sheet.headers))
        .unpivot(list(POSITION), list(sheet.headers), "header", "cell_text")
        .filter("cell_text IS NOT NULL")
        .select("src", lit(sheet.tab).alias("tab"), "row_no", "header", "cell_text")
        for sheet in SHEETS
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        string_type = pa.string()
        metadata_schema = batch.drop_columns("xlsx").schema
        types = (
            *metadata_schema.types,
            string_type,
            string_type,
            pa.int64(),
            pa.list_(string_type),
        )
        names = metadata_schema.names + [
            field.split()[0] for field in _UNPACKED.split(", ")
        ]
        for chunk in batched(_unpack_rows(batch), _CHUNK_ROWS):
            yield pa.record_batch(list(map(pa.array, zip(*chunk), types)), names=names)


def _unpack_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    src, saved_at, *passthrough, contents = batch.columns
    metadata_columns = (
        column.to_pylist() for column in (src, saved_at.cast(pa.int64()), *passthrough)
    )
    for *metadata, content in zip(*metadata_columns, contents):
        try:
            status, rows = _parse_workbook(Workbook(content.as_py()))
        except MemoryError:
            raise
        except Exception:
            # Corrupt files can raise anything from a zip, deflate or XML error to an IndexError.
            status, rows = CORRUPT, ()
        yield *metadata, status, None, None, None
        for row in rows:
            yield *metadata, None, *row


def _parse_workbook(workbook: Workbook) -> tuple[str, Iterable[TabRow]]:
    """Return a workbook's status and rows.

    The whole workbook is read first so that an invalid one produces no partial output. Rows are
    buffered in compressed chunks, which take about as much memory as the file itself.
    """
    present_sheets = [sheet for sheet in SHEETS if sheet.tab in workbook.tabs]
    missing_headers: list[str] = []
    rows = (
        row
        for sheet in present_sheets
        for row in _read_tab_rows(workbook, sheet, missing_headers)
    )
    compressed_chunks = [
        zlib.compress(pickle.dumps(chunk), 1) for chunk in batched(rows, _CHUNK_ROWS)
    ]
    if any(sheet.tab_required and sheet not in present_sheets for sheet in SHEETS):
        return MISSING_TAB, ()
    if missing_headers:
        return MISSING_COLUMN, ()
    return OK, (
        row
        for chunk in compressed_chunks
        for row in pickle.loads(zlib.decompress(chunk))
    )


def _read_tab_rows(
    workbook: Workbook, sheet: Sheet, missing_headers: list[str]
) -> Iterator[TabRow]:
    """Yield the rows that have a value in at least one known column.

    Required headers not found in the tab are appended to ``missing_headers``.
    """
    columns = dict.fromkeys(sheet.headers)
    for row_no, cells in workbook.rows(sheet.tab):
        if row_no == 1:
            first_column_by_header = {
                cells[column]: column for column in sorted(cells, reverse=True)
            }
            columns = {
                header: first_column_by_header.get(header) for header in sheet.headers
            }
        elif any(values := [cells.get(column) for column in columns.values()]):
            yield sheet.tab, row_no, values
    if sheet.headers_required:
        missing_headers.extend(
            header for header, column in columns.items() if column is None
        )
