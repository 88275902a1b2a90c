"""Workbook ingestion jobs. ``data_dir`` holds XLSX files or a ``workbooks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palmares.sources import workbooks
from palmares.sources.scratch import stage
from palmares.sources.tables import open_output


def workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook can be loaded and, if so, the row counts of its sheets."""
    return workbooks.build_intake_report(
        workbooks.unpack(workbooks.read_workbooks(spark, data_dir))
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the usable workbooks to four raw sheet tables at ``location`` and return their cells.

    ``location`` can then be passed as the ``data_dir`` of any job that reads sheets.
    """
    parsed_df = stage(workbooks.unpack(workbooks.read_workbooks(spark, data_dir)))
    published_tables = open_output(spark, location).publish(
        {
            **workbooks.extract_raw_sheets(parsed_df),
            workbooks.QUARANTINE: workbooks.get_unusable_workbooks(parsed_df),
        }
    )
    return workbooks.list_cells(published_tables)
