"""Helpers for writing small test tables and comparing results with reference SQL."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from palmares.sources.tables import SCHEMAS

# Disable automatic broadcast joins, turn off AQE so shuffle partitions are not coalesced,
# and use a time zone far from UTC.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def collect_row_counts(df) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_row_counts(df.select(*columns or "*")).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def normalize_rows(table: pa.Table) -> Counter:
    """Return a multiset of rows, with timestamps as integers and floats rounded to nine places."""

    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        return [round(v, 9) if isinstance(v, float) else v for v in column.to_pylist()]

    return Counter(zip(*map(normalize_column, table.columns)))


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected_table = run_sql(data_dir, sql)
    assert df.columns == expected_table.column_names, (
        df.columns,
        expected_table.column_names,
    )
    actual = normalize_rows(df.toArrow())
    expected = normalize_rows(expected_table)
    extra_rows = list(actual - expected)
    missing_rows = list(expected - actual)
    assert (
        actual == expected
    ), f"surplus rows {extra_rows[:5]}, lacking rows {missing_rows[:5]}"
