"""Convert between the seven working tables used by plans and the eleven database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from palmares.model import LAYOUT, MEDAL_TABLES, TABLES, Tables, column_type
from palmares.operators.frames import union_all

REGISTRATION_KEY = ["numin", "numep"]
# Maps each registration subtype table to the column it adds.
SUBTYPES = {"InscriptionIndiv": "numsp", "InscriptionEquipe": "numeq"}

_LISTED_COLUMNS = ("numin", "numep", "numsp", "numeq", "nomdi", "pays")

# Maps each working table to the database table whose rows match it one-to-one. Medals have none.
MAIN_TABLES = {
    table.source: name for name, table in LAYOUT.items() if table.condition == "true"
}


def build_layout_table(tables: Tables, name: str, *passthrough_cols: str) -> DataFrame:
    """Derive the database table ``name`` from its working table, keeping ``passthrough_cols``."""
    table = LAYOUT[name]
    return (
        tables[table.source]
        .filter(table.condition)
        .selectExpr(*table.columns, *passthrough_cols)
    )


def to_layout(tables: Tables, *passthrough_cols: str) -> dict[str, DataFrame]:
    """Convert the given working tables to their database tables.

    Registrations are split into a parent and two subtypes, and medals into one table per type.
    """
    table_names = [name for name, table in LAYOUT.items() if table.source in tables]
    return {
        name: build_layout_table(tables, name, *passthrough_cols)
        for name in table_names
    }


def from_layout(database: Tables, name: str) -> DataFrame:
    """Reconstruct the working table ``name`` from the database tables."""
    if name == "medals":
        df = union_all(
            database[table].withColumn("medal", lit(medal))
            for medal, table in MEDAL_TABLES.items()
        )
    else:
        df = database[MAIN_TABLES[name]]
    if name == "registrations":
        df = with_subtypes(df, database)
    columns = TABLES[name].columns
    return df.select(*columns).toDF(*columns)


def with_subtypes(df: DataFrame, database: Tables) -> DataFrame:
    """Add ``numsp`` and ``numeq`` by left-joining the registration subtype tables."""
    for subtype, column in SUBTYPES.items():
        entrants = database[subtype].toDF(*REGISTRATION_KEY, column)
        df = df.join(entrants, REGISTRATION_KEY, "left")
    return df


def list_rows(database: Tables, *passthrough_cols: str) -> DataFrame:
    """Union all database tables into a common schema: table name, ids, discipline and country."""

    def align_schema(name: str) -> DataFrame:
        available_cols = {column.lower() for column in LAYOUT[name].columns}
        return database[name].selectExpr(
            f"'{name}' AS table_name",
            *(
                f"CAST({column if column in available_cols else 'NULL'} AS {column_type(column)}) {column}"
                for column in _LISTED_COLUMNS
            ),
            *passthrough_cols,
        )

    return union_all(align_schema(name) for name in LAYOUT if name in database)
