"""Data quality reports for a delivery's sheets, including data a load would silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from palmares import model
from palmares.functions.cells import (
    cast_to_declared_type,
    normalize_participant,
    is_missing,
)
from palmares.model import (
    ATHLETE_SHEET,
    EVENT_SHEET,
    POSITION,
    SHEETS,
    IdRanges,
    Sheet,
    Tables,
)
from palmares.operators.constraints import (
    RAW_CELLS,
    Batch,
    type_checks,
    parse_rows,
    find_violations,
    within,
)
from palmares.operators.frames import small_frame, union_all
from palmares.operators.joins import lookup_join
from palmares.operators.ordering import positions_except
from palmares.plans import entries, normalise
from palmares.sources.scratch import stage


def profile_cells(sheets: Tables) -> DataFrame:
    """Count rows, missing cells, unparseable cells and distinct typed values per sheet column.

    Each sheet is scanned once. Counts are aggregated map-side, then per value, then per column.
    """

    def unpivot_cells(sheet: Sheet) -> DataFrame:
        cell_structs = ", ".join(
            f"named_struct('column_no', {column_numbers[sheet.name, cell]}, 'missing', {is_missing(cell)},"
            f" 'value', string({cast_to_declared_type(cell)}))"
            for cell in sheet.cells
        )
        return sheets[sheet.name].selectExpr(f"inline(array({cell_structs}))")

    columns = [(sheet.name, cell) for sheet in SHEETS for cell in sheet.cells]
    column_numbers = {column: number for number, column in enumerate(columns)}
    counts = (
        union_all(map(unpivot_cells, SHEETS))
        .groupBy("column_no", "missing", "value")
        .agg(count("*").alias("n"))
        .groupBy("column_no")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n) FILTER (WHERE missing) AS n_missing"),
            expr("sum(n) FILTER (WHERE value IS NULL AND NOT missing) AS n_unreadable"),
            expr("count(value) AS n_distinct"),
        )
    )
    column_lookup = small_frame(
        counts.sparkSession,
        [(number, *column) for column, number in column_numbers.items()],
        "column_no int, sheet string, column_name string",
    )
    return column_lookup.join(counts, "column_no", "left").drop("column_no").fillna(0)


def find_athlete_violations(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Return every athlete sheet cell that fails validation, including team ids."""
    rows = parse_rows(sheets[ATHLETE_SHEET.name], ATHLETE_SHEET.cells)
    team_checks = [*type_checks("numeq"), within("numeq", ranges.valid_teams)]
    return find_violations(rows, [*normalise.athlete_checks(ranges), *team_checks])


def find_event_violations(sheets: Tables, strict_sizes: bool = False) -> DataFrame:
    """Return the rejection reasons for event sheet rows: invalid cells or a duplicate id."""
    events = normalise.sport_events(sheets, strict_sizes)
    duplicate_rows = events.valid.join(
        positions_except(events.valid, events.winners), list(POSITION)
    )
    duplicate_violations = duplicate_rows.selectExpr(
        *POSITION, "'numep'", "'duplicate'", f"{RAW_CELLS}.numep"
    )
    return find_violations(events.rows, events.checks).union(duplicate_violations)


def find_athlete_conflicts(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Return each value in an athlete's later valid rows that differs from the loaded row."""
    athletes = normalise.athletes(sheets, ranges)
    value_cols = athletes.table.columns[1:]
    loaded_values = athletes.winners.select("numsp", struct(*value_cols).alias("kept"))
    comparisons = ", ".join(
        f"'{name}', CAST(kept.{name} AS string), CAST({name} AS string)"
        for name in value_cols
    )
    return (
        lookup_join(
            athletes.valid.select(*POSITION, "numsp", *value_cols),
            loaded_values,
            "numsp",
            "inner",
        )
        .filter(struct(*value_cols) != col("kept"))
        .selectExpr(
            *POSITION,
            "numsp",
            f"stack({len(value_cols)}, {comparisons}) AS (column_name, kept_value, dropped_value)",
        )
        .filter("kept_value != dropped_value")
    )


def reconcile(raw_df: DataFrame, key: str, loaded_df: DataFrame) -> DataFrame:
    """Compare a sheet's distinct key count with the loaded row count.

    Returns one row with ``expected``, ``loaded`` and ``ok``. Integer keys are compared by value
    and other strings verbatim. All missing keys count as one key, since those rows are dropped too.
    """
    source_keys = (
        raw_df.selectExpr(normalize_participant(key))
        .distinct()
        .selectExpr("true AS in_sheet")
    )
    return (
        source_keys.union(loaded_df.selectExpr("false"))
        .selectExpr(
            "count_if(in_sheet) AS expected", "count_if(NOT in_sheet) AS loaded"
        )
        .withColumn("ok", col("expected") == col("loaded"))
    )


def reconcile_all(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Run ``reconcile`` for each ``entity`` defined in the sheets."""
    return union_all(
        reconcile(raw_df, key, batch.winners).select(lit(entity).alias("entity"), "*")
        for entity, (raw_df, key, batch) in _get_entity_sources(sheets, ranges).items()
    )


def find_dropped_keys(sheets: Tables, ranges: IdRanges) -> DataFrame:
    """Find ids in the sheets that a load drops, and count the entries that reference each."""
    dropped_keys = stage(
        union_all(
            parse_rows(raw_df, [key])
            .filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .count()
            .join(batch.winners, key, "left_anti")
            .selectExpr(
                f"'{entity}' AS entity", f"{key} AS lost_id", "count AS n_sheet_rows"
            )
            for entity, (raw_df, key, batch) in _get_entity_sources(
                sheets, ranges
            ).items()
        )
    )
    join_keys = ["entity", "lost_id"]
    references = (
        entries.parse_entry_rows(sheets[model.REGISTRATION_SHEET.name], ranges)
        .filter(entries.IS_ENTRY)
        .selectExpr(
            *entries.PARTICIPANT_EVENT_KEY,
            *POSITION,
            "stack(2, kind, participant_id, 'event', numep) AS (entity, lost_id)",
        )
    )
    # Deduplicate entries after the join, when few rows remain.
    counts = (
        lookup_join(references, dropped_keys.select(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(count_distinct(*entries.PARTICIPANT_EVENT_KEY).alias("n_registrations"))
    )
    return dropped_keys.join(counts, join_keys, "left").fillna(0, ["n_registrations"])


def _get_entity_sources(
    sheets: Tables, ranges: IdRanges
) -> dict[str, tuple[DataFrame, str, Batch]]:
    """Map each entity to its raw source rows, its id column and the batch that loads it."""
    athlete_rows = sheets[ATHLETE_SHEET.name]
    event_rows = sheets[EVENT_SHEET.name]
    member_rows = athlete_rows.filter(f"NOT {is_missing('numeq')}")
    return {
        model.ATHLETE: (athlete_rows, "numsp", normalise.athletes(sheets, ranges)),
        model.TEAM: (member_rows, "numeq", normalise.teams(sheets, ranges)),
        "event": (event_rows, "numep", normalise.sport_events(sheets)),
    }
