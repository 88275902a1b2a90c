"""Transform the registration and result sheets into numbered entries and medal winners.

An *entry* is one participant in one event. A *claim* is one non-empty medal cell in a result row.
Both have ``participant`` (a string, to preserve non-numeric ids), ``participant_id`` (its value if
it is an integer) and ``kind``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct, when

from palmares import model
from palmares.functions.cells import (
    as_integer,
    as_text,
    select_without_inlining,
    participant_kind,
)
from palmares.model import (
    POSITION,
    REGISTRATION_SHEET,
    RESULT_SHEET,
    IdRanges,
    Table,
    Tables,
)
from palmares.operators.constraints import (
    RAW_CELLS,
    Batch,
    type_checks,
    required_checks,
    parse_rows,
)
from palmares.operators.frames import union_all, repartition_small_scan
from palmares.operators.joins import (
    is_broadcastable,
    lookup_join,
    aggregate_and_lookup,
    prefilter_by_keys,
)
from palmares.operators.ordering import (
    PositionEncoder,
    to_consecutive_ids,
    first_per_key,
    with_monotonic_ids,
)
from palmares.sources.scratch import checkpoint, stage
from palmares.sources.tables import get_source_database, prefilter_registrations

if TYPE_CHECKING:
    from palmares.plans.eligibility import EligibilityContext

PARTICIPANT_EVENT_KEY = ["participant", "numep"]
# Checking the id first short-circuits the string cast for most rows.
IS_ENTRY = (
    "(participant_id IS NOT NULL OR participant IS NOT NULL) AND numep IS NOT NULL"
)
# Sort-merge joins sort much faster with the more selective join key first.
ENTRANT_KEY = ["participant_id", "kind"]
MEDAL_KEY = ["numep", "medal"]
PODIUM_CELLS = dict(zip(model.MEDALS, RESULT_SHEET.cells[1:]))

# Entries from the registration sheet come first, then medallists who never registered.
ENTRY_ORDER = ("backfilled", *POSITION, "place")
# The ``turn`` sort key packs that order into one integer: backfilled bit, encoded position, place.
_BACKFILLED_TURN, _PLACES = 1 << 62, 4
# Compact shuffle key for an entry. ``name`` is only set for participants without an integer id.
_ENTRY_KEY = ("participant_id", "numep", "name")
_NAME_SQL = "IF(participant_id IS NULL, participant, NULL) AS name"


def parse_entry_rows(sheet_df: DataFrame, ranges: IdRanges) -> DataFrame:
    """Parse the participant and event of each registration row, using null for invalid values."""
    parsed_df = parse_rows(sheet_df, REGISTRATION_SHEET.cells)
    return _with_participant(parsed_df, f"{RAW_CELLS}.numin", ranges)


def repartition_sheet(sheet_df: DataFrame) -> DataFrame:
    """Repartition a small sheet for parallel parsing, colocating adjacent rows for compression."""
    if RAW_CELLS in sheet_df.columns:
        return sheet_df
    return repartition_small_scan(sheet_df, "src", shiftright("row_no", 10))


def build_entry_batch(sheets: Tables, ranges: IdRanges) -> Batch:
    """Build an insert batch from the registration sheet, keyed by participant and event."""
    checks = [*required_checks("numin", "numep"), *type_checks("numep")]
    parsed_df = parse_entry_rows(sheets[REGISTRATION_SHEET.name], ranges)
    parsed_df = parsed_df.withColumnRenamed("participant_id", "numin")
    return Batch(
        parsed_df,
        Table(tuple(PARTICIPANT_EVENT_KEY), key=tuple(PARTICIPANT_EVENT_KEY)),
        checks,
    )


def claims(sheet_df: DataFrame, ranges: IdRanges) -> DataFrame:
    """Unpivot a result sheet to one row per claim, including duplicates and conflicts."""
    place_structs_sql = ", ".join(
        f"struct({place}L AS place, '{medal}' AS medal, {cell} AS numin, {RAW_CELLS}.{cell} AS cell)"
        for place, (medal, cell) in enumerate(PODIUM_CELLS.items(), start=1)
    )
    unpivoted_df = parse_rows(sheet_df, RESULT_SHEET.cells).selectExpr(
        f"* EXCEPT ({', '.join(PODIUM_CELLS.values())}, {RAW_CELLS})",
        f"inline(array({place_structs_sql}))",
    )
    return _with_participant(unpivoted_df, "cell", ranges).filter(IS_ENTRY).drop("cell")


def select_winning_claims(
    claims_df: DataFrame, per: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the first claim in source order for each event and medal type."""
    entrant_columns = (name for name in ENTRANT_KEY if name in claims_df.columns)
    columns = [*MEDAL_KEY, "participant", *entrant_columns, *POSITION]
    return first_per_key(
        claims_df.select(*columns, *per), [*MEDAL_KEY, *per], **aggregates
    )


def select_losing_claims(
    claims_df: DataFrame, winners_df: DataFrame | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return non-winning claims with the medal's ``holder``, labelled as repeats or conflicts.

    Pass ``winners_df`` if the winning claims are already computed. Claims are only compared within
    groups defined by the ``per`` columns.
    """
    join_key = [*MEDAL_KEY, *per]
    winners_df = (
        select_winning_claims(claims_df, per) if winners_df is None else winners_df
    )
    holders_df = winners_df.select(
        *join_key, col("participant").alias("holder"), struct(*POSITION).alias("won_at")
    )
    reason = when(col("participant") == col("holder"), "repeat").otherwise("conflict")
    return (
        lookup_join(
            claims_df.select(*POSITION, *join_key, "participant"),
            holders_df,
            join_key,
            "inner",
        )
        .filter(struct(*POSITION) != col("won_at"))
        .select(
            *POSITION, "medal", "numep", "participant", "holder", reason.alias("reason")
        )
    )


def get_candidate_entries(
    sheets: Tables, ranges: IdRanges, backfill: bool = True
) -> DataFrame:
    """Return usable registration rows and, with ``backfill``, all claims flagged ``backfilled``."""
    entry_columns = [*PARTICIPANT_EVENT_KEY, *ENTRANT_KEY, *POSITION]
    parsed_df = parse_entry_rows(
        repartition_sheet(sheets[REGISTRATION_SHEET.name]), ranges
    ).filter(IS_ENTRY)
    registered_df = parsed_df.selectExpr(
        *entry_columns, "0L AS place", "false AS backfilled"
    )
    if not backfill:
        return registered_df
    claims_df = claims(sheets[RESULT_SHEET.name], ranges)
    return registered_df.union(claims_df.selectExpr(*entry_columns, "place", "true"))


def deduplicate_entries(
    sheets: Tables, ranges: IdRanges
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated entries, and the backfilled subset with its source positions.

    Entries are sorted by ``numin`` within partitions. ``backfilled`` flags medallists who never
    registered, and ``claimed`` flags every entry with a medal claim. Both flags come from a single
    aggregation, which avoids joining the largest table to the claims.
    """
    position_dfs = (
        sheets[sheet.name].select(*POSITION)
        for sheet in (REGISTRATION_SHEET, RESULT_SHEET)
    )
    encoder = PositionEncoder(union_all(position_dfs))
    deduplicated_df = (
        _encode_sort_key(get_candidate_entries(sheets, ranges), encoder)
        .groupBy(*_ENTRY_KEY)
        .agg(*_first_occurrence_aggregates())
    )
    numbered_df = to_consecutive_ids(
        with_monotonic_ids(checkpoint(deduplicated_df.orderBy("turn"))), "numin"
    )
    entries_df = _expand_entry_key(numbered_df, ranges)
    is_backfilled = col("turn") >= _BACKFILLED_TURN
    return entries_df.withColumn("backfilled", is_backfilled), _decode_sort_key(
        entries_df.filter(is_backfilled), encoder
    )


def assign_entry_ids(
    sheets: Tables,
    ranges: IdRanges,
    backfill: bool = True,
    db: Tables | None = None,
    rules: EligibilityContext | None = None,
) -> DataFrame:
    """Deduplicate entries, keeping the first position, and assign each a ``numin``.

    An entry already in ``db`` keeps its smallest id. The others are flagged ``is_new`` and numbered
    in order of first occurrence, from 1 or after the current maximum id. With ``rules``, each new
    entry also gets the ``rule`` it violates, if any.

    Entries make up most of a load, so they are shuffled as three integers. One shuffle colocates an
    entry's duplicates, stored ids and participant, a second joins its event, and a third sorts.
    """
    candidates_df = get_candidate_entries(sheets, ranges, backfill)
    encoder = PositionEncoder(candidates_df)
    encoded_df = _encode_sort_key(candidates_df, encoder)
    aggregates = _first_occurrence_aggregates()
    stored_numin, start_id = lit(None), 1
    if db is not None:
        encoded_df = union_all(
            [
                encoded_df,
                _rekey_stored_entries(_get_stored_entries(db, candidates_df), ranges),
            ]
        )
        aggregates.append(F.min("stored_numin").alias("stored_numin"))
        stored_numin = col("stored_numin")
        start_id = get_max_registration_id(db) + 1
    is_new = stored_numin.isNull()

    if rules is None:
        deduplicated_df = (
            encoded_df.groupBy(*_ENTRY_KEY).agg(*aggregates).filter("turn IS NOT NULL")
        )
    else:
        participants_df = rules.traits(candidates_df, ranges)
        deduplicated_df = aggregate_and_lookup(
            encoded_df, _ENTRY_KEY, aggregates, participants_df, "participant_id"
        )
        deduplicated_df = rules.judge_by_traits(
            deduplicated_df.filter("turn IS NOT NULL"), candidates_df, ranges
        )
        deduplicated_df = deduplicated_df.withColumn("rule", when(is_new, col("rule")))

    # ``turn`` is non-negative, so this offset puts new entries first while keeping a single sort key.
    sorted_df = with_monotonic_ids(
        deduplicated_df.orderBy(col("turn") + when(is_new, -(2**63)).otherwise(0))
    )
    numbered_df = _expand_entry_key(
        to_consecutive_ids(
            stage(_decode_sort_key(sorted_df, encoder)), "numin", start_id
        ),
        ranges,
    )
    id_columns = {"numin": coalesce(stored_numin, "numin"), "is_new": is_new}
    return numbered_df.withColumns(id_columns).drop("stored_numin")


def join_claims_to_entries(
    claims_df: DataFrame,
    entries_df: DataFrame,
    *extra_columns: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Join claims to their numbered entries, adding ``numin`` and any ``extra_columns``."""
    medallists_df = entries_df.filter("claimed").select(
        *PARTICIPANT_EVENT_KEY, *per, "numin", *extra_columns
    )
    return lookup_join(
        claims_df, medallists_df, [*PARTICIPANT_EVENT_KEY, *per], "inner"
    )


def get_stored_entry_ids(db: Tables, candidates_df: DataFrame) -> DataFrame:
    """Return the smallest ``stored_numin`` per stored entry, covering at least ``candidates_df``."""
    stored_df = _get_stored_entries(db, candidates_df)
    return stored_df.groupBy(*PARTICIPANT_EVENT_KEY, "kind").agg(
        F.min("numin").alias("stored_numin")
    )


def _get_stored_entries(db: Tables, candidates_df: DataFrame) -> DataFrame:
    registrations_df = prefilter_registrations(candidates_df.select("numep"), db)
    unpivoted_df = registrations_df.selectExpr(
        "numin",
        "numep",
        f"stack(2, '{model.ATHLETE}', numsp, '{model.TEAM}', numeq) AS (kind, participant)",
    ).filter("participant IS NOT NULL")
    entry_dfs = [
        unpivoted_df.withColumn("participant", col("participant").cast("string"))
    ]
    if model.UNKNOWN_PARTICIPANTS in db:
        no_participant_df = registrations_df.filter(
            "numsp IS NULL AND numeq IS NULL"
        ).select("numin", "numep")
        unknown_entries_df = no_participant_df.join(
            db[model.UNKNOWN_PARTICIPANTS], "numin"
        )
        entry_dfs.append(unknown_entries_df.withColumn("kind", lit(model.UNKNOWN)))
    # Spark estimates a join's size as the product of its inputs, even when they are nearly empty.
    if (database := get_source_database(db)) and is_broadcastable(
        database["Inscription"]
    ):
        return union_all(entry_dfs)
    return prefilter_by_keys(
        union_all(entry_dfs), candidates_df.select(*PARTICIPANT_EVENT_KEY)
    )


def _rekey_stored_entries(stored_df: DataFrame, ranges: IdRanges) -> DataFrame:
    """Rekey stored entries by ``_ENTRY_KEY``, dropping those no participant cell could match."""
    return (
        stored_df.selectExpr(
            "*", select_without_inlining(participant_id=as_integer("participant"))
        )
        .filter(f"kind = {participant_kind('participant_id', ranges)}")
        .filter("participant_id IS NULL OR participant = string(participant_id)")
        .selectExpr("participant_id", "numep", _NAME_SQL, "numin AS stored_numin")
    )


def _encode_sort_key(candidates_df: DataFrame, encoder: PositionEncoder) -> DataFrame:
    return encoder.encode(candidates_df, "code").selectExpr(
        "participant_id",
        "numep",
        _NAME_SQL,
        f"IF(backfilled, {_BACKFILLED_TURN}, 0) + code * {_PLACES} + place AS turn",
        "backfilled AS claimed",
    )


def _first_occurrence_aggregates() -> list[Column]:
    return [F.min("turn").alias("turn"), F.max("claimed").alias("claimed")]


def _decode_sort_key(df: DataFrame, encoder: PositionEncoder) -> DataFrame:
    """Replace the ``turn`` sort key with the columns it encodes."""
    return encoder.decode(
        df, expr(f"turn % {_BACKFILLED_TURN} DIV {_PLACES}")
    ).selectExpr(
        "* EXCEPT (turn)",
        f"turn >= {_BACKFILLED_TURN} AS backfilled",
        f"turn % {_PLACES} AS place",
    )


def _expand_entry_key(df: DataFrame, ranges: IdRanges) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (name)",
        "coalesce(name, string(participant_id)) AS participant",
        f"{participant_kind('participant_id', ranges)} AS kind",
    )


def _with_participant(df: DataFrame, raw_column: str, ranges: IdRanges) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (numin)",
        "numin AS participant_id",
        f"coalesce(string(numin), {as_text(raw_column)}) AS participant",
        f"{participant_kind('numin', ranges)} AS kind",
    )


def get_max_registration_id(db: Tables) -> int:
    """Return the maximum registration id, or 0 if there is none.

    Ids of unknown participants count even after the registration is deleted. Otherwise a new
    registration could reuse the id and be linked to the old participant's name.
    """
    table_names = [
        name for name in ("registrations", model.UNKNOWN_PARTICIPANTS) if name in db
    ]
    ids_df = union_all(db[name].select("numin") for name in table_names)
    return ids_df.agg(F.max("numin")).first()[0] or 0
