"""Validate entries in bulk against the five event eligibility rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, when

from palmares.functions.cells import participant_kind
from palmares.model import (
    ATHLETE,
    INDIVIDUAL_FORM,
    MIXED,
    PAIR_FORM,
    PAIR_SIZE,
    POSITION,
    TEAM,
    TEAM_FORM,
    UNKNOWN,
    IdRanges,
    Tables,
)
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join, lookup_join_all, prefilter_by_keys
from palmares.plans.entries import (
    ENTRANT_KEY,
    IS_ENTRY,
    PARTICIPANT_EVENT_KEY,
    parse_entry_rows,
    repartition_sheet,
)

RULE_INPUT_TABLES = ("sport_events", "athletes", "memberships")
EVENT_REQUIREMENT_COLUMNS = ("numep", "formeep", "categorieep", "nbsportifsep")
RULE_COLUMNS = (*EVENT_REQUIREMENT_COLUMNS, "numsp", "categoriesp", "numeq")
# The team size an event requires, or null if any size is allowed.
REQUIRED_SIZE = f"CASE formeep WHEN '{PAIR_FORM}' THEN {PAIR_SIZE} WHEN '{TEAM_FORM}' THEN nbsportifsep END"


@dataclass(frozen=True)
class Rule:
    """An eligibility rule, violated when the SQL predicate ``broken`` is true.

    The predicate reads an entry's event columns and its ``categoriesp`` or ``n_members``. It
    evaluates to null, and the entry passes, when the event or athlete it needs is missing.
    """

    name: str
    kind: str
    broken: str
    message: str


# Listed in evaluation order. The messages are shown to organisers.
RULES = (
    Rule(
        "individual_format",
        ATHLETE,
        f"formeep != '{INDIVIDUAL_FORM}'",
        "Inscription individuelle interdite pour cette épreuve",
    ),
    Rule(
        "individual_category",
        ATHLETE,
        f"categorieep NOT IN ('{MIXED}', categoriesp)",
        "Catégorie incompatible entre sportif et épreuve",
    ),
    Rule(
        "team_format",
        TEAM,
        f"formeep = '{INDIVIDUAL_FORM}'",
        "Inscription équipe interdite pour une épreuve individuelle",
    ),
    Rule(
        "pair_size",
        TEAM,
        f"formeep = '{PAIR_FORM}' AND n_members != {PAIR_SIZE}",
        "Equipe doit avoir exactement 2 membres pour une épreuve par couple",
    ),
    Rule(
        "team_size",
        TEAM,
        f"formeep = '{TEAM_FORM}' AND n_members != nbsportifsep",
        "Taille de l'équipe différente de nbSportifsEp pour cette épreuve",
    ),
)
MESSAGES = {rule.name: rule.message for rule in RULES}
_FIRST_VIOLATED_RULE_SQL = "CASE {} END AS rule".format(
    " ".join(
        f"WHEN kind = '{rule.kind}' AND {rule.broken} THEN '{rule.name}'"
        for rule in RULES
    )
)

# Routes validated rows to outputs. Unknown participants and events pass, as they violate no rule.
VALIDATION_OUTPUT_FILTERS = {
    "quarantined_rows": "message IS NOT NULL",
    "skipped_rows": "verdict = 'skipped'",
    "passed_rows": "true",
}


def get_rule_message(rule_column: str) -> Column:
    """Map a rule name to its user-facing message, or to null for any other value."""
    rule = col(rule_column)
    return coalesce(
        *(when(rule == name, message) for name, message in MESSAGES.items())
    )


def get_event_requirements(db: Tables) -> DataFrame:
    """Return the entry requirements of each event."""
    return db["sport_events"].select(*EVENT_REQUIREMENT_COLUMNS)


def count_team_members(memberships_df: DataFrame) -> DataFrame:
    """Return ``n_members`` per team id, even if the team or athlete records are missing."""
    return memberships_df.groupBy("numeq").agg(count("*").alias("n_members"))


def union_participants(athletes_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Union athletes and teams, keyed by ``participant_id`` and ``kind`` for joining to entries."""
    return union_all(
        df.selectExpr(
            f"{key} AS participant_id", f"'{kind}' AS kind", f"* EXCEPT ({key})"
        )
        for df, key, kind in (
            (athletes_df, "numsp", ATHLETE),
            (teams_df, "numeq", TEAM),
        )
    )


@dataclass(frozen=True, eq=False)
class EligibilityContext:
    """Lookup data for the eligibility rules: a database's events, and one row per participant.

    Both may hold several versions of the database. ``per`` lists the extra join keys that match
    each entry to its version.
    """

    events: DataFrame
    participants: DataFrame
    per: Sequence[str] = ()

    @classmethod
    def of(cls, db: Tables) -> EligibilityContext:
        athletes_df = db["athletes"].select("numsp", "categoriesp")
        return cls(
            get_event_requirements(db),
            union_participants(athletes_df, count_team_members(db["memberships"])),
        )

    def judge(
        self,
        entries_df: DataFrame,
        source_df: DataFrame | None = None,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add the first ``rule`` each entry violates (null if none) and an ``event_known`` flag.

        If ``entries_df`` is expensive to compute, pass the cheaper ``source_df`` that all its rows
        derive from. ``extra_columns`` lists more participant columns to add in the same join.
        """
        keys_df = entries_df if source_df is None else source_df
        lookups = [
            (
                prefilter_by_keys(lookup_df, keys_df.selectExpr(*join_key)),
                [*join_key, *self.per],
            )
            for lookup_df, join_key in (
                (self.participants, ENTRANT_KEY),
                (self.events, ["numep"]),
            )
        ]
        enriched_df = lookup_join_all(entries_df, lookups, keys_like=keys_df).fillna(
            0, ["n_members"]
        )
        return enriched_df.selectExpr(
            *entries_df.columns,
            *extra_columns,
            _FIRST_VIOLATED_RULE_SQL,
            "formeep IS NOT NULL AS event_known",
        )

    def traits(self, candidates_df: DataFrame, ranges: IdRanges) -> DataFrame:
        """Return participants keyed by ``participant_id``, covering at least ``candidates_df``."""
        participants_df = prefilter_by_keys(
            self.participants, candidates_df.select(*ENTRANT_KEY)
        )
        kind_sql = participant_kind("participant_id", ranges)
        return participants_df.filter(f"kind = {kind_sql}").drop("kind")

    def judge_by_traits(
        self, entries_df: DataFrame, source_df: DataFrame, ranges: IdRanges
    ) -> DataFrame:
        """Validate entries already joined to ``traits``, replacing those columns with ``rule``."""
        events_df = prefilter_by_keys(self.events, source_df.select("numep"))
        entry_columns = (
            name for name in entries_df.columns if name not in self.participants.columns
        )
        return (
            lookup_join(entries_df, events_df, "numep", keys_like=source_df)
            .withColumn("kind", expr(participant_kind("participant_id", ranges)))
            .fillna(0, ["n_members"])
            .selectExpr("participant_id", *entry_columns, _FIRST_VIOLATED_RULE_SQL)
        )

    def gate(self, raw_df: DataFrame, ranges: IdRanges) -> DataFrame:
        """Return a ``verdict`` for each raw registration row, with any violation ``message``."""
        entry_columns = [*POSITION, "saved_at", *PARTICIPANT_EVENT_KEY, "kind"]
        verdict_sql = f"""CASE
            WHEN NOT ({IS_ENTRY}) THEN 'skipped'
            WHEN kind = '{UNKNOWN}' THEN 'unknown_participant'
            WHEN NOT event_known THEN 'unknown_event'
            ELSE coalesce(rule, 'accepted')
        END AS verdict"""
        validated_df = self.judge(
            parse_entry_rows(repartition_sheet(raw_df), ranges).selectExpr(
                *entry_columns, "participant_id"
            )
        )
        return validated_df.select(
            *entry_columns, expr(verdict_sql), get_rule_message("rule").alias("message")
        )
